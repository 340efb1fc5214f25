"""Toxicity scoring from the k nearest labelled examples by TF-IDF cosine similarity.

With the full vocabulary, a long text's nearest neighbour is simply one on the same topic. Matching
therefore uses only terms associated with the toxic label (Yang and Pedersen, 1997); other words
contribute only to the vector norm. A term is a word or its stem, so variants of a word can match.
The search is exact and needs no shuffle, because the index is bounded in size and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    Words,
    lengths_to_offsets,
    make_text_udf,
    lookup_indices,
    share,
    iter_text_batches,
)
from starsift.llm.block_max import BlockMaxIndex
from starsift.sources.workspace import materialize

THRESHOLD = 0.5

_STEM_LETTERS = 5
# Binomial trials per example in feature selection; each term occurrence is a success, up to this cap.
_DRAWS = 5
# Minimum G statistic and minimum lift (toxic rate over clean rate) for a term to be selected.
_MIN_EVIDENCE, _MIN_LIFT = 25, 5
# Added to the squared vector norm per word, so an isolated term has little weight in a long text.
_WORD_LENGTH = 2
# Smoothing weight in the vote's denominator, so a few distant neighbours cannot decide the result.
_NEUTRAL_WEIGHT = 1
_VOTE_DECIMALS = 4
_NEWTON_STEPS = 50

_NEIGHBOUR_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]
)
_RESULT_TYPE = pa.struct(
    [("score", pa.float64()), ("evidence", pa.list_(_NEIGHBOUR_TYPE))]
)


def _extract_terms(words: Words) -> tuple[pa.Array, pa.Array]:
    """Return the vocabulary words and their stems as parallel arrays."""
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LETTERS)
    return words.vocabulary, pc.binary_join_element_wise(stems, "-", "")


def _count_terms(
    words: Words, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(text index, term index, count)` arrays for `terms`, sorted by text and term."""
    flat_indices = []
    for word_forms in _extract_terms(words):
        term_ids = lookup_indices(word_forms, terms)
        positions = np.flatnonzero((term_ids >= 0)[words.codes])
        rows = np.searchsorted(words.offsets, positions, side="right") - 1
        flat_indices.append(rows * len(terms) + term_ids[words.codes[positions]])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return *np.divmod(flat_indices, max(1, len(terms))), counts


@dataclass(frozen=True)
class TermSpace:
    """The selected terms and their inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized `(1 + ln count) * idf` vectors as CSR `(offsets, terms, weights)`."""
        words = Words.of(texts)
        rows, terms, counts = _count_terms(words, self.terms)
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(
            np.bincount(rows, weights**2)[rows] + _WORD_LENGTH * words.lengths[rows]
        )
        return (
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
            terms,
            weights,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed examples, with Platt scaling from votes to probabilities."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the smoothed toxic fraction of neighbours, weighted by squared similarity."""
        weights = similarities**2
        return weights.dot(self.labels[neighbours]) / (weights.sum() + _NEUTRAL_WEIGHT)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict `(score, evidence)` for each text."""
        offsets, terms, weights = self.space.vectors(texts)
        votes = np.zeros(len(texts))
        n_neighbours = np.zeros(len(texts), int)
        matches = [(np.empty(0, int), np.empty(0))]
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            matches.append(
                self.index.nearest(terms[row_slice], weights[row_slice], self.k)
            )
            votes[row], n_neighbours[row] = self.vote(*matches[-1]), len(matches[-1][0])
        rows, similarities = map(np.concatenate, zip(*matches))
        columns = [self.doc_ids[rows], self.labels[rows], similarities]
        neighbours = pa.StructArray.from_arrays(columns, fields=_NEIGHBOUR_TYPE)
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(n_neighbours), neighbours
        )
        scores = _sigmoid(self.slope * votes + self.intercept)
        return pa.StructArray.from_arrays([scores, evidence], fields=_RESULT_TYPE)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 100_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a k-NN model on the documents labelled 0 or 1 by the `(doc_id, toxic)` rows of `labels`.

    Training uses at most `max_examples` labelled ids, sampled by hash, and keeps their `max_terms`
    most discriminative terms. Document frequencies are computed over all of `documents`. Other
    label values and null ids are ignored. Duplicate texts become one example, which is toxic if at
    least half of its labels are. Scores are calibrated on leave-one-out votes (Platt, 1999).
    """
    spark = documents.sparkSession
    examples = materialize(_sample_examples(documents, labels, max_examples))
    terms = _select_toxic_terms(examples).limit(max_terms).toArrow()["term"]
    term_space = _fit_term_space(documents, terms.combine_chunks().cast(pa.string()))

    vectors = materialize(_vectors(examples, term_space))
    index_rows = vectors.filter(F.size("terms") > 0).orderBy(
        "doc_id", "terms", "weights"
    )
    index_rows = index_rows.limit(max_examples).toArrow()
    terms, weights = (
        index_rows[column].combine_chunks() for column in ("terms", "weights")
    )
    postings = (terms.value_parent_indices(), terms.flatten(), weights.flatten())
    index = BlockMaxIndex(
        *(column.to_numpy() for column in postings), len(term_space.terms)
    )
    model = ToxicityModel(
        term_space,
        index,
        index_rows["doc_id"].to_numpy(),
        index_rows["toxic"].to_numpy(),
        k,
    )

    broadcast_model = share(spark, model)

    @F.arrow_udf("double")
    def leave_one_out_vote(
        doc_ids: pa.Array, terms: pa.Array, weights: pa.Array
    ) -> pa.Array:
        model = broadcast_model.value
        votes = np.zeros(len(doc_ids))
        for row in np.flatnonzero(pc.list_value_length(terms).to_numpy()):
            vector = terms[row].values.to_numpy(), weights[row].values.to_numpy()
            neighbours, similarities = model.index.nearest(*vector, k + 1)
            other_indices = np.flatnonzero(
                model.doc_ids[neighbours] != doc_ids[row].as_py()
            )[:k]
            votes[row] = model.vote(
                neighbours[other_indices], similarities[other_indices]
            )
        return pa.array(votes.round(_VOTE_DECIMALS))

    example_votes = vectors.select(
        leave_one_out_vote("doc_id", "terms", "weights").alias("vote"), "toxic"
    )
    vote_counts = np.array(
        sorted(example_votes.groupBy("vote", "toxic").count().collect()), float
    )
    slope, intercept = _calibrate(*vote_counts.reshape(-1, 3).T)
    return replace(model, slope=slope, intercept=intercept)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    majority_label = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("text").agg(
        F.min("doc_id").cast("bigint").alias("doc_id"), majority_label
    )


def _select_toxic_terms(examples: DataFrame) -> DataFrame:
    """Select terms significantly more frequent in toxic examples, by descending G statistic."""

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                words = Words.of(texts)
                is_toxic = batch["toxic"][rows].to_numpy() == 1
                for terms in map(pc.dictionary_encode, _extract_terms(words)):
                    n_terms, codes = (
                        len(terms.dictionary),
                        terms.indices.to_numpy()[words.codes],
                    )
                    flat_indices, term_freqs = np.unique(
                        words.text_numbers * n_terms + codes, return_counts=True
                    )
                    text_ids, term_ids = np.divmod(
                        flat_indices.repeat(np.minimum(term_freqs, _DRAWS)),
                        max(1, n_terms),
                    )
                    term_ids_by_label = (
                        term_ids[is_toxic[text_ids]],
                        term_ids[~is_toxic[text_ids]],
                    )
                    counts = [
                        np.bincount(ids, minlength=n_terms) for ids in term_ids_by_label
                    ]
                    yield pa.record_batch(
                        [terms.dictionary, *counts], ["term", "toxic", "clean"]
                    )

    def log_likelihood(successes: Column, trials: int) -> Column:
        outcomes = (successes, trials - successes)
        return sum(
            F.when(n > 0, n * F.log(n / max(1, trials))).otherwise(0) for n in outcomes
        )

    label_counts = dict(examples.groupBy("toxic").count().collect())
    n_clean, n_toxic = (_DRAWS * label_counts.get(label, 0) for label in (0, 1))
    toxic, clean = F.col("toxic"), F.col("clean")
    unpooled_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    return (
        examples.mapInArrow(
            count_terms_by_label, "term string, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic * n_clean > _MIN_LIFT * clean * n_toxic)
            & (g_statistic >= _MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "term")
    )


def _fit_term_space(documents: DataFrame, terms: pa.Array) -> TermSpace:
    broadcast_terms = share(documents.sparkSession, terms)
    total_docs_index = len(terms)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_docs_index + 1, np.int64)
        for batch in batches:
            counts[total_docs_index] += len(batch)
            for _, texts in iter_text_batches(batch["text"]):
                _, term_ids, _ = _count_terms(Words.of(texts), broadcast_terms.value)
                counts += np.bincount(term_ids, minlength=len(counts))
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = documents.select("text").mapInArrow(
        count_doc_frequencies, "term bigint, n bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["term"].to_numpy(), totals["n"].to_numpy(), total_docs_index + 1
    )
    return TermSpace(
        terms,
        1 + np.log((1 + counts[total_docs_index]) / (1 + counts[:total_docs_index])),
    )


def _vectors(examples: DataFrame, term_space: TermSpace) -> DataFrame:
    broadcast_term_space = share(examples.sparkSession, term_space)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                offsets, *values = broadcast_term_space.value.vectors(texts)
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, column) for column in values
                ]
                columns = [batch["doc_id"][rows], batch["toxic"][rows], *list_arrays]
                yield pa.record_batch(columns, ["doc_id", "toxic", "terms", "weights"])

    schema = "doc_id bigint, toxic int, terms array<bigint>, weights array<double>"
    return examples.mapInArrow(vectorize, schema)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, weakly regularized towards the raw vote."""
    prior, l2_weight = np.array([4.0, -2.0]), 0.01
    features, coefs = np.column_stack([votes, np.ones_like(votes)]), prior

    def loss(candidate_coefs: np.ndarray) -> float:
        logits = features @ candidate_coefs
        penalty = l2_weight * np.sum((candidate_coefs - prior) ** 2) / 2
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefs)
        gradient = features.T @ (counts * (scores - labels)) + l2_weight * (
            coefs - prior
        )
        hessian = features.T * (
            counts * scores * (1 - scores)
        ) @ features + l2_weight * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - step / 2**n_halvings for n_halvings in range(12)), key=loss
        )
    return float(coefs[0]), float(coefs[1])


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(
        ToxicityModel.judge, share(documents.sparkSession, model), _RESULT_TYPE
    )("text")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` and `evidence` columns, computed from the full `text`.

    `score` is the probability that the text is toxic. `evidence` lists the nearest examples as
    `(doc_id, toxic, cosine)`, nearest first with ties broken by smallest id; a training example
    matches itself. A text with no selected terms, including a null or empty one, has no evidence
    and gets the same score as examples with no selected terms. A model with no examples scores
    everything as clean. Each input row is returned exactly once.
    """
    prediction = _predict_toxicity(documents, model)
    return documents.withColumns(
        {field.name: prediction[field.name] for field in _RESULT_TYPE}
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    return documents.filter(_predict_toxicity(documents, model)["score"] < threshold)
