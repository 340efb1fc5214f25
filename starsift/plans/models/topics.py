"""Topic modelling of reviews by non-negative matrix factorization (Kim and Park, 2008).

Each review is a unit vector of its words' inverse document frequencies (IDF), so common words are
down-weighted rather than dropped. Each iteration is one pass over all reviews: it solves for their
topic mixtures given the word weights, then for the weights given the mixtures. The weights are a
table keyed by word, and nothing that grows with the vocabulary is collected to the driver.

With random initialization, the dominant themes would take up all the topics. So the first passes
find the leading singular vectors by power iteration, and each topic is initialized from an anchor
word in that subspace (Arora et al., 2013).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import dot, uniform_hash
from starsift.operators.blocks import Blocks
from starsift.operators.lookup import get_latest_non_null, lookup
from starsift.operators.ranking import top_per_group
from starsift.operators.spellings import resolve_spellings
from starsift.operators.words import tokenize_reviews
from starsift.sources.tables import write_table
from starsift.sources.workspace import RollingTable, materialize

_POWER_ITERATIONS = 4
# Added to document frequencies in power iteration, so a few isolated reviews do not form a topic.
_DEGREE_PRIOR = 50
_ANCHOR_CANDIDATES = 2000
_COORDINATE_DESCENT_SWEEPS = 10
# Keeps every weight above zero, so that a topic which loses all its words can recover.
_EPSILON = 1e-9
_MIXTURES_SCHEMA = "id bigint, weights array<double>"
_WEIGHTS_SCHEMA = "word string, weights array<double>"

# Maps rows of inner products with the topics to rows of coefficients.
Solver = Callable[[np.ndarray], np.ndarray]
# Maps a block's entries and their review indices to the values of its document-term matrix.
Weighting = Callable[[pa.Table, np.ndarray], np.ndarray]


def discover_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    folder: str,
    n_topics: int = 10,
    iterations: int = 5,
    n_words: int = 8,
) -> DataFrame:
    """Return `(id, topic_no, share, top_words)` for each topic and each review with any words.

    A review's shares sum to 1. Every word's weight in each topic is written to `folder/model`.
    """
    entries = _compute_word_idf(reviews, stopwords)
    with Blocks(entries, "id", "word") as blocks:
        weights = _fit_topic_weights(
            blocks, entries.select("word").distinct(), n_topics, iterations
        )
        model = write_table(weights, f"{folder}/model")
        compute_shares = partial(
            _compute_topic_shares,
            _unit_topic_solver(_compute_gram_matrix(model, n_topics)),
        )
        mixtures = materialize(blocks.apply(model, compute_shares, _MIXTURES_SCHEMA))
    topic_shares = mixtures.select(
        "id", F.posexplode("weights").alias("topic_no", "share")
    )
    word_totals = materialize(
        entries.join(mixtures, "id").groupBy("word").agg(_sum_weights(n_topics))
    )
    top_words = F.lit(_get_top_words(word_totals, n_words)).cast("array<array<string>>")
    return topic_shares.withColumn("top_words", F.get(top_words, F.col("topic_no")))


def _compute_word_idf(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return `(id, word, n_texts, idf)` for the distinct words of each review's latest text."""
    texts = materialize(
        tokenize_reviews(get_latest_non_null(reviews, "id", "review"), "id")
    )
    tokens = texts.select("id", F.explode(F.array_distinct("words")).alias("token"))
    normalized = lookup(tokens, resolve_spellings(texts, stopwords), "token")
    doc_words = materialize(normalized.select("id", "word").distinct())
    doc_frequencies = materialize(
        doc_words.groupBy("word").agg(F.count("*").alias("n_texts"))
    )
    idf = F.log((1 + texts.count()) / F.col("n_texts"))
    return lookup(doc_words, doc_frequencies, "word").withColumn("idf", idf)


def _fit_topic_weights(
    blocks: Blocks, vocabulary: DataFrame, n_topics: int, iterations: int
) -> DataFrame:
    totals_table = RollingTable()

    def aggregate_normal_equations(
        weights: DataFrame, weighting: Weighting, solver: Solver
    ) -> DataFrame:
        process_block = partial(_compute_normal_equations, weighting, solver)
        partial_sums = blocks.apply(
            weights, process_block, f"topic int, {_WEIGHTS_SCHEMA}"
        )
        return totals_table.advance(
            partial_sums.groupBy("topic", "word").agg(_sum_weights(n_topics))
        )

    def solve_weights(totals: DataFrame, solver: Solver) -> DataFrame:
        weights = totals.dropna(subset="word").mapInArrow(
            partial(_solve_word_weights, solver), _WEIGHTS_SCHEMA
        )
        clamped = F.zip_with(
            "weights", noise, lambda value, sample: F.greatest(value, _EPSILON * sample)
        )
        return weights.withColumn("weights", clamped)

    noise = F.array(
        *(uniform_hash(F.col("word"), F.lit(topic)) for topic in range(n_topics))
    )
    weights = vocabulary.withColumn(
        "weights", F.transform(noise, lambda sample: sample - 0.5)
    )
    for _ in range(_POWER_ITERATIONS):
        totals = aggregate_normal_equations(
            weights,
            _scale_by_degree,
            _whitening_solver(_compute_gram_matrix(weights, n_topics)),
        )
        weights = totals.dropna(subset="word")
    weights = solve_weights(weights, _anchor_solver(weights, n_topics))
    for _ in range(iterations):
        totals = aggregate_normal_equations(
            weights,
            _normalize_idf,
            _unit_topic_solver(_compute_gram_matrix(weights, n_topics)),
        )
        gram = _collect_matrix(totals.filter(F.col("word").isNull()), n_topics)
        weights = solve_weights(totals, partial(_solve_nnls, gram))
    return weights


def _whitening_solver(gram: np.ndarray) -> Solver:
    """Return a solver that maps rows to an orthonormal basis of the topics."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening_matrix = eigenvectors / np.sqrt(
        np.maximum(eigenvalues, _EPSILON * eigenvalues[-1])
    )
    return lambda rows: rows @ whitening_matrix


def _anchor_solver(weights: DataFrame, n_topics: int) -> Solver:
    """Return a solver that expresses words as linear combinations of anchor words.

    Anchors are selected greedily: each is the furthest from the span of the previous ones.
    """
    whiten = _whitening_solver(_compute_gram_matrix(weights, n_topics))
    axes = whiten(np.eye(n_topics)).T.tolist()
    squared_norm = sum(dot(F.col("weights"), F.lit(axis)) ** 2 for axis in axes)
    top_rows = (
        weights.orderBy(squared_norm.desc(), "word").limit(_ANCHOR_CANDIDATES).collect()
    )
    candidates = whiten(
        np.array([[0.0] * n_topics, *(row.weights for row in top_rows)])
    )
    anchors = np.zeros((n_topics, n_topics))
    for anchor in anchors:
        residuals = candidates - candidates @ np.linalg.pinv(anchors) @ anchors
        anchor[:] = candidates[np.square(residuals).sum(axis=1).argmax()]
    anchors_pinv = np.linalg.pinv(anchors)
    return lambda rows: whiten(rows) @ anchors_pinv


def _unit_topic_solver(gram: np.ndarray) -> Solver:
    """Return a solver for non-negative topic mixtures, with each topic scaled to unit length."""
    norms = np.sqrt(np.diag(gram))
    return lambda rows: _solve_nnls(gram / np.outer(norms, norms), rows / norms)


def _sum_weights(n_topics: int) -> Column:
    return F.array(
        *(F.sum(F.col("weights")[topic]) for topic in range(n_topics))
    ).alias("weights")


def _collect_matrix(df: DataFrame, n_topics: int) -> np.ndarray:
    matrix = np.eye(n_topics)
    for topic, weights in df.select("topic", "weights").collect():
        matrix[topic] = weights
    return matrix


def _compute_gram_matrix(weights: DataFrame, n_topics: int) -> np.ndarray:
    """Compute the pairwise inner products of the topics over all words."""
    entries = weights.select("weights", F.posexplode("weights").alias("topic", "own"))
    products = entries.withColumn(
        "weights", F.transform("weights", lambda weight: weight * F.col("own"))
    )
    return _collect_matrix(
        products.groupBy("topic").agg(_sum_weights(n_topics)), n_topics
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_weight_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["weights"]).to_numpy().reshape(len(rows), -1)


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for each row by coordinate descent."""
    solution = np.zeros_like(targets)
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for topic in np.flatnonzero(np.diag(gram)):
            step = (targets[:, topic] - solution @ gram[topic]) / gram[topic, topic]
            solution[:, topic] = np.maximum(0, solution[:, topic] + step)
    return solution


def _sums(
    group_indices: np.ndarray,
    coefficients: np.ndarray,
    matrix: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(group_indices, coefficients * column[row_indices])
            for column in matrix.T
        ]
    )


def _normalize_idf(entries: pa.Table, texts: np.ndarray) -> np.ndarray:
    idf = entries["idf"].to_numpy()
    return idf / np.sqrt(np.bincount(texts, idf**2))[texts]


def _scale_by_degree(entries: pa.Table, texts: np.ndarray) -> np.ndarray:
    """Normalize by word and review degree, giving small and large topics similar singular values."""
    return 1 / np.sqrt(
        (entries["n_texts"].to_numpy() + _DEGREE_PRIOR) * np.bincount(texts)[texts]
    )


def _compute_topic_mixtures(
    weighting: Weighting, solver: Solver, entries: pa.Table, weights: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the topic mixtures of a block's reviews, and their weighted sum for each word."""
    doc_indices = pc.index_in(entries["id"], entries["id"].unique()).to_numpy()
    word_indices = pc.index_in(entries["word"], weights["word"]).to_numpy()
    values = weighting(entries, doc_indices)
    mixtures = solver(
        _sums(doc_indices, values, _to_weight_matrix(weights), word_indices)
    )
    return mixtures, _sums(word_indices, values, mixtures, doc_indices)


def _compute_normal_equations(
    weighting: Weighting, solver: Solver, entries: pa.Table, weights: pa.Table
) -> pa.Table:
    """Return a block's partial sums for the normal equations: a row per word and one per topic."""
    mixtures, word_sums = _compute_topic_mixtures(weighting, solver, entries, weights)
    words = pa.table({"word": weights["word"], "weights": _to_list_array(word_sums)})
    topics = {
        "topic": np.arange(mixtures.shape[1], dtype=np.int32),
        "weights": _to_list_array(mixtures.T @ mixtures),
    }
    return pa.concat_tables([words, pa.table(topics)], promote_options="default")


def _solve_word_weights(
    solver: Solver, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solution = _to_list_array(solver(_to_weight_matrix(batch)))
        yield pa.record_batch({"word": batch["word"], "weights": solution})


def _compute_topic_shares(
    solver: Solver, entries: pa.Table, weights: pa.Table
) -> pa.Table:
    mixtures, _ = _compute_topic_mixtures(_normalize_idf, solver, entries, weights)
    shares = mixtures / mixtures.sum(axis=1, keepdims=True)
    return pa.table({"id": entries["id"].unique(), "weights": _to_list_array(shares)})


def _get_top_words(word_totals: DataFrame, n_words: int) -> list[list[str]]:
    """Return the words that contribute most to each topic's KL divergence from the mean topic.

    `word_totals` sums the topic shares of the reviews that contain each word. Ranking by
    probability alone would put the most common words first in every topic.
    """
    entries = word_totals.select(
        "word", F.posexplode("weights").alias("topic", "weight")
    )
    topic_sums = (
        entries.groupBy("topic").agg(F.sum("weight")).orderBy("topic").collect()
    )
    totals = F.lit([total or 1.0 for _, total in topic_sums]).cast("array<double>")
    probabilities = word_totals.select(
        "word", F.zip_with("weights", totals, lambda a, b: a / b).alias("chances")
    )
    probability_sum = F.aggregate("chances", F.lit(0.0), lambda acc, x: acc + x).alias(
        "overall"
    )
    scored = probabilities.select(
        "word", probability_sum, F.posexplode("chances").alias("topic", "chance")
    )
    relevance = F.col("chance") * F.log(
        F.try_divide(F.col("chance") * len(topic_sums), "overall")
    )
    top_words = top_per_group(scored, ["topic"], [relevance.desc(), "word"], n_words)
    rows = sorted(top_words.select("rank_no", "topic", "word").collect())
    return [
        [row.word for row in rows if row.topic == topic]
        for topic in range(len(topic_sums))
    ]
