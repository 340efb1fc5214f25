"""Document- and span-level language identification with a conditional random field."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import NON_LETTER_PATTERN, Words, make_text_udf, share
from starsift.llm.crf import WordTagger
from starsift.operators.lookup import lookup
from starsift.sources.workspace import materialize

UNDETERMINED = "und"

_HASH_RANGE = 2**53
_SPAN_TYPE = pa.struct(
    [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]
)
_RESULT_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, sorted alphabetically, and their tagger (None without languages)."""

    languages: list[str]
    tagger: WordTagger | None

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict `(lang_pred, score, spans)` for each text."""
        words = Words.of(texts, NON_LETTER_PATTERN)
        if self.tagger is None or not len(words.codes):
            return pa.repeat(
                pa.scalar((UNDETERMINED, 0.0, []), _RESULT_TYPE), len(texts)
            )
        probabilities = self.tagger.probabilities(words)
        names = pa.array([*self.languages, UNDETERMINED])
        has_words = words.lengths > 0
        text_starts = words.offsets[:-1][has_words]

        scores = np.zeros((len(texts), len(self.languages)))
        scores[has_words] = np.add.reduceat(
            probabilities, text_starts, dtype=np.float64
        )
        scores[has_words] /= scores[has_words].sum(axis=1, keepdims=True)
        predicted = names.take(
            np.where(has_words, scores.argmax(axis=1), len(self.languages))
        )

        labels = probabilities.argmax(axis=1)
        span_starts = np.union1d(text_starts, np.flatnonzero(np.diff(labels)) + 1)
        span_offsets = np.searchsorted(span_starts, words.offsets)
        relative_starts = span_starts - np.repeat(
            words.offsets[:-1], np.diff(span_offsets)
        )
        columns = [
            names.take(labels[span_starts]),
            relative_starts,
            np.diff(span_starts, append=len(labels)),
        ]
        spans = pa.StructArray.from_arrays(columns, fields=_SPAN_TYPE)
        columns = [
            predicted,
            scores.max(axis=1),
            pa.ListArray.from_arrays(span_offsets, spans),
        ]
        return pa.StructArray.from_arrays(columns, fields=_RESULT_TYPE)


def fit_language_model(
    labelled: DataFrame, max_documents: int = 2000, max_bytes: int = 32 * 2**20
) -> LanguageModel:
    """Train on a bounded sample of `(text, lang)` rows, stratified evenly by language.

    The sample holds at most `max_documents` distinct texts, selected by hash, and is capped at
    roughly `max_bytes`: a text larger than its language's byte budget is never sampled. Rows with
    no language or no letters are ignored. If no rows remain, the model always predicts `und`.
    """
    valid = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    valid = valid.select(
        "lang", "text", sample_key.alias("draw"), F.octet_length("text").alias("size")
    )
    language_stats = materialize(
        valid.groupBy("lang").agg(
            F.count("*").alias("n_rows"),
            F.sum("size").alias("n_bytes"),
            F.min("draw").alias("least"),
        )
    )
    n_languages = max(1, language_stats.count())
    rate = (
        F.least(max_documents / F.col("n_rows"), max_bytes / F.col("n_bytes"))
        / n_languages
    )
    rates = language_stats.select("lang", F.greatest(rate, "least").alias("rate"))
    is_sampled = (F.col("draw") <= F.col("rate")) & (
        F.col("size") <= max_bytes / n_languages
    )
    candidates = (
        lookup(valid, rates, "lang")
        .filter(is_sampled)
        .select("draw", "lang", "text")
        .distinct()
    )
    sample = candidates.orderBy("draw", "lang").limit(max_documents).toArrow()

    texts = sample["text"].combine_chunks().cast(pa.string())
    langs = sample["lang"].to_numpy()
    has_words = Words.of(texts, NON_LETTER_PATTERN).lengths > 0
    languages, labels = np.unique(langs[has_words], return_inverse=True)
    if not len(languages):
        return LanguageModel([], None)
    words = Words.of(texts.filter(has_words), NON_LETTER_PATTERN)
    return LanguageModel(
        languages.tolist(), WordTagger.fit(words, labels, len(languages))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `spans` columns, based on the full `text`.

    `lang_pred` is the language with the largest expected fraction of words, and `score` is that
    fraction; ties are broken alphabetically. `spans` lists `(lang, first_word, n_words)` for each
    run of words with the same most likely language, where a word is a sequence of letters. Null
    texts and texts without letters get `und`, a score of 0 and no spans. Each input row is returned
    exactly once, without a shuffle.
    """
    result = make_text_udf(
        LanguageModel.identify, share(documents.sparkSession, model), _RESULT_TYPE
    )("text")
    return documents.withColumns(
        {field.name: result[field.name] for field in _RESULT_TYPE}
    )
