"""Normalization of Unicode-decomposed or unaccented tokens to their canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import composed, without_accents
from starsift.operators.lookup import lookup
from starsift.operators.words import without_stopwords
from starsift.sources.workspace import materialize


def resolve_spellings(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return a `(token, word)` mapping for `texts.words`, omitting pairs where either is a stopword.

    An unaccented token maps to the most frequent spelling with the same base letters. An accented
    token maps to its own NFC form, since different accents indicate a different word.
    """
    token_counts = (
        texts.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    normalized_tokens = materialize(
        token_counts.withColumns(
            {"spelling": composed("word"), "plain": without_accents("word")}
        )
    ).filter(F.col("plain") != "")
    top_spellings = (
        normalized_tokens.groupBy("plain", "spelling")
        .agg(F.sum("count").alias("n"))
        .groupBy("plain")
        .agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("commonest"))
    )
    is_unaccented = F.col("spelling") == F.col("plain")
    canonical_word = F.when(is_unaccented, F.col("commonest")).otherwise(
        F.col("spelling")
    )
    token_spellings = lookup(
        without_stopwords(normalized_tokens, stopwords), top_spellings, "plain"
    )
    return materialize(
        without_stopwords(
            token_spellings.select("word", canonical_word).toDF("token", "word"),
            stopwords,
        )
    )
