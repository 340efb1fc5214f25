"""Review tokenization, stopword removal and word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once, sliding_window_structs
from starsift.functions.text import tokens
from starsift.operators.lookup import get_latest_non_null, lookup
from starsift.operators.sizes import repartition_if_small
from starsift.sources.workspace import materialize

# Stopword lists up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_STOPWORDS = 5_000


def tokenize_reviews(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and a `words` array of each review's tokens, including stopwords."""
    texts = repartition_if_small(reviews.select("review", *keep_cols))
    return texts.select(
        *keep_cols, evaluate_once(tokens(F.col("review"))).alias("words")
    )


def explode_tokens(reviews: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per token occurrence, with `word` and the review's `keep_cols`."""
    texts = repartition_if_small(reviews.select("review", *keep_cols))
    return texts.select(F.explode(tokens(F.col("review"))).alias("word"), *keep_cols)


def _collect_inline_stopwords(stopwords: DataFrame) -> list[str] | None:
    rows = stopwords.select("word").dropna().limit(MAX_INLINE_STOPWORDS + 1).collect()
    return (
        sorted({row.word for row in rows})
        if len(rows) <= MAX_INLINE_STOPWORDS
        else None
    )


def without_stopwords(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose `word` exactly matches a stopword, as in an anti-join."""
    inline_stopwords = _collect_inline_stopwords(stopwords)
    if inline_stopwords is None:
        return lookup(df, stopwords, "word", how="left_anti").select(*df.columns)
    return df.filter(~F.col("word").isin(inline_stopwords))


def count_words(reviews: DataFrame, stopwords: DataFrame, *labels: str) -> DataFrame:
    """Count occurrences (`n`) of each `word` per combination of `labels`, excluding stopwords."""
    words = without_stopwords(explode_tokens(reviews, *labels), stopwords)
    return words.groupBy(*labels, "word").agg(F.count("*").alias("n"))


def with_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Replace `review` with `words`, its non-stopword tokens in order (empty for a null review)."""
    inline_stopwords = _collect_inline_stopwords(stopwords)
    if inline_stopwords is None:
        return _remove_stopwords_by_join(reviews, stopwords)
    words = F.filter(
        tokens(F.col("review")), lambda token: ~token.isin(inline_stopwords)
    )
    return (
        repartition_if_small(reviews)
        .withColumn("words", evaluate_once(words))
        .drop("review")
    )


def _remove_stopwords_by_join(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Find each row's stopwords with a semi-join, then filter them out of its tokens."""
    tokenized_df = materialize(
        reviews.withColumns(
            {"_row": F.monotonically_increasing_id(), "words": tokens(F.col("review"))}
        ).drop("review")
    )
    distinct_tokens = tokenized_df.select(
        "_row", F.explode(F.array_distinct("words")).alias("word")
    )
    matched_stopwords = (
        lookup(distinct_tokens, stopwords.select("word"), "word", how="left_semi")
        .groupBy("_row")
        .agg(F.collect_list("word").alias("_found"))
    )
    words = F.filter(
        "words", lambda word: ~F.array_contains("_found", word).eqNullSafe(True)
    )
    return (
        tokenized_df.join(matched_stopwords, "_row", "left")
        .withColumn("words", words)
        .drop("_row", "_found")
    )


def documents(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return one `(id, words)` row per review, using its latest non-null text."""
    return with_words(get_latest_non_null(reviews, "id", "review"), stopwords)


def count_word_frequencies(df: DataFrame, *labels: str) -> DataFrame:
    """Compute term frequency `n` and document frequency `n_rows` of `words`, grouped by `labels`."""
    exploded_df = df.select(*labels, "words", F.size("words").alias("length")).select(
        *labels,
        "length",
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "position", "word"
        ),
    )
    is_occurrence = F.col("position") < F.col("length")
    return exploded_df.groupBy(*labels, "word").agg(
        F.count_if(is_occurrence).alias("n"), F.count_if(~is_occurrence).alias("n_rows")
    )


def count_word_co_occurrences(df: DataFrame, window: int = 1) -> DataFrame:
    """Count co-occurrences of different `words` within `window` positions.

    Returns `(word, neighbour, n)`. Each pair appears in both orders with the same count.
    """
    next_word_cols = [f"after_{distance}" for distance in range(1, window + 1)]
    pair_counts = (
        df.select(
            F.inline(sliding_window_structs(F.col("words"), "word", *next_word_cols))
        )
        .select("word", F.explode(F.array(*next_word_cols)).alias("follower"))
        .filter(F.col("word") != F.col("follower"))
        .groupBy(
            F.least("word", "follower").alias("a"),
            F.greatest("word", "follower").alias("b"),
        )
        .agg(F.count("*").alias("n"))
    )
    return pair_counts.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("word", "neighbour"), "n"
    )
