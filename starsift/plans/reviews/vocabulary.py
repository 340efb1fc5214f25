"""Vocabulary statistics: word polarity, TF-IDF, spelling variants and review lengths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import append_null
from starsift.functions.numbers import sum_if
from starsift.functions.text import without_accents
from starsift.operators.lookup import lookup
from starsift.operators.ranking import top_per_group
from starsift.operators.words import count_words, with_words, count_word_frequencies
from starsift.sources.workspace import materialize


def find_polar_words(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Return the `k` most distinctive words of positive and of negative reviews per category.

    `z_score` is a word's smoothed log odds ratio divided by its standard error.
    """
    sentiment = F.col("sentiment")
    labeled = reviews.filter(
        F.col("category").isNotNull() & sentiment.isin("positive", "negative")
    )
    counts = materialize(
        count_words(labeled, stopwords, "category", "sentiment")
        .groupBy("category", "word")
        .agg(
            sum_if(sentiment == "positive", F.col("n")).alias("n_positive"),
            sum_if(sentiment == "negative", F.col("n")).alias("n_negative"),
        )
    )
    n_pos = F.col("n_positive")
    n_neg = F.col("n_negative")
    z_score = F.col("z_score")
    totals = counts.groupBy("category").agg(
        F.sum(n_pos).alias("all_a"), F.sum(n_neg).alias("all_b")
    )
    odds_ratio = ((n_pos + 1.0) * (F.col("all_b") - n_neg + 1)) / (
        (n_neg + 1.0) * (F.col("all_a") - n_pos + 1)
    )
    polarity = F.when((z_score > 0) & (n_pos > 0), "positive").when(
        (z_score < 0) & (n_neg > 0), "negative"
    )
    scored = (
        lookup(counts.filter(n_pos + n_neg >= min_count), totals, "category")
        .withColumn(
            "z_score", F.log(odds_ratio) / F.sqrt(1 / (n_pos + 1) + 1 / (n_neg + 1))
        )
        .withColumn("polarity", polarity)
        .dropna(subset="polarity")
    )
    order_by = [F.round(F.abs(z_score), 9).desc(), "word"]
    return top_per_group(scored, ["category", "polarity"], order_by, k).select(
        "category", "polarity", "rank_no", "word", n_pos, n_neg, z_score
    )


def rank_words_by_tfidf(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` words by TF-IDF per category, treating each review row as a document."""
    docs = with_words(reviews.select("category", "review"), stopwords).filter(
        F.size("words") > 0
    )
    # Append one null sentinel per row so that the same pass also counts the documents.
    with_sentinel = docs.withColumn("words", append_null(F.col("words")))
    counts = materialize(count_word_frequencies(with_sentinel, "category"))
    n_documents = counts.filter(F.col("word").isNull()).agg(F.sum("n_rows")).scalar()
    doc_freqs = counts.groupBy("word").agg(F.sum("n_rows").alias("doc_freq"))
    scored = lookup(counts.dropna(), doc_freqs, "word").withColumn(
        "score", F.col("n") * F.log(n_documents / F.col("doc_freq"))
    )
    return top_per_group(
        scored, ["category"], [F.round("score", 6).desc(), "word"], k
    ).select("category", "rank_no", "word", "n", "doc_freq", "score")


def find_spelling_variants(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return words differing only in accents or Unicode form, with their most frequent spelling."""
    words = materialize(
        count_words(reviews, stopwords).withColumn(
            "plain_form", without_accents("word")
        )
    ).filter(F.col("plain_form") != "")
    variant_groups = (
        words.groupBy("plain_form")
        .agg(
            F.count("*").alias("n_spellings"),
            F.sum("n").alias("n_group"),
            F.min_by("word", F.struct(-F.col("n"), "word")).alias("main_word"),
        )
        .filter(F.col("n_spellings") > 1)
    )
    return lookup(words, variant_groups, "plain_form").select(
        "word", "plain_form", "n", "n_group", "main_word"
    )


def profile_review_lengths(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return row, token and vocabulary counts and exact length quantiles per aspect and sentiment.

    The vocabulary and the length histogram are computed in a single pass: each row emits its
    distinct words plus a null sentinel that carries the review length.
    """
    group_cols = ["aspect", "sentiment"]
    length = F.col("length")
    frequency = F.col("height")
    tokenized = with_words(reviews.select(*group_cols, "review"), stopwords).select(
        *group_cols, F.size("words").cast("bigint").alias("length"), "words"
    )
    histogram = (
        tokenized.withColumn("word", F.explode(append_null(F.array_distinct("words"))))
        .groupBy(
            *group_cols, "word", F.when(F.col("word").isNull(), length).alias("length")
        )
        .count()
        .groupBy(*group_cols, "length")
        .agg(
            sum_if(F.col("word").isNull(), F.col("count")).alias("height"),
            F.count("word").alias("n_words"),
        )
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum(frequency).over(window.orderBy(length)),
            "n_all": F.sum(frequency).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("n_up_to") >= percent * F.col("n_all"), length))

    return cumulative.groupBy(*group_cols).agg(
        F.sum(frequency).alias("n_rows"),
        sum_if(length == 0, frequency).alias("n_empty"),
        F.sum(length * frequency).alias("n_tokens"),
        F.sum("n_words").alias("n_words"),
        percentile(50).alias("median_length"),
        percentile(95).alias("p95_length"),
        F.max(length).alias("max_length"),
    )
