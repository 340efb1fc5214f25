"""Audit the stopword list against the reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import tokens
from starsift.operators.lookup import lookup
from starsift.operators.words import (
    count_words,
    tokenize_reviews,
    count_word_frequencies,
)
from starsift.sources.records import LABEL_COLUMNS
from starsift.sources.workspace import materialize


def audit_stopwords(stopwords: DataFrame, reviews: DataFrame) -> DataFrame:
    """Report how often each stopword is listed, whether it can match, and how many tokens it removes."""
    word = F.col("word")
    entries_df = (
        stopwords.filter(word.isNotNull())
        .groupBy("word")
        .agg(F.count("*").alias("times_listed"))
        .withColumn("can_match", tokens(word) == F.array(word))
    )
    usage_df = count_word_frequencies(tokenize_reviews(reviews)).withColumnRenamed(
        "n", "n_removed"
    )
    return entries_df.join(usage_df, "word", "left").fillna(0)


def suggest_stopwords(
    stopwords: DataFrame,
    reviews: DataFrame,
    min_share: float = 0.002,
    max_divergence: float = 0.05,
) -> DataFrame:
    """Return frequent non-stopwords that carry little information about a review's labels.

    `divergence` is the Kullback-Leibler divergence of a word's distribution over a label's values
    from that of all words, taking the maximum across the three labels. Low-divergence words add
    noise to the rankings.
    """
    word_counts_df = materialize(
        count_words(reviews, stopwords, *LABEL_COLUMNS)
        .unpivot(["word", "n"], list(LABEL_COLUMNS), "label", "value")
        .groupBy("word", "label", F.struct("value").alias("value"))
        .agg(F.sum("n").alias("n"))
    )
    label_totals_df = word_counts_df.groupBy("label", "value").agg(
        F.sum("n").alias("n_value")
    )
    n_tokens = word_counts_df.agg(F.sum("n") / len(LABEL_COLUMNS)).scalar()
    n, n_word = F.col("n"), F.sum("n")
    divergence = F.sum(n * F.log(n / F.col("value_share"))) / n_word - F.log(n_word)
    return (
        lookup(word_counts_df, label_totals_df, "label", "value")
        .withColumn("value_share", F.col("n_value") / n_tokens)
        .groupBy("word", "label")
        .agg(n_word.alias("n"), divergence.alias("divergence"))
        .groupBy("word", "n")
        .agg(F.max("divergence").alias("divergence"))
        .filter((n >= min_share * n_tokens) & (F.col("divergence") <= max_divergence))
    )
