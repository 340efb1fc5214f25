"""Token extraction and aggregations for the eight review reports.

The word reports take pre-aggregated token counts, so they can share a single pass over the token
table. Each report is returned in output order, with ties broken by key, ascending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ranking import top_per_group
from starsift.operators.words import explode_tokens, without_stopwords
from starsift.sources.records import LABEL_COLUMNS

TOKEN_SCHEMA = "word string, category string, aspect string, sentiment string"
WORD_THRESHOLD = 500
TOP_N = 5


def extract_labelled_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return one row per token occurrence with its review's labels, excluding stopwords.

    Tabs and line breaks in labels are replaced with spaces so the rows can be written as TSV.
    """
    sanitized_labels = {
        name: F.regexp_replace(name, r"[\t\r\n]", " ") for name in LABEL_COLUMNS
    }
    return without_stopwords(
        explode_tokens(reviews.withColumns(sanitized_labels), *LABEL_COLUMNS), stopwords
    )


def count_tokens(tokens: DataFrame, *group_cols: str) -> DataFrame:
    """Count tokens by `group_cols`, as column `n`."""
    return tokens.groupBy(*group_cols).agg(F.count("word").alias("n"))


def count_labels(reviews: DataFrame) -> DataFrame:
    """Count review rows with a non-null id by category and aspect. The count `n` may be zero."""
    return reviews.groupBy("category", "aspect").agg(F.count("id").alias("n"))


def filter_by_sentiment(df: DataFrame, sentiment: str) -> DataFrame:
    """Return the rows with the given sentiment. The match is case-sensitive."""
    return df.filter(F.col("sentiment") == sentiment)


def sum_and_sort_counts(counts: DataFrame, key: str) -> DataFrame:
    """Roll up finer-grained counts to `(key, n)`, sorted by descending count."""
    return counts.groupBy(key).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), key)


def get_words_above_threshold(
    counts: DataFrame, threshold: int = WORD_THRESHOLD
) -> DataFrame:
    """Return `(word, n)` for the words that occur more than `threshold` times."""
    return sum_and_sort_counts(counts, "word").filter(F.col("n") > threshold)


def top_aspects(counts: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return `(aspect, n)` for the top `k` aspects by token count."""
    return sum_and_sort_counts(counts, "aspect").limit(k)


def top_words(counts: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return `(category, word, n)` for the `k` most frequent words per category."""
    word_counts = counts.groupBy("category", "word").agg(F.sum("n").alias("n"))
    ranked = top_per_group(word_counts, ["category"], [F.desc("n"), "word"], k)
    return ranked.orderBy("category", "rank_no").drop("rank_no")
