"""Steps that transform stored reviews into ranked word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import replace_non_letters
from starsift.operators.lookup import lookup
from starsift.operators.words import count_words, explode_tokens, without_stopwords
from starsift.plans.reports import reviews as reports
from starsift.plans.reports.review_jobs import INPUT_PREVIEW_ROWS, PREVIEW_ROWS
from starsift.sources.records import LABEL_COLUMNS
from starsift.sources.tables import read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten review rows."""
    return _reviews(spark, data_dir).orderBy("line_no").limit(INPUT_PREVIEW_ROWS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text and label columns used by the word reports."""
    return _reviews(spark, data_dir).select("review", *LABEL_COLUMNS)


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows with non-empty text, including whitespace-only text."""
    return (
        _reviews(spark, data_dir)
        .filter(F.col("review") != "")
        .select("line_no", "review")
    )


def filter_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows with negative sentiment."""
    negative = reports.filter_by_sentiment(_reviews(spark, data_dir), "negative")
    return negative.select("line_no", "id", *LABEL_COLUMNS)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each row's text."""
    return _reviews(spark, data_dir).select(
        "line_no", F.lower("review").alias("review")
    )


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace digits, punctuation and symbols in the lowercased text with spaces."""
    return lowercase_text(spark, data_dir).withColumn(
        "review", replace_non_letters(F.col("review"))
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, including stopwords."""
    return explode_tokens(_reviews(spark, data_dir), "line_no")


def join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each token to every matching stopword entry; `stopword` is null if none match."""
    stopwords = _stopwords(spark, data_dir).withColumn("stopword", F.col("word"))
    return lookup(tokenize_text(spark, data_dir), stopwords, "word", how="left")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not in the stopword list."""
    return without_stopwords(
        tokenize_text(spark, data_dir), _stopwords(spark, data_dir)
    )


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return count_words(_reviews(spark, data_dir), _stopwords(spark, data_dir))


def agg_count_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per category."""
    return count_words(
        _reviews(spark, data_dir), _stopwords(spark, data_dir), "category"
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all words sorted by descending frequency."""
    return reports.sum_and_sort_counts(agg_count(spark, data_dir), "word")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words."""
    return sort_by_count(spark, data_dir).limit(PREVIEW_ROWS)


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category."""
    return reports.top_words(agg_count_composite(spark, data_dir))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopwords")
