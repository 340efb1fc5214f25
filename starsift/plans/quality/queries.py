"""Data quality queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.quality import conflicts, deliveries, lines, stopwords
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input line that a job would skip, misparse or fail on, with the reason.

    Run this before processing a batch. `stops_strict_run` flags lines that would fail a strict job.
    """
    sources = {name: read_table(spark, data_dir, name) for name in lines.SOURCES}
    return lines.quarantine_lines(sources, scratch_path(spark, "quarantine")).lines


def rating_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ratings batch to catch upstream errors before they reach a report.

    Returns one row per batch with counts of incomplete, off-scale, invalid-timestamp, orphaned,
    duplicate and late-arriving ratings.
    """
    return deliveries.audit_batches(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that changed a title, genre list, gender or age.

    The reports silently use the latest value. This query shows it alongside the first value, with
    the number of affected ratings.
    """
    tables = read_tables(spark, data_dir, "movies", "users", "ratings")
    return conflicts.find_attribute_conflicts(*tables)


def stopword_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics for each stopword, to help maintain the list.

    `can_match` is false for entries with an uppercase letter, digit or space, which never match a
    token.
    """
    return stopwords.audit_stopwords(
        *read_tables(spark, data_dir, "stopwords", "reviews")
    )


def review_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with conflicting sentiment labels for the same subject within a batch.

    The word reports would count such a review as both positive and negative.
    """
    return conflicts.find_label_conflicts(read_table(spark, data_dir, "reviews"))


def repaired_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review lines whose text contains a semicolon, with their label columns realigned.

    The reports misparse part of the text as the category. This query recovers the intended values.
    """
    return lines.repair_shifted_reviews(read_table(spark, data_dir, "review_lines"))


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words to add to the stopword list.

    Candidates are frequent words whose label distribution matches that of the whole corpus, so
    they only add noise to the rankings.
    """
    return stopwords.suggest_stopwords(
        *read_tables(spark, data_dir, "stopwords", "reviews")
    )


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a title that the reports treat as different movies.

    `main_title` is the canonical spelling.
    """
    return conflicts.find_title_variants(
        *read_tables(spark, data_dir, "movies", "ratings")
    )
