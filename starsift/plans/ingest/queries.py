"""Load and export queries over the stored tables. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.ingest import enriched, export, loads
from starsift.sources.archive import restore_file
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into a typed table so downstream jobs do not have to parse text.

    Lines without a parseable rating are quarantined. Each row keeps its source file name so that
    a corrected file can overwrite it.
    """
    paths = restore_file(spark, data_dir, "rating_lines")
    return loads.load_rating_files(spark, paths, scratch_path(spark, "ratings")).rows


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file into a deduplicated table that can be joined without fan-out.

    Applies corrections, parses genres into an array, and extracts the year from the title.
    """
    paths = restore_file(spark, data_dir, "movie_lines")
    return loads.load_movie_file(spark, paths, scratch_path(spark, "movies")).rows


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user file into a deduplicated table that can be joined without fan-out.

    Applies corrections field by field and assigns each user an age band.
    """
    paths = restore_file(spark, data_dir, "user_lines")
    return loads.load_user_file(spark, paths, scratch_path(spark, "users")).rows


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review file into a typed table, parsed exactly as in the review reports.

    Only blank lines are dropped. `n_fields` identifies rows with missing or shifted fields.
    """
    paths = restore_file(spark, data_dir, "review_lines")
    return loads.load_review_file(spark, paths, scratch_path(spark, "reviews"))


def export_review_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored reviews in the input format of the review reports.

    The format has no quoting, so semicolons and line breaks in values are replaced with spaces.
    Returns the rows read back from the exported file.
    """
    reviews = read_table(spark, data_dir, "reviews")
    return export.export_reviews(reviews, scratch_path(spark, "review-export")).rows


def enriched_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ratings with title, genres, gender and age band for ad hoc reports.

    The joins neither drop nor duplicate rows. The table is partitioned by batch so that a single
    batch can be reprocessed.
    """
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return enriched.store_enriched_ratings(
        *tables, scratch_path(spark, "enriched-ratings")
    )
