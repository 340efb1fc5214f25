"""Load the rating, movie, user and review text files into typed tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.audience import age_band
from starsift.functions.catalog import listed_genres, release_year
from starsift.operators.lookup import last_value, get_latest_values
from starsift.sources import records
from starsift.sources.text_files import Paths, get_input_file_names, read_lines
from starsift.sources.versioned import PartitionedTable, SnapshotTable

_RATINGS_SCHEMA = (
    "user_id string, movie_id string, rating double, ts bigint, raw_line string, "
    "file_name string, reason string"
)
_MOVIES_SCHEMA = "movie_id string, title string, genres array<string>, release_year int, n_lines bigint"
_USERS_SCHEMA = "user_id string, gender string, age int, age_band string, occupation string, zip_code string"
_REVIEWS_SCHEMA = "id bigint, review string, category string, aspect string, sentiment string, n_fields int"
_QUARANTINE_SCHEMA = "file_name string, raw_line string, reason string"


class LoadResult(NamedTuple):
    """The table contents after a load, and the quarantined input lines."""

    rows: DataFrame
    quarantine: DataFrame


def load_rating_files(spark: SparkSession, paths: Paths, output_dir: str) -> LoadResult:
    """Load rating files. Reloading a file overwrites only that file's rows.

    Every line is either loaded or quarantined. Valid and quarantined rows are partitions of one
    table, so they are written in a single pass and always come from the same load. An empty file
    also overwrites its previous rows.
    """
    lines = read_lines(spark, paths)
    is_invalid = F.col("rating").isNull()
    parsed = records.parse_ratings(lines).withColumns(
        {
            "raw_line": F.when(is_invalid, F.col("raw_line")),
            "reason": F.when(is_invalid, _quarantine_reason()),
        }
    )
    table = PartitionedTable(spark, output_dir, _RATINGS_SCHEMA, "file_name", "reason")
    table.replace(parsed, get_input_file_names(lines))
    stored = table.read().fillna({"file_name": ""})
    is_valid = F.col("reason").isNull()
    return LoadResult(
        stored.filter(is_valid).select(
            "file_name", "user_id", "movie_id", "rating", "ts"
        ),
        stored.filter(~is_valid).select("file_name", "raw_line", "reason"),
    )


def load_movie_file(spark: SparkSession, paths: Paths, output_dir: str) -> LoadResult:
    """Overwrite the movie lookup table with one row per id, including genres and release year."""
    parsed = records.parse_movies(read_lines(spark, paths))
    has_title = F.col("title").isNotNull()
    movies = (
        parsed.filter(has_title)
        .groupBy("movie_id")
        .agg(last_value("title"), last_value("genres"), F.count("*").alias("n_lines"))
        .withColumn("genres", listed_genres(F.col("genres")))
        .withColumn("release_year", release_year(F.col("title")))
    )
    invalid_rows = parsed.filter(~has_title).withColumn(
        "reason", F.lit("too_few_fields")
    )
    quarantine = _replace(invalid_rows, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA)
    return LoadResult(
        _replace(movies, f"{output_dir}/movies", _MOVIES_SCHEMA), quarantine
    )


def load_user_file(
    spark: SparkSession, paths: Paths, output_dir: str, *, strict: bool = False
) -> LoadResult:
    """Overwrite the user lookup table with one row per id, including the age band.

    An unparseable age fails a `strict` load. Otherwise the line is recorded in the quarantine
    table, its other fields are still applied, and the user's previous age is kept.
    """
    parsed = records.parse_users(read_lines(spark, paths))
    if strict:
        records.raise_on_invalid_numbers(records.find_invalid_number_lines(parsed))
    has_required_fields = F.col("n_fields") >= 2
    users = get_latest_values(
        parsed.filter(has_required_fields),
        "user_id",
        "gender",
        "age",
        "occupation",
        "zip_code",
    ).withColumn("age_band", age_band(F.col("age")))
    invalid_rows = parsed.filter(
        ~has_required_fields | F.col("has_bad_number")
    ).withColumn("reason", _quarantine_reason())
    quarantine = _replace(invalid_rows, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA)
    return LoadResult(_replace(users, f"{output_dir}/users", _USERS_SCHEMA), quarantine)


def load_review_file(spark: SparkSession, paths: Paths, output_dir: str) -> DataFrame:
    """Overwrite the review table with every non-blank line of the file."""
    return _replace(
        records.parse_reviews(read_lines(spark, paths)), output_dir, _REVIEWS_SCHEMA
    )


def _quarantine_reason() -> Column:
    return F.when(F.col("has_bad_number"), "bad_number").otherwise("too_few_fields")


def _replace(df: DataFrame, path: str, schema: str) -> DataFrame:
    table = SnapshotTable(df.sparkSession, path, schema)
    table.commit(df)
    return table.read()
