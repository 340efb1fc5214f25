"""Parquet table I/O with explicit schemas. Schema inference is never used."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.folders import publishing, require_inputs

_LINES_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, batch_no int",
    "movies": "line_no bigint, movie_id bigint, title string, genres string",
    "users": (
        "line_no bigint, user_id bigint, gender string, age int, occupation string, zip_code string"
    ),
    "reviews": (
        "line_no bigint, id bigint, review string, category string, aspect string, "
        "sentiment string, batch_no int"
    ),
    "stopwords": "word string",
    "rating_lines": "line_no bigint, file_name string, raw_line string",
    "movie_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "review_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    require_inputs(spark, [path])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write `df` to a new Parquet directory and return a DataFrame that reads it."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def stored_row_id() -> Column:
    """Return a unique row ID, derived from Parquet file metadata and stable across reads."""
    return F.struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def list_batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct input batch numbers in `df`, oldest first."""
    return sorted(row.batch_no for row in df.select("batch_no").distinct().collect())
