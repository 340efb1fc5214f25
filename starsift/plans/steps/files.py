"""Steps that read, parse and write text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.fields import COMMA, trimmed
from starsift.operators.words import count_words, explode_tokens
from starsift.plans.reports import ratings, review_jobs, reviews
from starsift.sources import records
from starsift.sources.archive import restore_file, restore_files
from starsift.sources.folders import list_visible_names
from starsift.sources.tables import read_table, read_tables
from starsift.sources.text_files import (
    read_delimited,
    read_lines,
    read_stopwords,
    write_delimited,
)
from starsift.sources.workspace import materialize, scratch_path


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files, dropping lines that cannot be parsed."""
    parsed = records.parse_ratings(
        _read_restored_lines(spark, data_dir, "rating_lines")
    )
    return parsed.dropna(subset="rating").select("user_id", "movie_id", "rating", "ts")


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie records that have a title, including corrections."""
    parsed = records.parse_movies(_read_restored_lines(spark, data_dir, "movie_lines"))
    return parsed.dropna(subset="title").select("movie_id", "title", "genres")


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user records that have fields beyond the id, including corrections."""
    parsed = records.parse_users(
        _read_restored_lines(spark, data_dir, "user_lines")
    ).dropna(subset="gender")
    return parsed.select("user_id", "gender", "age", "occupation", "zip_code")


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review file with the same reader as the review jobs."""
    return review_jobs.read_reviews(
        spark, restore_file(spark, data_dir, "review_lines")
    )


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stopword entry with the number of matching tokens in the review file."""
    stopwords = read_stopwords(spark, restore_file(spark, data_dir, "stopwords"))
    tokens = explode_tokens(
        records.parse_reviews(read_table(spark, data_dir, "review_lines"))
    )
    return stopwords.join(reviews.count_tokens(tokens, "word"), "word", "left").fillna(
        0
    )


def scan_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored tokens that the word reports read, grouped by word and labels."""
    paths = restore_files(spark, data_dir, "review_lines", "stopwords")
    tokens = review_jobs.store_tokens(spark, *paths, scratch_path(spark, "tokens"))
    return reviews.count_tokens(tokens, "word", *records.LABEL_COLUMNS)


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rating files by explicit path and union their lines, keeping duplicates."""
    directory = restore_file(spark, data_dir, "rating_lines")
    paths = [f"{directory}/{name}" for name in list_visible_names(spark, directory)]
    return read_lines(spark, paths).select("raw_line")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rating line into at most four fields."""
    lines = read_table(spark, data_dir, "rating_lines")
    return records.with_fields(lines, COMMA, 4).select("line_no", "fields")


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the fields of each rating line."""
    return split_fields(spark, data_dir).withColumn(
        "fields", F.transform("fields", trimmed)
    )


def filter_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rating lines that have the three required fields."""
    parsed = records.parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return parsed.filter(F.col("n_fields") >= 3).select("line_no", "raw_line")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each rating line's numeric fields and flag lines that would fail in strict mode."""
    parsed = records.parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return parsed.select("line_no", "rating", "ts", "has_bad_number")


def sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title report for the stored ratings and read it back as lines."""
    ratings_df, movies_df = read_tables(spark, data_dir, "ratings", "movies")
    report = ratings.MOVIE_REPORT
    output_path = scratch_path(spark, "report")
    table = materialize(report.table(ratings.movie_totals(ratings_df), movies_df))
    write_delimited(report.lines(table), output_path)
    return spark.read.text(output_path).toDF("report_line")


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts of the stored reviews as TSV and read them back."""
    output_path = scratch_path(spark, "word-counts")
    write_delimited(
        count_words(*read_tables(spark, data_dir, "reviews", "stopwords")), output_path
    )
    return read_delimited(spark, output_path, "word string, n bigint")


def _read_restored_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_lines(spark, restore_file(spark, data_dir, table))
