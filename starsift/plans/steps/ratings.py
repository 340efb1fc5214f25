"""Steps that transform stored ratings into report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import numbers
from starsift.functions.audience import age_band, gender_code
from starsift.functions.catalog import listed_genres
from starsift.operators.catalog import get_movie_titles
from starsift.operators.lookup import get_latest_values, lookup
from starsift.operators.ranking import number_rows
from starsift.operators.totals import avg_rating, is_valid_rating
from starsift.operators.users import get_user_segments, join_user_attributes
from starsift.plans.reports import ratings as reports
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import materialize


def dedupe_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog to one row per movie, keeping the latest values."""
    return get_latest_values(
        read_table(spark, data_dir, "movies"), "movie_id", "title", "genres"
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and listed genre."""
    genre = F.explode(listed_genres(F.col("genres"))).alias("genre")
    return dedupe_dimension(spark, data_dir).select("movie_id", genre)


def match_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user row's gender and the normalized code used by the gender report."""
    users = read_table(spark, data_dir, "users")
    return users.select("line_no", "gender", gender_code(F.col("gender")).alias("side"))


def bucket_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user row's age and age band."""
    users = read_table(spark, data_dir, "users")
    return users.select("line_no", "age", age_band(F.col("age")).alias("age_band"))


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid ratings to movie titles, dropping ratings of movies without a title."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    with_titles = lookup(
        ratings.filter(is_valid_rating()), get_movie_titles(movies), "movie_id"
    )
    return with_titles.select("user_id", "movie_id", "rating", "title")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid ratings to user segments and movie titles, dropping unmatched ratings."""
    ratings, movies, users = read_tables(spark, data_dir, "ratings", "movies", "users")
    with_segments = join_user_attributes(
        ratings.filter(is_valid_rating()), get_user_segments(users)
    )
    with_titles = lookup(
        with_segments, get_movie_titles(movies), "movie_id", skew_like=ratings
    )
    return with_titles.select(
        "user_id", "movie_id", "rating", "title", "gender", "age_band"
    )


def agg_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count per movie id, before ids are merged by title."""
    return _totals(spark, data_dir).select("movie_id", avg_rating(), "n_ratings")


def agg_conditional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of male and of female users per movie id."""
    return (
        _totals(spark, data_dir, "gender")
        .groupBy("movie_id")
        .agg(*reports.gender_mean_aggs())
    )


def agg_pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per movie id, pivoted by age band."""
    return (
        _totals(spark, data_dir, "age_band")
        .groupBy("movie_id")
        .agg(*reports.age_band_mean_aggs())
    )


def divide_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of every movie in the catalog, defaulting to 0.0 if unrated."""
    mean = numbers.safe_divide(F.col("rating_sum"), F.col("n_ratings"), 0.0)
    movies = dedupe_dimension(spark, data_dir).join(
        _totals(spark, data_dir), "movie_id", "left"
    )
    return movies.select("movie_id", mean.alias("avg_rating"))


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the titles with enough ratings to be eligible as the top-rated title."""
    return _compute_title_stats(spark, data_dir).filter(
        F.col("n_ratings") >= reports.MIN_RATINGS
    )


def agg_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated title in the stored ratings."""
    return reports.get_top_rated_title(_compute_title_stats(spark, data_dir)).drop(
        "report_line"
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's line number in the title report."""
    titles = materialize(_compute_title_stats(spark, data_dir).select("title"))
    return number_rows(titles, ["title"], "line_pos")


def format_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each title's mean rating to one and two decimal places, as in the reports."""
    mean = F.col("avg_rating")
    return _compute_title_stats(spark, data_dir).select(
        "title",
        numbers.format_decimal(mean, 1).alias("one_decimal"),
        numbers.format_decimal(mean, 2).alias("two_decimals"),
    )


def render_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the lines of the age group report for the stored ratings."""
    movies = read_table(spark, data_dir, "movies")
    table = reports.AGE_GROUP_REPORT.table(_totals(spark, data_dir, "age_band"), movies)
    return table.select("title", "report_line")


def _totals(spark: SparkSession, data_dir: str, *segments: str) -> DataFrame:
    return reports.movie_totals(
        *read_tables(spark, data_dir, "ratings", "users"), *segments
    )


def _compute_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.title_figures(
        _totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )
