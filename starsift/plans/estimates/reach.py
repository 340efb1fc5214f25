"""Approximate distinct raters per genre over any month range, from stored HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.times import utc_month
from starsift.operators.catalog import explode_genres, get_movie_genres
from starsift.operators.lookup import lookup
from starsift.operators.totals import is_valid_timed_rating
from starsift.sources.tables import write_table

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SCHEMA = "genre string, month_start date, n_ratings bigint, raters binary"


def store_reach_sketches(
    ratings: DataFrame, movies: DataFrame, output_path: str
) -> None:
    """Write the rating count and an HLL sketch of the raters for each genre and month."""
    valid_ratings = ratings.filter(is_valid_timed_rating("user_id")).select(
        "user_id", "movie_id", utc_month(F.col("ts")).alias("month_start")
    )
    sketches = (
        explode_genres(lookup(valid_ratings, get_movie_genres(movies), "movie_id"))
        .groupBy("genre", "month_start")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("raters"),
        )
    )
    write_table(sketches, output_path)


def estimate_monthly_reach(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Return rating counts and monthly and cumulative rater estimates per genre and month."""
    cumulative_window = Window.partitionBy("genre").orderBy("month_start")
    return _read(spark, sketch_path).select(
        "genre",
        "month_start",
        "n_ratings",
        F.hll_sketch_estimate("raters").alias("approx_raters"),
        F.hll_sketch_estimate(F.hll_union_agg("raters").over(cumulative_window)).alias(
            "approx_raters_to_date"
        ),
    )


def estimate_reach_between(
    spark: SparkSession, sketch_path: str, start: date, end: date
) -> DataFrame:
    """Return rating counts and rater estimates per genre for the months `start` through `end`."""
    return (
        _read(spark, sketch_path)
        .filter(F.col("month_start").between(start.replace(day=1), end))
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"),
        )
    )


def _read(spark: SparkSession, sketch_path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(sketch_path)
