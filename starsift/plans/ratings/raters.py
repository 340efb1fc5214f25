"""User-level rating analyses: profiles, sessions and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import append_null
from starsift.functions.times import calendar_months_between, utc_month
from starsift.operators.catalog import explode_genres, get_movie_genres
from starsift.operators.lookup import lookup
from starsift.operators.skew import HotKeys
from starsift.operators.totals import (
    avg_rating,
    is_valid_rating,
    is_valid_timed_rating,
    compute_rating_totals,
    rating_total_aggs,
)


def build_user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean rating and most-rated genre.

    `crowd_avg` is the mean across all users for the same movies.
    """
    valid_df = ratings.filter(is_valid_rating("user_id", "movie_id")).select(
        "user_id", "movie_id", "rating"
    )
    movie_attributes_df = (
        compute_rating_totals(valid_df, "movie_id")
        .join(get_movie_genres(movies), "movie_id", "left")
        .select(
            "movie_id",
            avg_rating().alias("movie_avg"),
            append_null(F.col("genres")).alias("genres"),
        )
    )
    enriched_df = lookup(valid_df, movie_attributes_df, "movie_id")
    return HotKeys(valid_df, "user_id").per_key(enriched_df, _summarize_users)


def _summarize_users(described: DataFrame) -> DataFrame:
    """Build user profiles from per-genre totals; the null genre counts each rating exactly once."""
    genre_stats_df = (
        explode_genres(described)
        .groupBy("user_id", "genre")
        .agg(
            *rating_total_aggs(),
            F.count_distinct(F.when(F.col("genre").isNull(), F.col("movie_id"))).alias(
                "n_movies"
            ),
            F.avg("movie_avg").alias("crowd_avg"),
        )
        .select("*", avg_rating())
    )
    is_overall = F.col("genre").isNull()
    metric_cols = ("n_ratings", "n_movies", "avg_rating", "crowd_avg")
    genre_sort_key = F.when(~is_overall, F.struct(-F.col("n_ratings"), "genre"))
    return genre_stats_df.groupBy("user_id").agg(
        *(F.max(F.when(is_overall, F.col(name))).alias(name) for name in metric_cols),
        F.min_by("genre", genre_sort_key).alias("favourite_genre"),
    )


def sessionize_ratings(ratings: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Return one row per user session. A gap of more than `max_gap` seconds starts a new session.

    A user's rows are normally sorted in a single task. For hot keys, rows are first aggregated into
    time buckets spanning `max_gap` seconds, which cannot contain a session boundary, and only the
    buckets are sorted.
    """
    valid_df = ratings.filter(is_valid_timed_rating("user_id")).select(
        "user_id", "movie_id", "rating", "ts"
    )
    hot_users = HotKeys(valid_df, "user_id")

    def sessionize_by_row(df: DataFrame) -> DataFrame:
        return _summarize_sessions(
            _assign_session_numbers(hot_users.gathered(df), "ts", "ts", max_gap)
        )

    def sessionize_by_bucket(df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("slot", F.floor(F.col("ts") / (max_gap + 1)))
        bucket_bounds_df = bucketed_df.groupBy("user_id", "slot").agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
        bucket_sessions_df = _assign_session_numbers(
            bucket_bounds_df, "first_ts", "last_ts", max_gap
        )
        return _summarize_sessions(
            lookup(bucketed_df, bucket_sessions_df, "user_id", "slot")
        )

    return hot_users.route(
        valid_df, ordinary=sessionize_by_row, hot=sessionize_by_bucket
    )


def _assign_session_numbers(
    intervals: DataFrame, start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    is_new_session = F.col(start_col) - F.lag(end_col).over(user_window) > max_gap
    return intervals.withColumn("follows_break", is_new_session).withColumn(
        "session_no", 1 + F.count_if("follows_break").over(user_window)
    )


def _summarize_sessions(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    month = F.col("month")
    cohort_month = F.col("cohort_month")
    activity_df = (
        ratings.filter(is_valid_timed_rating("user_id"))
        .groupBy("user_id", utc_month(F.col("ts")).alias("month"))
        .count()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("user_id")))
        .groupBy(
            cohort_month,
            calendar_months_between(cohort_month, month).alias("months_since"),
        )
        .agg(F.count("*").alias("n_active"), F.sum("count").alias("n_ratings"))
    )
    # Every user is active in their cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy(cohort_month))
    return activity_df.select(
        cohort_month,
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        "n_ratings",
        (F.col("n_active") / cohort_size).alias("retained_share"),
    )
