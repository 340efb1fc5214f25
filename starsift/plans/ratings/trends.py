"""Rating trends by event time, regardless of which batch a rating arrived in.

Window functions run over daily, weekly or monthly totals, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.times import (
    calendar_months_between,
    utc_day,
    utc_month,
    utc_week,
)
from starsift.operators.catalog import (
    get_movie_genres,
    get_movie_titles,
    totals_by_genre,
    totals_by_title,
)
from starsift.operators.ranking import top_per_group
from starsift.operators.sequences import OrderedGroups
from starsift.operators.skew import HotKeys
from starsift.operators.totals import (
    avg_rating,
    is_valid_timed_rating,
    compute_rating_totals,
    rating_total_aggs,
)


def compute_monthly_genre_trend(
    ratings: DataFrame, movies: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute each genre's monthly rating count, mean and trailing mean, filling in missing months."""
    month = F.col("month_start")
    movie_totals_df = compute_rating_totals(
        ratings.filter(is_valid_timed_rating()),
        "movie_id",
        utc_month(F.col("ts")).alias("month_start"),
    )
    genre_window = Window.partitionBy("genre").orderBy(month)
    n_missing_months = F.zeroifnull(
        calendar_months_between(month, F.lead(month).over(genre_window)) - 1
    )
    has_ratings = F.col("offset") == 0
    gap_filled_df = (
        totals_by_genre(movie_totals_df, get_movie_genres(movies), "month_start")
        .withColumn("n_empty", n_missing_months)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "n_empty")))
        .select(
            "genre",
            F.add_months(month, "offset").alias("month_start"),
            F.when(has_ratings, F.col("rating_sum")).alias("rating_sum"),
            F.when(has_ratings, F.col("n_ratings")).otherwise(0).alias("n_ratings"),
        )
    )
    trailing_window = genre_window.rowsBetween(1 - window_months, Window.currentRow)
    trailing_avg = F.try_divide(
        F.sum("rating_sum").over(trailing_window),
        F.sum("n_ratings").over(trailing_window),
    )
    return gap_filled_df.select(
        "genre", month, "n_ratings", avg_rating(), trailing_avg.alias("trailing_avg")
    )


def compute_running_means(ratings: DataFrame) -> DataFrame:
    """Return each rating with the count and mean of the movie's strictly earlier ratings."""
    columns = ("user_id", "movie_id", "rating", "ts")
    valid_df = ratings.filter(is_valid_timed_rating("movie_id")).select(*columns)
    cumulative_df = OrderedGroups.by_integer(valid_df, ["movie_id"], "ts").sum_before(
        valid_df, n_before=F.lit(1), sum_before=F.col("rating")
    )
    running_avg = F.try_divide("sum_before", "n_before").alias("avg_before")
    return cumulative_df.select(*columns, "n_before", running_avg)


def find_weekly_trending_titles(
    ratings: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` titles per week by week-over-week increase in rating count."""
    movie_totals_df = compute_rating_totals(
        ratings.filter(is_valid_timed_rating()),
        "movie_id",
        utc_week(F.col("ts")).alias("week_start"),
    )
    prior_week_window = (
        Window.partitionBy("title")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    increase = F.col("n_ratings") - F.col("n_previous")
    trending_df = (
        totals_by_title(movie_totals_df, get_movie_titles(movies), "week_start")
        .withColumn(
            "n_previous", F.zeroifnull(F.sum("n_ratings").over(prior_week_window))
        )
        .filter(increase > 0)
    )
    return top_per_group(
        trending_df, ["week_start"], [increase.desc(), "title"], k
    ).select("week_start", "rank_no", "title", "n_ratings", "n_previous", avg_rating())


def detect_burst_days(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Return the days when a movie's rating count exceeds `factor` times its trailing daily mean."""
    valid_df = ratings.filter(is_valid_timed_rating("movie_id")).select(
        "movie_id", utc_day(F.col("ts")).alias("rating_day"), "user_id", "rating"
    )
    return HotKeys(valid_df, "movie_id").per_key(
        valid_df, lambda df: _detect_bursts(df, min_ratings, factor, lookback_days)
    )


def _detect_bursts(
    df: DataFrame, min_ratings: int, factor: int, lookback_days: int
) -> DataFrame:
    daily_totals_df = df.groupBy("movie_id", "rating_day").agg(
        *rating_total_aggs(), F.count_distinct("user_id").alias("n_raters")
    )
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("rating_day"))
    lookback_window = movie_window.rangeBetween(-lookback_days, -1)
    n_ratings = F.col("n_ratings")
    n_prior = F.sum("n_ratings").over(lookback_window)
    return daily_totals_df.select(
        "movie_id",
        "rating_day",
        "n_ratings",
        "n_raters",
        avg_rating(),
        F.zeroifnull(n_prior).alias("n_prior"),
        F.try_divide(F.sum("rating_sum").over(lookback_window), n_prior).alias(
            "avg_prior"
        ),
    ).filter(
        (n_ratings >= min_ratings)
        & (lookback_days * n_ratings > factor * F.col("n_prior"))
    )


def compute_burst_effects(ratings: DataFrame) -> DataFrame:
    """Compute mean ratings with and without burst days for movies flagged by `detect_burst_days`."""
    n_in_bursts = F.col("n_in_bursts")
    burst_totals_df = (
        detect_burst_days(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_burst_days"),
            F.sum("n_ratings").alias("n_in_bursts"),
            F.sum(F.col("n_ratings") * F.col("avg_rating")).alias("sum_in_bursts"),
        )
    )
    non_burst_sum = F.col("rating_sum") - F.col("sum_in_bursts")
    non_burst_avg = F.try_divide(non_burst_sum, F.col("n_ratings") - n_in_bursts).alias(
        "calm_avg"
    )
    return burst_totals_df.join(
        compute_rating_totals(ratings, "movie_id"), "movie_id"
    ).select(
        "movie_id",
        "n_ratings",
        avg_rating(),
        "n_burst_days",
        n_in_bursts,
        non_burst_avg,
    )
