"""Rating aggregates by user demographics: gender, age, occupation and ZIP area."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import append_null
from starsift.functions.audience import UNKNOWN, normalize_zip_code
from starsift.operators.catalog import (
    explode_genres,
    get_movie_genres,
    get_movie_titles,
    totals_by_genre,
)
from starsift.operators.lookup import get_latest_non_null, get_latest_values, lookup
from starsift.operators.skew import HotKeys
from starsift.operators.totals import (
    avg_rating,
    is_valid_rating,
    merged_total_aggs,
    compute_rating_totals,
    rating_total_aggs,
)
from starsift.operators.users import get_user_segments, join_user_attributes
from starsift.sources.workspace import materialize


def build_audience_cube(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Build a cube of rating count, rater count and mean rating by genre, gender and age band.

    A null dimension means all values. Each movie gets an extra null genre under which its ratings
    are counted once. Pre-aggregating by user and genre then leaves one row per rater in each cell,
    which avoids a distinct count.
    """
    genres_df = get_movie_genres(movies).withColumn(
        "genres", append_null(F.col("genres"))
    )
    valid_df = ratings.filter(is_valid_rating()).select("user_id", "movie_id", "rating")

    def aggregate_by_user_and_genre(df: DataFrame) -> DataFrame:
        totals_df = compute_rating_totals(explode_genres(df), "user_id", "genre")
        segmented_df = totals_df.join(get_user_segments(users), "user_id", "left")
        return segmented_df.fillna({"gender": "other", "age_band": UNKNOWN})

    enriched_df = lookup(valid_df, genres_df, "movie_id")
    user_totals_df = HotKeys(valid_df, "user_id").per_key(
        enriched_df, aggregate_by_user_and_genre
    )
    grouping_sets = [
        ["genre", *a, *b] for a, b in product((["gender"], []), (["age_band"], []))
    ]
    return (
        user_totals_df.groupBy("genre", "gender", "age_band")
        .agg(*merged_total_aggs(), F.count("user_id").alias("n_raters"))
        .groupingSets(grouping_sets, "genre", "gender", "age_band")
        .agg(*merged_total_aggs(), F.sum("n_raters").alias("n_raters"))
        .select("genre", "gender", "age_band", "n_ratings", "n_raters", avg_rating())
    )


def compute_gender_gaps(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Compute Welch's t-statistic between male and female ratings for each title.

    A title needs at least `min_ratings` ratings from each group. `t_score` is positive when men
    rate higher, and null when both groups have zero variance.
    """
    genders_df = (
        get_user_segments(users)
        .select("user_id", "gender")
        .filter(F.col("gender").isin("M", "F"))
    )
    movie_stats_df = (
        join_user_attributes(ratings.filter(is_valid_rating()), genders_df)
        .groupBy("movie_id", "gender")
        .agg(
            *rating_total_aggs(),
            F.var_pop("rating").alias("variance"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
    )
    title_stats_df = (
        movie_stats_df.join(get_movie_titles(movies), "movie_id")
        .groupBy("title", "gender")
        .agg(*merged_total_aggs(), _pooled_variance().alias("variance"))
        .filter(F.col("n_ratings") >= min_ratings)
    )

    def value_for_gender(gender: str, value: Column) -> Column:
        return F.max(F.when(F.col("gender") == gender, value))

    male_avg = value_for_gender("M", avg_rating())
    female_avg = value_for_gender("F", avg_rating())
    standard_error = F.sqrt(F.sum(F.col("variance") / F.col("n_ratings")))
    return (
        title_stats_df.groupBy("title")
        .agg(
            value_for_gender("M", F.col("n_ratings")).alias("n_male"),
            value_for_gender("F", F.col("n_ratings")).alias("n_female"),
            male_avg.alias("male_avg"),
            female_avg.alias("female_avg"),
            F.try_divide(male_avg - female_avg, standard_error).alias("t_score"),
        )
        .dropna(subset=["n_male", "n_female"])
    )


def _pooled_variance() -> Column:
    """Return an aggregate that combines per-group totals and `variance` into a sample variance."""
    n = F.col("n_ratings")
    mean = F.col("rating_sum") / F.col("n_ratings")
    ss_within = F.sum(n * F.col("variance"))
    ss_between = F.sum(n * mean * mean) - F.pow(F.sum("rating_sum"), 2) / F.sum(n)
    # For constant ratings, floating-point error can leave the sums of squares nonzero.
    has_variance = F.max("highest") > F.min("lowest")
    return F.when(
        has_variance, F.try_divide(ss_within + ss_between, F.sum(n) - 1)
    ).otherwise(0.0)


def compute_occupation_affinity(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute count, mean and lift per occupation and genre. Lift above 1 indicates a preference."""
    occupations_df = get_latest_non_null(users, "user_id", "occupation")
    movie_totals_df = compute_rating_totals(
        join_user_attributes(ratings, occupations_df), "movie_id", "occupation"
    )
    totals_df = materialize(
        totals_by_genre(movie_totals_df, get_movie_genres(movies), "occupation")
    )
    rating_count = F.sum("n_ratings").cast("double")
    with_marginals_df = totals_df
    for dimension in ("occupation", "genre"):
        marginal_df = totals_df.groupBy(dimension).agg(
            rating_count.alias(f"n_{dimension}")
        )
        with_marginals_df = lookup(
            with_marginals_df, marginal_df, dimension, skew_like=totals_df
        )
    expected_count = (
        F.col("n_occupation") * F.col("n_genre") / totals_df.agg(rating_count).scalar()
    )
    lift = (F.col("n_ratings") / expected_count).alias("lift")
    return with_marginals_df.select(
        "occupation", "genre", "n_ratings", avg_rating(), lift
    )


def aggregate_by_zip_area(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up users, raters and ratings by one-, three- and five-digit ZIP prefix, plus `unknown`."""
    zip_code = F.col("zip_code")
    zip_totals_df = (
        get_latest_values(users, "user_id", "zip_code")
        .join(compute_rating_totals(ratings, "user_id"), "user_id", "left")
        .groupBy(normalize_zip_code(zip_code).alias("zip_code"))
        .agg(
            F.count("*").alias("n_users"),
            F.count("n_ratings").alias("n_raters"),
            *merged_total_aggs(),
        )
    )
    prefixes = F.array(*(F.substring(zip_code, 1, n_digits) for n_digits in (1, 3, 5)))
    zip_areas = F.when(zip_code.isNull(), F.array(F.lit(UNKNOWN))).otherwise(prefixes)
    return (
        zip_totals_df.withColumn("zip_area", F.explode(zip_areas))
        .groupBy("zip_area")
        .agg(
            F.sum("n_users").alias("n_users"),
            F.sum("n_raters").alias("n_raters"),
            *merged_total_aggs(),
        )
        .fillna({"n_ratings": 0})
        .select("zip_area", "n_users", "n_raters", "n_ratings", avg_rating())
    )
