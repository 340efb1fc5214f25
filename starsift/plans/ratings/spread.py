"""Rating distributions across the star scale and the catalog.

Exact order statistics are computed from histograms, so a group's raw ratings are never collected
or sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.catalog import STAR_SCALE, release_year
from starsift.functions.numbers import sum_if
from starsift.operators.catalog import get_movie_titles
from starsift.operators.lookup import get_latest_values, lookup
from starsift.operators.sequences import OrderedGroups
from starsift.operators.totals import avg_rating, merge_totals, compute_rating_totals
from starsift.sources.workspace import materialize

_QUARTILES = {"q1_rating": 0.25, "median_rating": 0.5, "q3_rating": 0.75}


def compute_rating_distributions(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each title's count, mean, sample standard deviation, quartiles and half-star histogram."""
    movie_totals_df = compute_rating_totals(ratings, "movie_id", "rating")
    # A movie can have any number of distinct rating values, so even the histogram may be skewed.
    with_titles_df = lookup(
        movie_totals_df, get_movie_titles(movies), "movie_id", skew_like=ratings
    )
    histogram_df = materialize(merge_totals(with_titles_df, "title", "rating"))
    title_stats_df = merge_totals(histogram_df, "title").select(
        "title", "n_ratings", avg_rating()
    )
    rating = F.col("rating")
    frequency = F.col("height")
    cumulative_df = OrderedGroups.by_rating(histogram_df, ["title"]).sum_before(
        histogram_df.select("title", "rating", F.col("n_ratings").alias("height")),
        n_lower=frequency,
    )
    sum_of_squares = F.sum(frequency * F.pow(rating - F.col("avg_rating"), 2))
    return (
        lookup(cumulative_df, title_stats_df, "title", skew_like=histogram_df)
        .groupBy("title", "n_ratings", "avg_rating")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("n_ratings") - 1)).alias(
                "sd_rating"
            ),
            *(
                _quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ),
            F.array(*(sum_if(rating == star, frequency) for star in STAR_SCALE)).alias(
                "star_counts"
            ),
            sum_if(~rating.isin(*STAR_SCALE), frequency).alias("n_off_scale"),
        )
    )


def _quantile(probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of a title's histogram."""
    position = probability * (F.col("n_ratings") - 1)
    lower, upper = (
        F.max(F.when(F.col("n_lower") <= index, F.col("rating")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))


def compute_decade_coverage(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Count total, unrated and sparsely rated movies per release decade.

    `top_tenth_share` is the fraction of a decade's ratings that go to its most-rated 10% of movies.
    """
    year = release_year(F.trim("title"))
    ratings_per_movie = F.col("size")
    n_movies = F.col("n_movies")
    histogram_df = (
        get_latest_values(movies, "movie_id", "title")
        .join(compute_rating_totals(ratings, "movie_id"), "movie_id", "left")
        .groupBy(
            (year - year % 10).alias("release_decade"),
            F.zeroifnull("n_ratings").alias("size"),
        )
        .agg(F.count("*").alias("n_movies"), F.sum("rating_sum").alias("rating_sum"))
    )
    decade_window = Window.partitionBy("release_decade")
    n_ranked_above = (
        F.sum(n_movies).over(decade_window.orderBy(ratings_per_movie.desc())) - n_movies
    )
    n_left_in_decile = F.greatest(
        F.ceil(F.sum(n_movies).over(decade_window) / 10) - n_ranked_above, F.lit(0)
    )
    n_ratings = F.sum(ratings_per_movie * n_movies)
    return (
        histogram_df.withColumn("n_in_top_tenth", F.least(n_movies, n_left_in_decile))
        .groupBy("release_decade")
        .agg(
            F.sum(n_movies).alias("n_movies"),
            sum_if(ratings_per_movie == 0, n_movies).alias("n_unrated"),
            sum_if(ratings_per_movie.between(1, min_ratings - 1), n_movies).alias(
                "n_thin"
            ),
            n_ratings.alias("n_ratings"),
            F.try_divide(F.sum("rating_sum"), n_ratings).alias("avg_rating"),
            F.try_divide(
                F.sum(ratings_per_movie * F.col("n_in_top_tenth")), n_ratings
            ).alias("top_tenth_share"),
        )
    )
