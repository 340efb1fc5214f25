"""Stratified sampling of ratings, with the same target sample size for every genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import uniform_hash
from starsift.operators.catalog import explode_genres, get_movie_genres, totals_by_genre
from starsift.operators.lookup import lookup
from starsift.operators.ranking import top_per_group
from starsift.operators.totals import is_valid_rating, compute_rating_totals
from starsift.sources.workspace import materialize


def sample_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    row_id: Column,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `size` ratings per genre, adding `genre`, its `n_ratings` and a `weight`.

    Keeps the rows with the lowest uniform hash of `seed`, `row_id` and genre. `row_id` must be
    unique, even across duplicate rows, and stable across task retries.
    """
    genres = get_movie_genres(movies)
    counts = materialize(
        totals_by_genre(compute_rating_totals(ratings, "movie_id"), genres)
    )
    hashed_ratings = ratings.filter(is_valid_rating()).withColumn(
        "row_hash", F.xxhash64(row_id)
    )
    genre_ratings = explode_genres(
        lookup(hashed_ratings, genres, "movie_id")
    ).withColumn("ticket", uniform_hash(F.lit(seed), F.col("row_hash"), F.col("genre")))
    # Prefilter so only low hashes are sorted. The chance of undersampling a genre is under 1e-40.
    n_ratings = F.col("n_ratings")
    candidates = lookup(genre_ratings, counts, "genre").filter(
        F.col("ticket") * n_ratings < 2 * size + 100
    )
    weight = n_ratings / F.least(n_ratings, F.lit(size))
    return top_per_group(candidates, ["genre"], ["ticket"], size).select(
        *ratings.columns, "genre", n_ratings, weight.alias("weight")
    )


def estimate_genre_means(sample: DataFrame) -> DataFrame:
    """Estimate each genre's mean rating from the stored output of `sample_per_genre`."""
    return sample.groupBy("genre", "n_ratings").agg(
        F.count("*").alias("n_sampled"), F.avg("rating").alias("approx_avg")
    )
