"""Movie catalog lookup tables, and rollups of per-movie totals by title and genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalog import distinct_genres
from starsift.operators.lookup import get_latest_non_null
from starsift.operators.totals import merge_totals


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return one `(movie_id, title)` row for each movie that has a title."""
    return get_latest_non_null(movies, "movie_id", "title")


def get_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one `(movie_id, genres)` row per movie that has a genre, with `genres` as an array."""
    movie_genres = get_latest_non_null(movies, "movie_id", "genres").withColumn(
        "genres", distinct_genres(F.col("genres"))
    )
    return movie_genres.filter(F.size("genres") > 0)


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode the `genres` array into one row per `genre`, dropping the array column."""
    return df.withColumn("genre", F.explode("genres")).drop("genres")


def totals_by_title(
    movie_totals: DataFrame, titles: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate per-movie totals by title and `keys`, merging movies that share a title."""
    return merge_totals(movie_totals.join(titles, "movie_id"), "title", *keys)


def totals_by_genre(
    movie_totals: DataFrame, genres: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate per-movie totals by genre and `keys`, counting a movie in each of its genres."""
    return merge_totals(
        explode_genres(movie_totals.join(genres, "movie_id")), "genre", *keys
    )
