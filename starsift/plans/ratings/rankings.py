"""Rank titles by rating. Ties are broken by title in ascending order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.catalog import (
    get_movie_genres,
    get_movie_titles,
    totals_by_genre,
    totals_by_title,
)
from starsift.operators.ranking import number_rows, top_per_group
from starsift.operators.totals import avg_rating, merge_totals, compute_rating_totals
from starsift.operators.users import get_user_segments, join_user_attributes
from starsift.sources.workspace import materialize


def rank_titles_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 5, min_ratings: int = 5
) -> DataFrame:
    """Return the top `k` titles per genre by mean rating, among those meeting `min_ratings`."""
    movie_totals_df = compute_rating_totals(ratings, "movie_id").join(
        get_movie_titles(movies), "movie_id"
    )
    return _get_top_k_titles(
        totals_by_genre(movie_totals_df, get_movie_genres(movies), "title"),
        ["genre"],
        k,
        min_ratings,
    )


def rank_titles_per_audience(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    k: int = 5,
    min_ratings: int = 5,
) -> DataFrame:
    """Return the top `k` titles by mean rating for men and for women in each age band."""
    segment_cols = ["gender", "age_band"]
    segments_df = (
        get_user_segments(users).filter(F.col("gender").isin("M", "F")).dropna()
    )
    movie_totals_df = compute_rating_totals(
        join_user_attributes(ratings, segments_df), "movie_id", *segment_cols
    )
    title_totals_df = totals_by_title(
        movie_totals_df, get_movie_titles(movies), *segment_cols
    )
    return _get_top_k_titles(title_totals_df, segment_cols, k, min_ratings)


def _get_top_k_titles(
    totals: DataFrame, group_cols: list[str], k: int, min_ratings: int
) -> DataFrame:
    eligible_df = totals.filter(F.col("n_ratings") >= min_ratings).select(
        "*", avg_rating()
    )
    ranked_df = top_per_group(
        eligible_df, group_cols, [F.desc("avg_rating"), "title"], k
    )
    return ranked_df.select(*group_cols, "rank_no", "title", "avg_rating", "n_ratings")


def rank_by_bayesian_average(
    ratings: DataFrame, movies: DataFrame, prior_weight: float = 5
) -> DataFrame:
    """Rank all rated titles as if each had `prior_weight` extra ratings at the global mean.

    This keeps a title with one five-star rating from outranking one with many good ratings.
    """
    totals_df = materialize(
        totals_by_title(
            compute_rating_totals(ratings, "movie_id"), get_movie_titles(movies)
        )
    )
    global_avg = merge_totals(totals_df).select(avg_rating()).scalar()
    bayesian_avg = (F.col("rating_sum") + prior_weight * global_avg) / (
        F.col("n_ratings") + prior_weight
    )
    scored_df = totals_df.select(
        "title", "n_ratings", avg_rating(), bayesian_avg.alias("weighted_rating")
    )
    return number_rows(
        scored_df, [F.round("weighted_rating", 9).desc(), "title"], "rank_no"
    )
