"""Movie similarity and item-based recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.cooccurrence import top_k_by_cosine, top_k_co_occurrences
from starsift.operators.lookup import lookup
from starsift.operators.totals import average_rating_pairs
from starsift.operators.votes import rank_candidates_by_votes
from starsift.sources.workspace import materialize

MIN_LIKED_RATING = 4.0


def is_liked() -> Column:
    """Return whether a user's mean rating of a movie counts as a like."""
    return F.col("rating") >= MIN_LIKED_RATING


def to_baskets(pairs: DataFrame, weight: Column | float = 1.0) -> DataFrame:
    """Convert rating pairs to the `compute_co_occurrences` input schema, one basket per user."""
    return pairs.select("user_id", "movie_id", F.lit(weight)).toDF(
        "basket", "item", "weight"
    )


def find_similar_movies(
    ratings: DataFrame, k: int = 5, min_common: int = 5
) -> DataFrame:
    """Return each movie's top `k` by cosine similarity, requiring `min_common` shared raters."""
    positive = average_rating_pairs(ratings).filter(F.col("rating") > 0)
    neighbours = top_k_by_cosine(
        materialize(to_baskets(positive, F.col("rating"))), k, min_common
    )
    return neighbours.withColumnsRenamed(
        {"item": "movie_id", "partner": "similar_movie_id"}
    )


def also_liked(
    ratings: DataFrame,
    k: int = 5,
    n_neighbours: int = 20,
    min_common: int = 5,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend to each user the `k` unrated movies that co-occur most with their liked movies.

    The co-occurrence count of two movies is the number of users who like both. Each liked movie
    votes for its top `n_neighbours` by that count, and `because_movie_id` is the largest
    contributor. If `users` is given, only those users get recommendations.
    """
    pairs = materialize(average_rating_pairs(ratings))
    target_pairs = pairs
    if users is not None:
        target_pairs = materialize(lookup(pairs, users, "user_id", how="left_semi"))
    return recommend_also_liked(pairs, target_pairs, k, n_neighbours, min_common)


def recommend_also_liked(
    pairs: DataFrame,
    target_pairs: DataFrame,
    k: int = 5,
    n_neighbours: int = 20,
    min_common: int = 5,
) -> DataFrame:
    """Compute `also_liked` from all `average_rating_pairs`, for the users in `target_pairs`."""
    likes = to_baskets(pairs.filter(is_liked()))
    vote_weight = F.col("n_common").cast("double").alias("vote")
    neighbours = materialize(
        top_k_co_occurrences(
            likes, n_neighbours, min_common, lambda stats: stats.n_common
        )
        .groupBy(F.col("item").alias("movie_id"))
        .agg(
            F.collect_list(
                F.struct("partner", F.lit(0.0).alias("base"), vote_weight)
            ).alias("votes")
        )
    )
    exclusion_marker = F.lit(None).cast("double").alias("base")
    history = target_pairs.select(
        "user_id", "movie_id", is_liked().alias("is_voting"), exclusion_marker
    )
    ranked = rank_candidates_by_votes(
        history, neighbours, k, lambda totals: totals.vote_sum, decimals=0
    )
    return ranked.withColumn("score", F.col("score").cast("long"))
