"""Top-k movie recommendations from an item-neighbourhood model (Deshpande and Karypis, 2004).

The model estimates the probability that a user who rated one movie also rates another: the second
movie's base rate (`share` of all users), plus an `excess` probability stored for each movie's
nearest neighbours. A user's score for a movie is the mean probability over the movies they rated.

A movie without an excess scores only its base rate, so a user's top movies are all among their
rated movies' neighbours and their most popular unrated movies. Scoring only those candidates gives
the same result as scoring every user against every movie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.cooccurrence import PairStats, Values, top_k_co_occurrences
from starsift.operators.lookup import lookup
from starsift.operators.ranking import number_rows, top_per_group
from starsift.operators.skew import HotKeys
from starsift.operators.totals import average_rating_pairs
from starsift.operators.votes import CandidateStats, rank_candidates_by_votes
from starsift.plans.models.holdout import split
from starsift.plans.similarity.movies import to_baskets, is_liked
from starsift.sources.folders import publishing
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize

_PAIR_KEYS = ["user_id", "movie_id"]
_MAX_RANKS_PER_ROW = 10_000


def fit_recommender(
    pairs: DataFrame,
    model_path: str,
    n_neighbours: int = 10,
    min_common: int = 3,
    shrinkage: int = 10,
) -> None:
    """Fit the model on distinct user-movie pairs and save it to the new folder `model_path`."""
    n_users = pairs.select("user_id").distinct().count()
    rater_counts = pairs.groupBy("movie_id").agg(F.count("*").alias("n_raters"))
    movies = materialize(
        number_rows(rater_counts, [F.desc("n_raters"), "movie_id"], "place").withColumn(
            "share", F.col("n_raters") / n_users
        )
    )
    inv_n_users = 1 / max(1, n_users)

    def compute_excess_probability(stats: PairStats) -> Values:
        expected = stats.item_scale * stats.partner_scale * inv_n_users
        return (stats.n_common - expected) / (stats.item_scale + shrinkage)

    neighbour = F.struct(
        F.col("partner").alias("movie_id"),
        F.try_divide("partner_scale", F.lit(n_users)).alias("share"),
        F.col("score").alias("excess"),
    )
    neighbours = (
        top_k_co_occurrences(
            to_baskets(pairs),
            n_neighbours,
            min_common,
            compute_excess_probability,
            F.count("*"),
        )
        .filter(F.col("score") > 0)
        .groupBy(F.col("item").alias("movie_id"))
        .agg(F.collect_list(neighbour).alias("neighbours"))
    )
    with publishing(pairs.sparkSession, model_path) as staging_path:
        movies.write.parquet(f"{staging_path}/movies")
        neighbours.write.parquet(f"{staging_path}/neighbours")


def get_popular_unrated(pairs: DataFrame, model_path: str, k: int = 5) -> DataFrame:
    """Return each user's `k` most popular unrated movies: `(user_id, movie_id, share, n_rated)`."""
    movies = pairs.sparkSession.read.parquet(f"{model_path}/movies")
    return get_top_unrated(pairs, movies, k).select(*_PAIR_KEYS, "share", "n_rated")


def get_top_unrated(pairs: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` unrated `movies` by the 1-based rank `place`, with `rank_no`.

    They are always within the top `n_rated + k` ranks, so the cost is linear in the pair count.
    """
    hot_users = HotKeys(pairs, "user_id")

    def get_top_unrated_by_array(df: DataFrame) -> DataFrame:
        max_rank = k + (_count_rated_per_user(df).agg(F.max("n_rated")).first()[0] or 0)
        top_movies = materialize(movies.filter(F.col("place") <= max_rank))
        ranked_pairs = lookup(
            df.select(*_PAIR_KEYS), top_movies, "movie_id", how="left"
        )
        candidate_ranks = F.sequence(F.lit(1).cast("long"), F.size("taken") + k)
        unrated_ranks = F.posexplode(
            F.slice(F.array_except(candidate_ranks, "taken"), 1, k)
        )
        unrated = (
            hot_users.gathered(ranked_pairs.select("user_id", "place"))
            .groupBy("user_id")
            .agg(F.count("*").alias("n_rated"), F.collect_list("place").alias("taken"))
            .select("user_id", "n_rated", unrated_ranks.alias("rank_no", "place"))
        )
        return lookup(
            unrated.withColumn("rank_no", F.col("rank_no") + 1), top_movies, "place"
        )

    return hot_users.route(
        pairs,
        get_top_unrated_by_array,
        lambda df: _get_top_unrated_by_join(df, movies, k),
    )


def _get_top_unrated_by_join(pairs: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Compute `get_top_unrated` by anti-join, for users with too many ratings for one array."""
    max_rank = F.col("n_rated") + k
    chunk_start = F.col("first")
    chunk_ranks = F.sequence(
        chunk_start, F.least(max_rank, chunk_start + _MAX_RANKS_PER_ROW - 1)
    )
    candidate_ranks = (
        _count_rated_per_user(pairs)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(_MAX_RANKS_PER_ROW))),
        )
        .repartition("user_id", "first")
        .withColumn("place", F.explode(chunk_ranks))
    )
    unrated = lookup(candidate_ranks, movies, "place").join(
        pairs, _PAIR_KEYS, "left_anti"
    )
    return top_per_group(unrated.drop("first"), ["user_id"], ["place"], k)


def recommend(
    pairs: DataFrame, popular_unrated: DataFrame, model_path: str, k: int = 5
) -> DataFrame:
    """Return the top `k` movies for each user in `pairs` as `(user_id, rank_no, movie_id, score)`.

    `popular_unrated` is the output of `get_popular_unrated`.
    """
    neighbours = pairs.sparkSession.read.parquet(f"{model_path}/neighbours")
    votes = F.col("neighbours").cast(
        "array<struct<partner: bigint, base: double, vote: double>>"
    )
    rated = pairs.select(
        *_PAIR_KEYS, F.lit(True).alias("is_voting"), F.lit(None).alias("base")
    )
    user_movies = rated.union(
        popular_unrated.select(*_PAIR_KEYS, F.lit(False), "share")
    )

    def compute_mean_probability(stats: CandidateStats) -> Values:
        return stats.base + stats.vote_sum / stats.n_rated

    movie_votes = neighbours.select("movie_id", votes.alias("votes"))
    return rank_candidates_by_votes(
        user_movies, movie_votes, k, compute_mean_probability, decimals=12
    ).drop("because_movie_id")


def _count_rated_per_user(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_id").agg(F.count("*").alias("n_rated"))


def evaluate_recommender(ratings: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """Train on 90% of the user-movie pairs and write `model`, `recommendations` and `metrics`.

    A hit is a recommended pair that was held out and liked. The baseline recommends by popularity.
    """
    training, held_out = split(
        materialize(average_rating_pairs(ratings)), 10, *_PAIR_KEYS
    )
    model_path = f"{folder}/model"
    fit_recommender(training, model_path)
    baseline = materialize(get_popular_unrated(training, model_path, k))
    recommendations = write_table(
        recommend(training, baseline, model_path, k), f"{folder}/recommendations"
    )

    liked = held_out.filter(is_liked())
    hit_counts = (
        df.join(liked, _PAIR_KEYS).agg(F.count("*")).scalar().alias(name)
        for name, df in (("model_hits", recommendations), ("baseline_hits", baseline))
    )
    metrics = liked.agg(F.count("*").alias("n_held_out_likes")).select("*", *hit_counts)
    write_table(metrics, f"{folder}/metrics")
    return recommendations
