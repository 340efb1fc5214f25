"""Backtest recommendation strategies by replaying rating batches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.lookup import lookup
from starsift.operators.ranking import number_rows
from starsift.operators.skew import HotKeys
from starsift.operators.totals import is_valid_rating
from starsift.plans.models.recommender import get_top_unrated
from starsift.plans.similarity.movies import MIN_LIKED_RATING, recommend_also_liked
from starsift.session import run_concurrently
from starsift.sources.tables import list_batch_numbers
from starsift.sources.workspace import cached, materialize, scratch_scope

_PAIR_KEYS = ["user_id", "movie_id"]
_METRICS_SCHEMA = (
    "batch_no int, strategy string, n_users bigint, n_targets bigint, n_listed bigint, "
    "n_movies bigint, n_hits bigint, mrr double"
)


def backtest_strategies(
    ratings: DataFrame, k: int = 5, min_raters: int = 5
) -> DataFrame:
    """Evaluate each strategy's top-`k` recommendations per batch, built from earlier batches only.

    A target is a movie liked in the batch by an existing user who had not rated it before. Every
    user with a target gets recommendations, and `mrr` is the mean reciprocal rank of their first hit.

    The ratings are partitioned by user once and reused for every batch's history and targets.
    """
    valid_ratings = ratings.filter(is_valid_rating(*_PAIR_KEYS)).select(
        *_PAIR_KEYS, "rating", "batch_no"
    )
    hot_users = HotKeys(valid_ratings, "user_id")
    regular_ratings, hot_ratings = hot_users.split(valid_ratings)
    with cached(hot_users.gathered(regular_ratings)) as by_user:
        # Materialize the cache: the optimizer only sees its partitioning once it is populated.
        by_user.count()
        run_batch = partial(
            _backtest_batch, by_user, hot_ratings if hot_users else None, k, min_raters
        )
        jobs = (
            partial(run_batch, batch_no) for batch_no in list_batch_numbers(ratings)[1:]
        )
        metrics = [
            row for rows in run_concurrently(ratings.sparkSession, jobs) for row in rows
        ]
    return ratings.sparkSession.createDataFrame(metrics, _METRICS_SCHEMA)


def _build_history_and_targets(
    by_user: DataFrame, heavy: DataFrame | None, batch_no: int
) -> DataFrame:
    """Return `(user_id, movie_id, rating, is_served)` for historical pairs and targets.

    Targets have a null `rating`. `is_served` flags users with at least one target.
    """
    is_earlier = F.col("batch_no") < batch_no
    is_history = F.col("rating").isNotNull()
    has_history = F.bool_or(is_history)
    has_like = F.bool_or(~is_history)

    def get_history_and_likes(df: DataFrame) -> DataFrame:
        history_mean = F.avg(F.when(is_earlier, F.col("rating"))).alias("rating")
        batch_mean = F.avg(F.when(~is_earlier, F.col("rating"))).alias("delivered")
        means = (
            df.filter(F.col("batch_no") <= batch_no)
            .groupBy(*_PAIR_KEYS)
            .agg(history_mean, batch_mean)
        )
        return means.filter(is_history | (F.col("delivered") >= MIN_LIKED_RATING)).drop(
            "delivered"
        )

    user_window = Window.partitionBy("user_id")
    has_target = has_history.over(user_window) & has_like.over(user_window)
    pairs = get_history_and_likes(by_user).withColumn("is_served", has_target)
    if heavy is not None:
        hot_pairs = materialize(get_history_and_likes(heavy))
        user_flags = hot_pairs.groupBy("user_id").agg(
            (has_history & has_like).alias("is_served")
        )
        pairs = pairs.unionByName(lookup(hot_pairs, materialize(user_flags), "user_id"))
    return pairs.filter(is_history | F.col("is_served"))


def _backtest_batch(
    by_user: DataFrame, heavy: DataFrame | None, k: int, min_raters: int, batch_no: int
) -> list[tuple]:
    """Return one metrics row per strategy, or an empty list if the batch has no targets."""
    with scratch_scope(by_user.sparkSession):
        pairs = materialize(_build_history_and_targets(by_user, heavy, batch_no))
        targets = pairs.filter(F.col("rating").isNull()).select(*_PAIR_KEYS)
        n_users, n_targets = targets.agg(
            F.count_distinct("user_id"), F.count("*")
        ).first()
        if not n_targets:
            return []

        by_strategy = _recommend_by_strategy(
            pairs.filter(F.col("rating").isNotNull()), k, min_raters
        )
        labelled_dfs = (
            df.select(F.lit(strategy).alias("strategy"), *_PAIR_KEYS, "rank_no")
            for strategy, df in by_strategy.items()
        )
        recommendations = materialize(reduce(DataFrame.union, labelled_dfs))
        counts = recommendations.groupBy("strategy").agg(
            F.count("*"), F.count_distinct("movie_id")
        )
        hits = (
            recommendations.join(targets, _PAIR_KEYS)
            .groupBy("strategy", "user_id")
            .agg(F.count("*").alias("n"), F.min("rank_no").alias("first"))
            .groupBy("strategy")
            .agg(
                F.sum("n").alias("n_hits"),
                (F.sum(1 / F.col("first")) / n_users).alias("mrr"),
            )
        )
        metrics = {
            strategy: values
            for strategy, *values in counts.join(hits, "strategy", "left")
            .fillna(0)
            .collect()
        }
    return [
        (batch_no, strategy, n_users, n_targets, *metrics.get(strategy, (0, 0, 0, 0.0)))
        for strategy in by_strategy
    ]


def _recommend_by_strategy(
    history: DataFrame, k: int, min_raters: int
) -> dict[str, DataFrame]:
    mean = F.round(F.avg("rating"), 9).alias("mean")
    movie_stats = materialize(
        history.groupBy("movie_id").agg(F.count("*").alias("n"), mean)
    )
    target_user_history = history.filter(F.col("is_served"))

    def recommend_top_by(candidates: DataFrame, column: str) -> DataFrame:
        ranking = number_rows(candidates, [F.desc(column), "movie_id"], "place")
        return get_top_unrated(target_user_history, ranking, k)

    return {
        "most_rated": recommend_top_by(movie_stats, "n"),
        "best_rated": recommend_top_by(
            movie_stats.filter(F.col("n") >= min_raters), "mean"
        ),
        "also_liked": recommend_also_liked(history, target_user_history, k),
    }
