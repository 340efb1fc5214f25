"""Movie scores and user weights that account for differences in rating behaviour."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.fixed_point import fixed_point
from starsift.operators.lookup import RepeatedLookup, lookup
from starsift.operators.packed_blocks import Block, PackedBlocks, BlockChunk
from starsift.operators.sequences import OrderedGroups
from starsift.operators.sizes import materialize_for_size_stats
from starsift.operators.skew import HotKeys
from starsift.operators.totals import average_rating_pairs
from starsift.sources.workspace import RollingTable, materialize

TOLERANCE = 1e-8


def compute_bias_adjusted_means(
    ratings: DataFrame, penalty: float = 5, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each movie's mean rating, adjusted for user bias.

    Fits `rating = global mean + user bias + movie bias` by ridge regression. At the optimum, each
    movie bias is the regularized mean residual given the user biases, and vice versa.

    User-movie pairs are partitioned by user once, and user biases stay local to their blocks. Only
    the pairs of hot users, who do not fit in one block, are joined and shuffled on each iteration.
    """
    pairs = materialize(average_rating_pairs(ratings))
    mean = pairs.agg(F.avg("rating")).first()[0] or 0.0
    residual = F.col("rating") - mean - F.col("value")
    bias = (F.sum(residual) / (F.count("*") + penalty)).alias("value")
    movies = materialize(
        pairs.withColumn("value", F.lit(0.0))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_raters"), F.avg("rating").alias("avg_rating"), bias)
    )
    hot_users = HotKeys(pairs, "user_id")
    regular_pairs, hot_pairs = hot_users.split(pairs)
    sum_residuals = partial(_sum_block_residuals, mean, penalty)

    with (
        PackedBlocks(regular_pairs, "user_id", "movie_id", "rating") as blocks,
        RepeatedLookup(hot_pairs, "movie_id") as by_movie,
        RepeatedLookup(hot_pairs, "user_id") as by_user,
    ):

        def update_biases(movie_biases: DataFrame) -> DataFrame:
            residuals = blocks.apply(
                movie_biases, sum_residuals, "movie_id bigint, rest double"
            )
            if hot_users:
                user_biases = by_movie.join(movie_biases).groupBy("user_id").agg(bias)
                residuals = residuals.union(
                    by_user.join(user_biases).select("movie_id", residual)
                )
            sums = residuals.groupBy("movie_id").agg(F.sum("rest").alias("rest"))
            regularized_bias = (F.col("rest") / (F.col("n_raters") + penalty)).alias(
                "value"
            )
            return sums.join(movies, "movie_id").select("movie_id", regularized_bias)

        biases = fixed_point(update_biases, movies, "movie_id", tolerance)

    return (
        movies.drop("value")
        .join(biases, "movie_id")
        .withColumn("adjusted_rating", mean + F.col("value"))
        .drop("value")
    )


def _sum_block_residuals(mean: float, penalty: float, block: Block) -> pa.Table:
    """Fit the user biases in one block and sum the residuals per movie."""
    movie_biases = block.values["value"].to_numpy()

    def get_residuals(chunk: BlockChunk) -> np.ndarray:
        centred = chunk.measures - mean
        sums = np.bincount(chunk.groups, centred - movie_biases[chunk.keys])
        return centred - (sums / (np.bincount(chunk.groups) + penalty))[chunk.groups]

    return pa.table(
        {"movie_id": block.values["movie_id"], "rest": block.sums(get_residuals)}
    )


def compute_preference_pagerank(
    ratings: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE
) -> DataFrame:
    """Run PageRank with an edge from each movie to every movie the same user rated higher.

    The edges are quadratic in a user's rating count and are never materialized: a movie's inflow
    from one user is a running sum over that user's lower-rated movies. Dangling nodes contribute
    nothing, which after normalization is equivalent to redistributing their scores uniformly.

    User-movie pairs are partitioned by user once, so an iteration moves only scores and per-block
    sums. Only the pairs of hot users, who do not fit in one block, are joined and shuffled on each
    iteration.
    """
    pairs = materialize(average_rating_pairs(ratings))
    by_rating = OrderedGroups.by_rating(pairs, ["user_id"])
    ranked_pairs = materialize(
        by_rating.sum_before(pairs, n_lower=F.lit(1)).drop("rating")
    )
    hot_users = HotKeys(ranked_pairs, "user_id")
    regular_pairs, hot_pairs = hot_users.split(ranked_pairs)
    by_rank = OrderedGroups.by_integer(ranked_pairs, ["user_id"], "n_lower")

    with (
        PackedBlocks(regular_pairs, "user_id", "movie_id", "n_lower") as blocks,
        RepeatedLookup(hot_pairs, "movie_id") as by_movie,
    ):
        movies = ranked_pairs.select("movie_id").distinct()
        counts = blocks.apply(
            movies,
            _count_wins_and_losses,
            "movie_id bigint, n_wins bigint, n_losses bigint",
        )
        if hot_users:
            negated_ranks = hot_pairs.withColumn("n_lower", -F.col("n_lower"))
            hot_counts = by_rank.sum_before(negated_ranks, n_higher=F.lit(1))
            counts = counts.union(
                hot_counts.select("movie_id", -F.col("n_lower"), "n_higher")
            )
        totals = (F.sum(name).alias(name) for name in ("n_wins", "n_losses"))
        nodes = materialize(counts.groupBy("movie_id").agg(*totals))

        def update_scores(scores: DataFrame) -> DataFrame:
            share = F.zeroifnull(F.try_divide("value", "n_losses")).alias("share")
            shares = scores.join(nodes, "movie_id").select("movie_id", share)
            flows = blocks.apply(
                shares, _compute_inflows, "movie_id bigint, flow double"
            )
            if hot_users:
                hot_flows = by_rank.sum_before(
                    by_movie.join(materialize_for_size_stats(shares)),
                    flow=F.col("share"),
                )
                flows = flows.union(hot_flows.select("movie_id", "flow"))
            return flows.groupBy("movie_id").agg(
                (1 + damping * F.sum("flow")).alias("value")
            )

        scores = fixed_point(
            update_scores, nodes.withColumn("value", F.lit(1.0)), "movie_id", tolerance
        )

    score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return nodes.join(scores, "movie_id").select(
        "movie_id", "n_wins", score.alias("score")
    )


def _compute_rank_offsets(
    chunk: BlockChunk,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's user start, rank and user end offsets in the concatenated user rankings.

    `n_lower` is a pair's rank relative to its user's start offset.
    """
    sizes = np.bincount(chunk.groups)
    ends = sizes.cumsum()[chunk.groups]
    starts = ends - sizes[chunk.groups]
    return starts, starts + chunk.measures, ends


def _count_wins_and_losses(block: Block) -> pa.Table:
    """Count how often the users in one block rated each movie above and below another movie."""

    def count_higher(chunk: BlockChunk) -> np.ndarray:
        _, rank_offsets, ends = _compute_rank_offsets(chunk)
        return ends - rank_offsets - np.bincount(rank_offsets)[rank_offsets]

    counts = (
        block.sums(fn).astype(np.int64)
        for fn in (lambda chunk: chunk.measures, count_higher)
    )
    return pa.table(
        [block.values["movie_id"], *counts], names=["movie_id", "n_wins", "n_losses"]
    )


def _compute_inflows(block: Block) -> pa.Table:
    """Sum each movie's incoming PageRank contributions from the users in one block."""
    shares = block.values["share"].to_numpy()

    def compute_flows(chunk: BlockChunk) -> np.ndarray:
        starts, rank_offsets, _ = _compute_rank_offsets(chunk)
        prefix_sums = np.bincount(rank_offsets + 1, shares[chunk.keys]).cumsum(
            dtype=np.longdouble
        )
        return (prefix_sums[rank_offsets] - prefix_sums[starts]).astype(float)

    return pa.table(
        {"movie_id": block.values["movie_id"], "flow": block.sums(compute_flows)}
    )


def compute_user_reputations(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each user's weight, from 0 to 1, based on agreement with the weighted consensus.

    An iteration sets each movie's consensus to its weighted mean, and then each user's weight to
    `1 / (1 + mean squared deviation from the consensus)`. All weights start at 1.
    """
    pairs = materialize(average_rating_pairs(ratings))
    rating = F.col("rating")
    reputation = F.col("reputation")
    deviation = rating - F.col("consensus")
    checkpoint = RollingTable()

    with (
        RepeatedLookup(pairs, "movie_id") as by_movie,
        RepeatedLookup(pairs, "user_id") as by_user,
    ):

        def update_reputations(weighted_pairs: DataFrame) -> DataFrame:
            consensus = weighted_pairs.groupBy("movie_id").agg(
                (F.sum(reputation * rating) / F.sum(reputation)).alias("consensus")
            )
            return (
                by_movie.join(checkpoint.advance(consensus))
                .groupBy("user_id")
                .agg(
                    F.count("*").alias("n_movies"),
                    (1 / (1 + F.avg(deviation * deviation))).alias("reputation"),
                )
            )

        users = update_reputations(pairs.withColumn("reputation", F.lit(1.0)))
        for _ in range(iterations - 1):
            users = update_reputations(by_user.join(users))
        return materialize(users)
