"""Set similarity join on users' rated movies, using prefix filtering (Wang, Li and Feng, 2012).

With each user's movies sorted by ascending popularity, two similar users must share several movies
in the prefixes of both lists. Only prefixes are joined, so a very popular movie, which sorts last,
generates no candidates. It still counts during verification, and there are no false negatives.
To handle skew, the self-join on a movie found in many prefixes is split into tiles of bounded size.

Users with identical sets are deduplicated to one representative and expanded again in the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import uniform_hash
from starsift.operators.lookup import lookup
from starsift.operators.sequences import OrderedGroups
from starsift.operators.sizes import repartition_by_keys
from starsift.operators.totals import is_valid_rating
from starsift.sources.workspace import materialize

_MIN_PREFIX_OVERLAP = 3
_TOLERANCE_FACTOR = 1 - 1e-9
_TILE_SIZE = 200
_PAIR_KEYS = ("user_id", "movie_id")


def find_similar_raters(
    ratings: DataFrame, min_jaccard: float = 0.5, min_movies: int = 10
) -> DataFrame:
    """Return `(user_a, user_b, n_common, jaccard)` for similar users with at least `min_movies`."""
    pairs = materialize(
        ratings.filter(is_valid_rating(*_PAIR_KEYS)).select(*_PAIR_KEYS).distinct()
    )
    user_groups = materialize(_group_identical_sets(pairs, min_movies))
    representatives = user_groups.filter(F.col("user_id") == F.col("proxy"))
    user_movies = materialize(
        lookup(pairs, representatives.select("user_id", "size"), "user_id")
    )
    candidates = materialize(
        _generate_candidate_pairs(user_movies, min_jaccard, min_movies)
    )
    similar = _compute_jaccard(candidates, user_movies).filter(
        F.col("jaccard") >= min_jaccard
    )
    identical = representatives.filter(F.col("n_twins") > 1).select(
        "proxy", "proxy", "size", F.lit(1.0)
    )
    return _expand_group_matches(materialize(similar.union(identical)), user_groups)


def _group_identical_sets(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Return `(user_id, size, proxy, n_twins)`; `proxy` is the lowest user id with the same set.

    Sets are compared by their size and a 128-bit fingerprint.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "movie_id")) for seed in (1, 2))
    users = materialize(
        user_movies.groupBy("user_id")
        .agg(F.count("*").alias("size"), F.struct(*hashes).alias("fingerprint"))
        .filter(F.col("size") >= min_movies)
    )
    distinct_sets = users.groupBy("size", "fingerprint").agg(
        F.min("user_id").alias("proxy"), F.count("*").alias("n_twins")
    )
    return lookup(users, distinct_sets, "size", "fingerprint").drop("fingerprint")


def _compute_jaccard(candidates: DataFrame, user_movies: DataFrame) -> DataFrame:
    """Return `(small, large, n_common, jaccard)` by probing the larger set with the smaller."""
    probes = lookup(
        user_movies.select(*_PAIR_KEYS).toDF("small", "movie_id"), candidates, "small"
    )
    jaccard = F.col("n_common") / (F.col("both_sizes") - F.col("n_common"))
    return (
        probes.join(
            user_movies.select(*_PAIR_KEYS).toDF("large", "movie_id"),
            ["large", "movie_id"],
        )
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("n_common"))
        .select("small", "large", "n_common", jaccard.alias("jaccard"))
    )


def _expand_group_matches(matches: DataFrame, user_groups: DataFrame) -> DataFrame:
    """Expand matches between representatives into user pairs, salting the join for large groups."""
    members = user_groups.select(
        F.col("proxy").alias("large"),
        F.col("user_id").alias("other"),
        F.ceil(F.col("n_twins") / _TILE_SIZE).alias("n_tiles"),
    )
    with_tile_counts = matches.join(
        members.select("large", "n_tiles").distinct(), "large"
    )
    salted = lookup(
        user_groups.select(F.col("proxy").alias("small"), "user_id"),
        with_tile_counts,
        "small",
    )
    salted = salted.withColumn("tile", F.pmod(F.xxhash64("user_id"), F.col("n_tiles")))
    replicated = members.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    return (
        repartition_by_keys(salted, "large", "tile")
        .join(replicated.hint("merge"), ["large", "tile"])
        .filter(
            (F.col("small") != F.col("large")) | (F.col("user_id") < F.col("other"))
        )
        .select(
            F.least("user_id", "other").alias("user_a"),
            F.greatest("user_id", "other").alias("user_b"),
            "n_common",
            "jaccard",
        )
    )


def _generate_candidate_pairs(
    user_movies: DataFrame, min_jaccard: float, min_movies: int
) -> DataFrame:
    """Return `(small, large, both_sizes)` for user pairs with enough prefix overlap."""
    overlap_ratio = _TOLERANCE_FACTOR * min_jaccard / (1 + min_jaccard)
    prefix_overlap = max(
        1, min(_MIN_PREFIX_OVERLAP, math.ceil(overlap_ratio * 2 * min_movies))
    )

    # `reach` bounds the total overlap if the movie is among the first `prefix_overlap` shared ones.
    size, max_overlap = F.col("size"), F.col("reach")
    prefixes = materialize(
        _with_rarity_rank(user_movies)
        .withColumn(
            "reach", F.least(size, size - F.col("n_rarer") + prefix_overlap - 1)
        )
        .filter(max_overlap >= _TOLERANCE_FACTOR * min_jaccard * size)
        .select("movie_id", "user_id", "size", "reach")
    )
    matches = _self_join_prefixes(
        prefixes, can_be_small=max_overlap >= overlap_ratio * 2 * size
    )
    total_size = F.col("small_size") + F.col("large_size")
    return (
        matches.filter(_is_smaller_user())
        .filter(F.least("small_reach", "large_reach") >= overlap_ratio * total_size)
        .groupBy("small", "large", total_size.alias("both_sizes"))
        .count()
        .filter(F.col("count") >= prefix_overlap)
        .drop("count")
    )


def _self_join_prefixes(prefixes: DataFrame, can_be_small: Column) -> DataFrame:
    """Self-join the prefixes on movie, in tiles of about `_TILE_SIZE` users per side."""
    grid_sizes = prefixes.groupBy("movie_id").agg(
        F.ceil(F.count("*") / _TILE_SIZE).alias("side")
    )
    hot_keys = materialize(grid_sizes.filter(F.col("side") > 1))
    tiled = lookup(prefixes, hot_keys, "movie_id", how="left").fillna({"side": 1})
    salt = F.pmod(F.xxhash64("user_id"), F.col("side"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("side") - 1))

    def build_join_side(df: DataFrame, name: str, *axes: str) -> DataFrame:
        columns = ["movie_id", name, f"{name}_size", f"{name}_reach", *axes]
        return df.select("movie_id", "user_id", "size", "reach", salt, all_salts).toDF(
            *columns
        )

    join_keys = ["movie_id", "row", "column"]
    large = repartition_by_keys(
        build_join_side(tiled, "large", "row", "column"), *join_keys
    )
    small = build_join_side(tiled.filter(can_be_small), "small", "column", "row")
    return large.join(small.hint("merge"), join_keys)


def _is_smaller_user() -> Column:
    small = F.col("small_size")
    large = F.col("large_size")
    return (small < large) | ((small == large) & (F.col("small") < F.col("large")))


def _with_rarity_rank(user_movies: DataFrame) -> DataFrame:
    """Add `n_rarer`, the number of the user's movies with fewer raters; a hash breaks ties."""
    popularity = user_movies.groupBy("movie_id").agg(
        (F.count("*") + uniform_hash(F.col("movie_id"))).alias("popularity")
    )
    groups = OrderedGroups(
        user_movies, ["user_id"], "popularity", block=F.round(F.log("popularity"), 3)
    )
    return groups.sum_before(
        lookup(user_movies, popularity, "movie_id"), n_rarer=F.lit(1)
    )
