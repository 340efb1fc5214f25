"""Test the generic operators against brute-force results and under data skew."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators import words
from starsift.operators.components import connected_components
from starsift.operators.cooccurrence import compute_co_occurrences, top_k_co_occurrences
from starsift.operators.fixed_point import NotConvergedError, fixed_point
from starsift.operators.lookup import RepeatedLookup, get_latest_values, lookup
from starsift.operators.ranking import number_rows, top_per_group
from starsift.operators.sequences import OrderedGroups
from starsift.operators.skew import HotKeys
from starsift.sources.tables import read_tables
from tests.comparing import assert_rows_equal


@pytest.fixture
def skewed(cluster_like):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    return cluster_like.range(0, 6000, numPartitions=12).select(
        key.alias("key"), F.when(bucket == 0, 0).otherwise(F.col("id")).alias("value")
    )


def test_get_latest_values_ignores_null_updates(table):
    movies = table(
        "movies", [(2, 1, None, "B"), (1, 1, "old", "A"), (3, None, "x", "y")]
    )
    assert_rows_equal(
        get_latest_values(movies, "movie_id", "title", "genres"), [(1, "old", "B")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_like, skewed, how):
    lookup_df = cluster_like.range(100).select(
        F.col("id").cast("int").alias("key"), F.hex("id")
    )
    assert_rows_equal(
        lookup(skewed, lookup_df, "key", how=how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salting_distributes_duplicate_rows_and_null_keys(skewed):
    hot_keys = HotKeys(skewed, "key")
    max_group_size = (
        hot_keys.salted(skewed)
        .groupBy(*hot_keys.salted_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size <= 2000 / 3


def test_uniform_distribution_has_no_hot_keys(cluster_like):
    assert not HotKeys(cluster_like.range(5000), "id")


def test_repeated_lookups_match_plain_joins(cluster_like, skewed):
    with RepeatedLookup(skewed, "key") as by_key:
        for size in (5, 50):
            lookup_df = cluster_like.range(size).select(
                F.col("id").alias("key"), F.lit(size)
            )
            assert_rows_equal(
                by_key.join(lookup_df), skewed.join(lookup_df, "key").collect()
            )


def test_top_per_group_returns_no_extra_rows_on_ties(spark):
    df = spark.range(10).select(
        (F.col("id") % 2).alias("group"), F.lit(1).alias("n"), "id"
    )
    top_df = top_per_group(df, ["group"], [F.desc("n"), "id"], 2)
    assert_rows_equal(top_df.select("id", "rank_no"), [(0, 1), (2, 2), (1, 1), (3, 2)])


@pytest.mark.parametrize("size", [0, 5000])
def test_rows_are_numbered_across_partitions(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(session.range(size), [F.desc("id")], "place")
    assert_rows_equal(numbered_df, [(value, size - value) for value in range(size)])


@pytest.mark.parametrize(("sql_type", "step"), [("long", 100_000), ("double", 0.25)])
def test_running_aggregates_include_only_strictly_earlier_rows(
    cluster_like, sql_type, step
):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(30) * step, rng.randrange(9))
        for _ in range(900)
    ]
    events = cluster_like.createDataFrame(rows, f"key long, ts {sql_type}, value long")
    groups = OrderedGroups(
        events, ["key"], "ts", block=F.floor(F.col("ts") / (7 * step))
    )
    preceding = [[v for k, t, v in rows if k == key and t < ts] for key, ts, _ in rows]
    sums = [(*row, sum(values)) for row, values in zip(rows, preceding, strict=True)]
    maxima = [
        (*row, max(values, default=None))
        for row, values in zip(rows, preceding, strict=True)
    ]
    assert_rows_equal(groups.sum_before(events, total=F.col("value")), sums)
    assert_rows_equal(groups.max_before(events, highest=F.col("value")), maxima)


@pytest.mark.parametrize(
    ("min_common", "tile_rows"), [(1, 400), (4, 400), (12, 400), (4, 10**6)]
)
def test_co_occurrences_match_brute_force(cluster_like, min_common, tile_rows):
    rng = random.Random(2)
    baskets = [
        {item: rng.randint(1, 10) / 2 for item in [0, *rng.sample(range(1, 60), size)]}
        for size in [59, 59, 40, 30, 30, 25, *(rng.randrange(9) for _ in range(300))]
    ]
    baskets += [{item: 2.0 for item in range(step, 400, step)} for step in (1, 2)]
    counts = Counter()
    dot_products = defaultdict(float)
    for basket in baskets:
        for a, b in permutations(basket, 2):
            counts[a, b] += 1
            dot_products[a, b] += basket[a] * basket[b]
    rows = [
        (basket_id, *entry)
        for basket_id, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    df = cluster_like.createDataFrame(rows, "basket long, item long, weight double")
    expected = [
        (*pair, n, dot_products[pair]) for pair, n in counts.items() if n >= min_common
    ]
    assert_rows_equal(compute_co_occurrences(df, min_common, tile_rows), expected)

    ranked = defaultdict(list)
    for item, partner, *_ in sorted(expected, key=lambda row: (-row[2], row[1])):
        ranked[item].append((item, partner, len(ranked[item]) + 1))
    top_df = top_k_co_occurrences(
        df, 3, min_common, lambda pairs: pairs.n_common, 1.0, tile_rows
    )
    expected_top = [row for rows in ranked.values() for row in rows[:3]]
    assert_rows_equal(top_df.select("item", "partner", "rank_no"), expected_top)


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    large_basket = spark.range(300_000).select(F.lit(-1), "id")
    small_baskets = spark.range(8).select(F.floor(F.col("id") / 2), F.col("id") % 2)
    df = (
        small_baskets.union(large_basket)
        .toDF("basket", "item")
        .withColumn("weight", F.lit(2.0))
    )
    assert_rows_equal(compute_co_occurrences(df, 5), [(0, 1, 5, 20.0), (1, 0, 5, 20.0)])


def test_connected_components_handles_long_paths(spark):
    paths = spark.range(3000).filter("id % 1000 < 999").select("id", F.col("id") + 1)
    self_loop = spark.range(-1, 0).select("id", "id")
    edges = paths.union(self_loop).toDF("source", "target")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges).collect():
        nodes_by_component[component].add(node)
    expected = [{-1}, *(set(range(start, start + 1000)) for start in (0, 1000, 2000))]
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_fixed_point_converges_quickly_on_slow_contraction(spark):
    rates = np.array([0.999, 0.9, 0.5, -0.95])
    initial_df = spark.range(len(rates)).withColumn("value", F.lit(0.0))

    def step(df):
        return df.withColumn(
            "value", 1 + F.lit(rates)[F.col("id").cast("int")] * F.col("value")
        )

    solution_df = fixed_point(
        step, initial_df, "id", tolerance=1e-10, max_iterations=15
    )
    assert_rows_equal(
        solution_df, enumerate((1 / (1 - rates)).tolist()), tolerance=1e-6
    )
    with pytest.raises(NotConvergedError):
        fixed_point(step, initial_df, "id", tolerance=1e-10, max_iterations=2)


def test_stopword_join_matches_inline_filter(cluster_like, awkward_dir, monkeypatch):
    reviews, stopwords = read_tables(cluster_like, awkward_dir, "reviews", "stopwords")
    operators = (words.with_words, words.count_words)
    inline_results = [operator(reviews, stopwords).collect() for operator in operators]
    monkeypatch.setattr(words, "MAX_INLINE_STOPWORDS", 3)
    for operator, expected in zip(operators, inline_results, strict=True):
        assert_rows_equal(operator(reviews, stopwords), expected)
