"""Tests for vantage-point tree search against brute-force nearest neighbours."""

import math

import numpy as np
import pytest

from starsift.llm import neighbours, queries
from starsift.llm.tables import read_corpus_table
from starsift.llm.vp_tree import VantagePointTree
from tests.comparing import assert_rows_equal
from tests.llm.made_up import with_conflicting_columns


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        ]
    return rows


@pytest.mark.parametrize("dimension", [1, 3, 20])
def test_approximation_factor_one_is_exact_with_many_ties(dimension):
    points = np.random.default_rng(0).integers(4, size=(900, dimension)) + 1e6
    ids = np.arange(900)
    result = VantagePointTree(ids, points, leaf_size=8).nearest(
        ids[::30], points[::30], 10
    )
    expected = brute_force_neighbours(
        dict(enumerate(points.tolist())), range(0, 900, 30)
    )
    assert list(zip(*result[:2], strict=True)) == [
        (query_id, vec_id) for query_id, _, vec_id, _ in expected
    ]


def test_approximate_search_prunes_more_within_error_bound():
    points = np.random.default_rng(1).normal(size=(8000, 4))
    ids = np.arange(8000)
    distances, comparisons = {}, {}
    for factor in (1, 2):
        tree = VantagePointTree(ids, points, leaf_size=32)
        distances[factor] = tree.nearest(ids[:100], points[:100], 10, factor)[2]
        comparisons[factor] = tree.n_compared
    assert comparisons[2] < 0.7 * comparisons[1] < 0.2 * 8000 * 100
    assert (distances[1] <= distances[2]).all() and (
        distances[2] <= 2 * distances[1]
    ).all()


def test_sharded_search_matches_brute_force_with_edge_cases(corpus):
    points = (
        np.random.default_rng(2).integers(1, 9, size=(600, 3)).astype(float).tolist()
    )
    vectors = {
        vec_id: [2.0, 2.0, 2.0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    vectors |= {-100: [1.0], -1: [3.0], -200: [1.0, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [2.0, None, 2.0],
        [2.0, math.nan, 2.0],
        [-math.inf, 2, 2],
    ]
    rows = [*vectors.items(), (None, [2.0] * 3), (3, [2.0] * 3), (1, [9.0] * 3)]
    rows += [(-300 - 100 * n, vector) for n, vector in enumerate(invalid_vectors)]
    input_df = with_conflicting_columns(corpus("embeddings", rows))
    result_df = neighbours.find_nearest_neighbours(
        input_df.filter("vec_id % 5 = 0"), input_df, 10, 1.0, 250
    )
    assert_rows_equal(
        result_df,
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0]
        ),
    )


def test_query_recall_is_at_least_90_percent(spark, large_dir):
    embeddings_df = read_corpus_table(spark, large_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    result_df = queries.find_nearest_embeddings(spark, large_dir)
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        neighbours.recall(
            result_df, spark.createDataFrame(ground_truth, result_df.schema)
        )
        >= 0.9
    )


def test_empty_input_returns_no_rows(corpus):
    empty_df = corpus("embeddings", [])
    assert neighbours.find_nearest_neighbours(empty_df, empty_df).collect() == []
