"""Check the iterative graph jobs against dense linear algebra reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from starsift.plans.graph import queries
from tests import brute_force
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def setups(setups, spark, small_dir):
    """Override the "ordinary" setup with a dataset small enough for dense matrices."""
    return {**setups, "ordinary": (spark, small_dir)}


def columns_to_rows(ids, *columns):
    return zip(ids, *(column.tolist() for column in columns), strict=True)


@pytest.mark.job(run=queries.bias_adjusted_movie_scores)
def test_biases_solve_normal_equations(result, data_dir):
    users, movies, ratings = brute_force.build_rating_matrix(data_dir)
    rated = ~np.isnan(ratings)
    mean = np.nanmean(ratings)
    normal_matrix = np.block(
        [[np.diag(rated.sum(1) + 5), rated], [rated.T, np.diag(rated.sum(0) + 5)]]
    )
    residual_sums = np.concatenate([np.nansum(ratings - mean, axis) for axis in (1, 0)])
    biases = np.linalg.solve(normal_matrix, residual_sums)[len(users) :]
    expected = columns_to_rows(
        movies, rated.sum(0), np.nanmean(ratings, 0), mean + biases
    )
    assert_rows_equal(result, expected, tolerance=1e-7)


@pytest.mark.job(run=queries.movie_preference_pagerank)
def test_pagerank_matches_stationary_distribution_of_full_graph(result, data_dir):
    _, movies, ratings = brute_force.build_rating_matrix(data_dir)
    weights = sum(row[:, None] < row[None, :] for row in ratings)
    n = len(movies)
    out_weights = weights.sum(1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    expected = columns_to_rows(movies, weights.sum(0), scores)
    assert_rows_equal(result, expected, tolerance=1e-6)


@pytest.mark.job(run=queries.rater_reputation)
def test_reputation_after_ten_iterations(result, data_dir):
    users, _, ratings = brute_force.build_rating_matrix(data_dir)
    rated = ~np.isnan(ratings)
    weights = np.ones(len(users))
    for _ in range(10):
        consensus = weights @ np.nan_to_num(ratings) / (weights @ rated)
        weights = 1 / (1 + np.nanmean((ratings - consensus) ** 2, 1))
    assert_rows_equal(result, columns_to_rows(users, rated.sum(1), weights))


@pytest.mark.job(run=queries.rating_graph_components)
def test_connected_components_match_transitive_closure(result, data_dir):
    _, movies, ratings = brute_force.build_rating_matrix(data_dir)
    rated = 1.0 - np.isnan(ratings)
    reachable = np.sign(rated.T @ rated)
    for _ in range(len(movies).bit_length()):
        reachable = np.sign(reachable @ reachable)
    component_ids = np.array(movies)[reachable.argmax(1)]
    expected = columns_to_rows(
        movies, component_ids, (reachable > 0).sum(1), (rated @ reachable > 0).sum(0)
    )
    assert_rows_equal(result, expected)


@pytest.mark.job(run=queries.word_polarity_propagation)
def test_polarity_after_ten_iterations(result, data_dir):
    adjacency = defaultdict(Counter)
    for words in brute_force.load_review_tokens(data_dir):
        for a, b in pairwise(words):
            if a != b:
                adjacency[a][b] += 1
                adjacency[b][a] += 1
    seeds = {queries.POSITIVE_SEED_WORD: 1.0, queries.BAD: 0.0}
    polarity = dict.fromkeys(adjacency, 0.5) | seeds
    for _ in range(10):
        polarity = {
            word: sum(polarity[neighbour] * n for neighbour, n in neighbours.items())
            / neighbours.total()
            for word, neighbours in adjacency.items()
        } | seeds
    expected = [
        (word, len(neighbours), polarity[word])
        for word, neighbours in adjacency.items()
    ]
    assert_rows_equal(result, expected)
