"""Tests that approximate queries stay within their stated error bounds."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import pairwise

import pytest

from starsift.operators.users import get_user_segments
from starsift.plans.estimates import phrases, queries, reach, sample
from starsift.sources.tables import read_table, read_tables, stored_row_id
from tests import brute_force
from tests.comparing import assert_rows_equal, select

VALID_RATINGS_SQL = "SELECT movie_id, rating FROM ratings WHERE isfinite(rating)"
TIMESTAMPED_RATINGS_SQL = """SELECT user_id, movie_id, ts FROM ratings
    WHERE isfinite(rating) AND user_id IS NOT NULL AND ts BETWEEN 1 AND 4e9"""


def raters_by_genre_and_month(data_dir):
    genres = brute_force.load_movie_genres(data_dir)
    raters = defaultdict(list)
    for user, movie, ts in select(data_dir, TIMESTAMPED_RATINGS_SQL):
        for genre in genres.get(movie, ()):
            raters[genre, datetime.fromtimestamp(ts, UTC).date().replace(day=1)].append(
                user
            )
    return raters


def expected_distinct_raters(raters, genre, start, end):
    monthly_raters = (
        users for (g, m), users in raters.items() if g == genre and start <= m <= end
    )
    return pytest.approx(len(set().union(*monthly_raters)), rel=0.05, abs=2)


@pytest.mark.job(run=queries.approx_genre_reach)
def test_monthly_reach(result, data_dir):
    raters = raters_by_genre_and_month(data_dir)
    rows = result.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(u)) for key, u in raters.items()
    )
    for genre, month, _, monthly_reach, cumulative_reach in rows:
        assert monthly_reach == expected_distinct_raters(raters, genre, month, month)
        assert cumulative_reach == expected_distinct_raters(
            raters, genre, date.min, month
        )


def test_date_range_reach_is_estimated_from_stored_sketches(spark, small_dir, tmp_path):
    sketch_dir = str(tmp_path / "sketches")
    raters = raters_by_genre_and_month(small_dir)
    reach.store_reach_sketches(
        *read_tables(spark, small_dir, "ratings", "movies"), sketch_dir
    )
    rows = reach.estimate_reach_between(
        spark, sketch_dir, date(2024, 3, 15), date(2024, 8, 2)
    ).collect()
    assert rows
    for genre, _, estimate in rows:
        assert estimate == expected_distinct_raters(
            raters, genre, date(2024, 3, 1), date(2024, 8, 1)
        )


@pytest.mark.parametrize("error", [1 / 10_000, 1 / 1000])
def test_frequent_phrases(session, data_dir, error):
    exact_counts = Counter(
        " ".join(words[start : start + 3])
        for words in brute_force.load_review_tokens(data_dir)
        for start in range(len(words) - 2)
    )
    tolerance = error * exact_counts.total()
    tables = read_tables(session, data_dir, "reviews", "stopwords")
    rows = phrases.find_frequent_phrases(*tables, error=error).collect()
    assert {row.n_total for row in rows} == {exact_counts.total()}
    assert {row.phrase for row in rows} >= {
        phrase for phrase, n in exact_counts.items() if n > 2 * tolerance
    }
    for phrase, estimate, _ in rows:
        assert exact_counts[phrase] >= tolerance
        assert 0 <= exact_counts[phrase] - estimate <= tolerance


@pytest.mark.job(run=queries.approx_rating_gap_quantiles)
def test_gap_quantiles(result, session, data_dir):
    age_bands = dict(
        get_user_segments(read_table(session, data_dir, "users"))
        .drop("gender")
        .collect()
    )
    timestamps_by_user = defaultdict(set)
    gaps = defaultdict(list)
    for user, _, ts in select(data_dir, TIMESTAMPED_RATINGS_SQL):
        timestamps_by_user[user].add(ts)
    for user, timestamps in timestamps_by_user.items():
        for earlier, later in pairwise(sorted(timestamps)):
            gaps[age_bands.get(user) or "unknown"].append(later - earlier)
    rows = result.collect()
    assert {row.age_band: row.n_gaps for row in rows} == {
        b: len(g) for b, g in gaps.items()
    }
    for band, n_gaps, *estimates in rows:
        sorted_gaps = sorted(gaps[band])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sorted_gaps
            assert bisect_left(sorted_gaps, estimate) <= (quantile + 0.005) * n_gaps
            assert bisect_right(sorted_gaps, estimate) >= (quantile - 0.005) * n_gaps


@pytest.mark.job(run=queries.sampled_genre_means)
def test_sampled_means(result, data_dir):
    genres = brute_force.load_movie_genres(data_dir)
    ratings = defaultdict(list)
    for movie, rating in select(data_dir, VALID_RATINGS_SQL):
        for genre in genres.get(movie, ()):
            ratings[genre].append(rating)
    rows = result.collect()
    assert {row.genre for row in rows} == set(ratings)
    for genre, n_ratings, n_sampled, mean in rows:
        assert (n_ratings, n_sampled) == (len(ratings[genre]), min(n_ratings, 1000))
        tolerance = (
            5 * statistics.pstdev(ratings[genre]) / 1000**0.5
            if n_ratings > 1000
            else 1e-9
        )
        assert mean == pytest.approx(statistics.fmean(ratings[genre]), abs=tolerance)


def test_sample_depends_on_seed_but_not_partitioning(spark, cluster_like, awkward_dir):
    def draw_sample(session, seed):
        tables = read_tables(session, awkward_dir, "ratings", "movies")
        return sample.sample_per_genre(*tables, stored_row_id(), size=20, seed=seed)

    baseline = draw_sample(spark, seed=1).collect()
    assert_rows_equal(draw_sample(cluster_like, seed=1), baseline)
    assert set(draw_sample(spark, seed=2).collect()) != set(baseline)
    assert all(row.weight == max(row.n_ratings / 20, 1) for row in baseline)


def test_duplicate_rows_are_sampled_independently(table):
    ratings = table("ratings", [(1, 1, 1.0, 1, 1)] * 5000 + [(1, 1, 5.0, 1, 1)] * 5000)
    sampled = sample.sample_per_genre(
        ratings, table("movies", [(1, 1, "T", "G")]), stored_row_id()
    )
    assert sample.estimate_genre_means(sampled).first().approx_avg == pytest.approx(
        3, abs=0.32
    )
