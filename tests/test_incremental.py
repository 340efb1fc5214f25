"""Tests for incremental state: idempotency, out-of-order batches and crash recovery."""

import pytest

from starsift.plans.incremental.age_groups import AgeGroupStats
from starsift.plans.incremental.catalog import MovieCatalog
from starsift.plans.incremental.latest_ratings import LatestRatings
from starsift.plans.incremental.title_stats import TitleStats
from starsift.plans.incremental.word_counts import WordCounts
from tests.comparing import assert_rows_equal
from tests.files import list_paths_recursively, stopping_before


@pytest.fixture
def ratings(table):
    return table(
        "ratings", [(1, 1, 2.0, 50, 1), (1, 1, 5.0, 40, 2), (None, 1, 5.0, 60, 2)]
    )


@pytest.fixture
def movies(table):
    return table("movies", [(1, 1, "One", "Noir"), (2, 2, "Two", None)])


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1)])
def test_late_arriving_rating_does_not_overwrite_newer_rating(
    spark, ratings, tmp_path, order
):
    latest = LatestRatings(spark, str(tmp_path))
    for batch_no in order:
        latest.catch_up(ratings.filter(ratings.batch_no == batch_no))
    assert_rows_equal(latest.current.read(), [(1, 1, 2.0, 50, 1, 40)])
    assert_rows_equal(latest.quarantine.read(), [(None, 1, 5.0, 60, 2)])


def test_latest_ratings_resume_from_uncommitted_batch(spark, ratings, tmp_path):
    with stopping_before("current/commit=batch2"):
        LatestRatings(spark, str(tmp_path)).catch_up(ratings)
    latest = LatestRatings(spark, str(tmp_path))
    assert_rows_equal(latest.current.read(), [(1, 1, 2.0, 50, 1, 50)])
    assert latest.catch_up(ratings) == [2]
    assert_rows_equal(latest.current.read(), [(1, 1, 2.0, 50, 1, 40)])
    assert latest.quarantine.read().count() == 1


def test_title_stats_recover_from_crash_between_history_and_totals(
    ratings, movies, tmp_path
):
    with stopping_before("totals/commit=batch2"):
        TitleStats(movies, str(tmp_path)).catch_up(ratings)
    stats = TitleStats(movies, str(tmp_path))
    assert stats.catch_up(ratings.filter("batch_no = 2")) == [2]
    assert stats.catch_up(ratings) == []
    assert_rows_equal(
        stats.history(), [(1, "One", 1, 1, 2.0, None), (2, "One", 2, 3, 4.0, 2.0)]
    )
    assert_rows_equal(stats.current(), [("One", 3, 4.0)])


def test_title_stats_reject_out_of_order_batch(ratings, movies, tmp_path):
    stats = TitleStats(movies, str(tmp_path))
    stats.catch_up(ratings.filter("batch_no = 2"))
    with pytest.raises(ValueError, match="batch 1 comes too late"):
        stats.catch_up(ratings)


def test_review_update_retracts_word_counts_exactly_once_after_crash(table, tmp_path):
    texts = [
        (1, "old the", 1),
        (None, "bed", 1),
        (1, "new bed", 2),
        (None, "x", 2),
        (1, None, 3),
    ]
    rows = [
        (n, review_id, text, "C", "A", None, batch)
        for n, (review_id, text, batch) in enumerate(texts)
    ]
    reviews = table("reviews", rows)
    stopwords = table("stopwords", [("the",)])
    with stopping_before("reviews/commit=batch2"):
        WordCounts(stopwords, str(tmp_path)).catch_up(reviews)
    word_counts = WordCounts(stopwords, str(tmp_path))
    assert word_counts.catch_up(reviews) == [2, 3]
    assert_rows_equal(
        word_counts.counts(), [("C", None, "bed", 1), ("C", None, "x", 1)]
    )
    assert_rows_equal(
        word_counts.current_reviews().select("line_no"), [(1,), (3,), (4,)]
    )


def test_compaction_removes_superseded_reviews(spark, table, tmp_path):
    reviews = table(
        "reviews", [(n, 1, "ab" * (n + 1), "C", "A", "s", n) for n in range(8)]
    )
    word_counts = WordCounts(table("stopwords", []), str(tmp_path))
    word_counts.catch_up(reviews)
    assert_rows_equal(word_counts.counts(), [("C", "s", "ab" * 8, 1)])
    assert spark.read.parquet(*word_counts.current_reviews().inputFiles()).count() == 1


def test_movie_catalog_merge_is_idempotent(spark, table, movies, tmp_path):
    lines = table("movie_lines", [(1, "1, Uno"), (2, "01, Other, Saga")])
    catalog = MovieCatalog(spark, str(tmp_path))
    for first_status, second_status in (
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ):
        catalog.initialize(movies)
        catalog.merge(lines)
        upserted_rows = [
            ("1", "Uno", "Noir", first_status),
            ("01", "Other", "Saga", second_status),
        ]
        assert_rows_equal(
            catalog.read(), [*upserted_rows, ("2", "Two", None, "absent")]
        )


def test_age_group_stats_recover_from_crash_and_are_idempotent(
    table, ratings, movies, tmp_path
):
    lines = table("user_lines", [(1, "1, F, 19"), (2, "01, F, 70")])
    stats = AgeGroupStats(ratings, movies, str(tmp_path))
    stats.initialize(table("users", [(1, 1, "F", 18, "0", "0")]))
    with stopping_before("figures/commit=edition1"):
        stats.apply(lines)
    assert_rows_equal(stats.current(), [("One", "0-18", 2, 3.5)])

    expected_changes = [
        ("One", "0-18", 2, 3.5, 0, None),
        ("One", "18-35", 0, None, 2, 3.5),
    ]
    assert_rows_equal(stats.apply(lines), expected_changes)
    assert_rows_equal(stats.current(), [("One", "18-35", 2, 3.5)])
    paths_before = list_paths_recursively(tmp_path)
    assert_rows_equal(stats.apply(lines), [])
    assert list_paths_recursively(tmp_path) == paths_before
