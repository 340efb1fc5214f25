"""Test purging departed users: deleted rows, retained rows and on-disk cleanup."""

import pyarrow.parquet as pq
import pytest

from starsift.plans.incremental.purge import RatingStore
from starsift.sources import folders
from tests.comparing import assert_rows_equal
from tests.files import list_paths_recursively, stopping_before

RETAINED_RATINGS = [
    (1, 7, 2.0, 1, 1),
    (1, 7, 2.0, 1, 1),
    (None, 7, 5.0, 2, 1),
    (99, None, 1.0, 3, 2),
]
PURGED_RATINGS = [(3, 7, 0.5, 4, 1), (3, 8, 4.0, 5, 2), (4, None, None, None, 2)]


@pytest.fixture
def store(spark, table, tmp_path) -> RatingStore:
    ids = [1, 2, 3, 3, 4, -5, None]
    users = table(
        "users", [(n, user_id, "F", 30, "1", "12345") for n, user_id in enumerate(ids)]
    )
    rating_store = RatingStore(spark, str(tmp_path))
    rating_store.initialize(users, table("ratings", RETAINED_RATINGS + PURGED_RATINGS))
    return rating_store


@pytest.fixture
def user_lines(table):
    # Synthetic lines, most of them intentionally malformed.
    lines = ["1, F, 30", f"\t+{'0' * 30}2;M", "-5x", "x3", "40", "9" * 30, ""]
    return table("user_lines", list(enumerate(lines)))


def read_stored_user_ids(store_dir) -> set:
    tables = (pq.ParquetFile(path).read() for path in store_dir.rglob("*.parquet"))
    return {row.get("user_id") for table in tables for row in table.to_pylist()}


def test_interrupted_purge_resumes_and_deletes_data_from_disk(
    spark, store, user_lines, tmp_path
):
    with stopping_before("generation=000000001"):
        store.purge(user_lines)
    assert_rows_equal(store.read("ratings"), RETAINED_RATINGS + PURGED_RATINGS)

    restarted_store = RatingStore(spark, str(tmp_path))
    assert restarted_store.purge(user_lines) == []
    assert_rows_equal(restarted_store.read("ratings"), RETAINED_RATINGS)
    assert_rows_equal(restarted_store.read("movie_totals"), [(7, 3, 3.0)])
    assert read_stored_user_ids(tmp_path) == {1, 2, -5, 99, None}

    paths_before = list_paths_recursively(tmp_path)
    assert (
        restarted_store.purge(user_lines) == []
        and list_paths_recursively(tmp_path) == paths_before
    )
    assert restarted_store.erasures() == [(2, 3)]


def test_directories_from_earlier_runs_are_reported_but_not_deleted(
    store, user_lines, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_REMOVABLE", set())
    stale_dirs = [
        tmp_path / "generation=000000000",
        tmp_path / "_draft-of-a-killed-run",
    ]
    stale_dirs[1].mkdir()
    assert store.purge(user_lines) == list(map(str, stale_dirs))
    assert all(path.is_dir() for path in stale_dirs)
    assert_rows_equal(store.read("ratings"), RETAINED_RATINGS)
