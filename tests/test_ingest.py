"""Tests for loads and exports, including quarantining and overwrite semantics on reload."""

import pytest

from starsift.plans.ingest import enriched, export, loads
from starsift.sources.records import InvalidNumberError
from tests import examples
from tests.comparing import assert_rows_equal
from tests.files import read_part_file_lines, write_lines


def test_reloading_rating_file_overwrites_only_its_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    write_lines(input_dir / "a.txt", ["1, 010, 4, 7", "1, 2, x", ""])
    write_lines(input_dir / "b.txt", ["2, 3, 5, soon"])
    loaded = loads.load_rating_files(spark, str(input_dir), table_dir)
    assert_rows_equal(
        loaded.rows, [("a.txt", "1", "010", 4.0, 7), ("b.txt", "2", "3", 5.0, None)]
    )
    invalid_rows = [("a.txt", "1, 2, x", "bad_number"), ("a.txt", "", "too_few_fields")]
    assert_rows_equal(loaded.quarantine, invalid_rows)

    loaded = loads.load_rating_files(
        spark, write_lines(input_dir / "a.txt", ["cut"]), table_dir
    )
    assert_rows_equal(loaded.rows, [("b.txt", "2", "3", 5.0, None)])
    assert_rows_equal(loaded.quarantine, [("a.txt", "cut", "too_few_fields")])


@pytest.mark.parametrize("layout", ["{}", "file_name={}/part-0.txt"])
def test_reloading_empty_file_deletes_its_previous_rows(spark, tmp_path, layout):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    write_lines(input_dir / layout.format("a b+é.txt"), ["1, 2, 4, 7", "cut"])
    write_lines(input_dir / layout.format("c.txt"), ["2, 3, 5, 8"])
    loads.load_rating_files(spark, str(input_dir), table_dir)
    write_lines(tmp_path / "again" / layout.format("a b+é.txt"), [])
    loaded = loads.load_rating_files(spark, str(tmp_path / "again"), table_dir)
    assert_rows_equal(loaded.rows, [("c.txt", "2", "3", 5.0, 8)])
    assert_rows_equal(loaded.quarantine, [])


def test_movie_lines_without_title_are_quarantined(spark, tmp_path):
    loaded = loads.load_movie_file(
        spark, examples.write_rating_files(tmp_path).movies, f"{tmp_path}/t"
    )
    corrected_row = ("10", "Alpha (2001)", ["Drama", "Comedy"], 2001, 2)
    assert_rows_equal(loaded.rows.filter("movie_id in ('10', '15')"), [corrected_row])
    assert_rows_equal(loaded.quarantine, [("catalog.txt", "15", "too_few_fields")])


def test_invalid_age_keeps_previous_value_or_raises_in_strict_mode(spark, tmp_path):
    path = write_lines(tmp_path / "u.txt", ["1, M, 18, 4, 01234", "1, F, old", "2"])
    with pytest.raises(InvalidNumberError):
        loads.load_user_file(spark, path, str(tmp_path / "table"), strict=True)
    assert not (tmp_path / "table").exists()
    loaded = loads.load_user_file(spark, path, str(tmp_path / "table"))
    assert_rows_equal(loaded.rows, [("1", "F", 18, "0-18", "4", "01234")])
    invalid_rows = [
        ("u.txt", "1, F, old", "bad_number"),
        ("u.txt", "2", "too_few_fields"),
    ]
    assert_rows_equal(loaded.quarantine, invalid_rows)


def test_reloading_reviews_does_not_create_duplicates(spark, tmp_path):
    path = write_lines(tmp_path / "r.csv", ['7;"a;b";C;A;positive', " "])
    for _ in range(2):
        rows = loads.load_review_file(spark, path, str(tmp_path / "table"))
        assert_rows_equal(rows, [(7, '"a', 'b"', "C", "A", 6)])


def test_export_replaces_embedded_delimiters_and_newlines(table, tmp_path):
    rows = [(1, 5, "a;b\r\nc", "C", "A", "s", 1), (2, 6, ' "\t\\ ', "C", "A;", None, 1)]
    reviews = table("reviews", [*rows, (3, None, None, None, None, None, 1)])
    exported = export.export_reviews(reviews, str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out") == [
        "5;a b  c;C;A;s",
        '6; "\t\\ ;C;A ;',
        ";;;;",
    ]
    assert exported.n_altered == 2


def test_re_enriching_batch_preserves_other_batches(table, tmp_path):
    ratings = table("ratings", [(1, 1, 4.0, 5, 1), (1, 1, 3.0, 6, 2)])
    users = table("users", [(1, 1, "f", 30, "0", "0")])
    for title, batches in (("old", ratings), ("new", ratings.filter("batch_no = 2"))):
        movies = table("movies", [(1, 1, title, "G")])
        enriched_ratings = enriched.store_enriched_ratings(
            batches, movies, users, str(tmp_path)
        )
    assert_rows_equal(
        enriched_ratings.select("batch_no", "title", "gender"),
        [(1, "old", "F"), (2, "new", "F")],
    )
