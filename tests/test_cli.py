"""End-to-end tests for the CLI commands."""

import re

import pytest

from starsift.cli import main
from starsift.registry import discover_queries
from tests import examples
from tests.comparing import assert_rows_equal
from tests.files import read_part_file_lines, write_lines

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, **options) -> int:
    argv = [command]
    for name, value in options.items():
        values = [] if value is True else value if isinstance(value, list) else [value]
        argv += [f"--{name.replace('_', '-')}", *map(str, values)]
    return main(argv)


@pytest.mark.parametrize("report", ["movie", "genre", "gender", "age_group"])
def test_rating_report_writes_output_and_does_not_overwrite(tmp_path, capsys, report):
    options = {
        **vars(examples.write_rating_files(tmp_path)),
        "output": tmp_path / "out",
    }
    if report in ("movie", "genre"):
        del options["users"]
    command = f"{report.replace('_', '-')}-report"
    assert run(command, **options) == 0
    assert run(command, **options) == 1
    assert "output exists already" in capsys.readouterr().err
    assert (
        read_part_file_lines(tmp_path / "out")
        == examples.EXPECTED_RATING_REPORTS[f"{report}_rating_report"]
    )


def test_strict_mode_returns_nonzero_exit_code_on_malformed_input(tmp_path, capsys):
    files = examples.write_rating_files(tmp_path, more_ratings=["1, 10, n/a"])
    assert (
        run("rating-reports", **vars(files), output=tmp_path / "out", strict=True) == 1
    )
    assert "bad number in autumn.txt" in capsys.readouterr().err


def test_review_jobs_run_in_sequence_and_write_expected_reports(tmp_path, capsys):
    reviews, stopwords = examples.write_review_files(tmp_path)
    tokens_dir = tmp_path / "tokens"
    input_options = {"reviews": reviews, "stopwords": stopwords}
    jobs = {
        "review-tokens": {**input_options, "output": tokens_dir},
        "review-statistics": {"tokens": tokens_dir, "reviews": reviews, "threshold": 1},
        "top-aspects": {"tokens": tokens_dir, "top": 2},
        "top-words": {"tokens": tokens_dir, "top": 2},
        "top-category-words": {
            **input_options,
            "top": 2,
            "output": tmp_path / "last" / "top5_words",
        },
    }
    for command, options in jobs.items():
        options.setdefault("output", tmp_path / command)
        assert run(command, **options) == 0
        assert re.search("GENERAL|ROOMS", capsys.readouterr().out)
        assert run(command, **options) == 1
    actual_reports = {
        path.name: read_part_file_lines(path)
        for path in tmp_path.glob("*/*")
        if path.is_dir()
    }
    assert actual_reports == examples.EXPECTED_REVIEW_REPORTS


def test_check_lines_reports_line_numbers_and_counts(spark, tmp_path):
    files = examples.write_rating_files(tmp_path)
    assert (
        run(
            "check-lines",
            movies=files.movies,
            users=files.users,
            output=tmp_path / "out",
        )
        == 0
    )
    lines_df = spark.read.parquet(f"{tmp_path}/out/lines")
    malformed_lines = [(5, "13, Gamma (2004)"), (7, "15")]
    assert_rows_equal(
        lines_df,
        [(*line, "too_few_fields", False, "movie_lines") for line in malformed_lines],
    )
    expected_counts = [
        ("movie_lines", 7, "too_few_fields", 2),
        ("user_lines", 4, None, 0),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/counts"), expected_counts)


def test_stream_command_processes_available_files(tmp_path, capsys):
    write_lines(tmp_path / "inbox" / "first.txt", examples.FIRST_RATINGS)
    options = {
        "movies": examples.write_rating_files(tmp_path).movies,
        "state": tmp_path / "state",
    }
    assert run("stream-title-ratings", inbox=tmp_path / "inbox", **options) == 0
    assert "Alpha (2001)" in capsys.readouterr().out


def test_named_queries_are_listed_and_run(spark, tmp_path, capsys, small_dir):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert (
        run("query", name="top_rated_movie", tables=small_dir, output=tmp_path / "best")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "best")).count() == 1
    assert run("query", name="no_such_query", tables=small_dir) == 1
    assert run("query", name="top_rated_movie", tables=tmp_path / "nowhere") == 1
