"""Test the report jobs end to end: output layout, sort order, invalid input and restarts."""

from dataclasses import replace

import pytest

from starsift.plans.reports import rating_jobs, ratings, review_jobs
from starsift.sources.records import InvalidNumberError
from tests import examples
from tests.comparing import assert_rows_equal
from tests.files import (
    list_paths_recursively,
    read_part_file_lines,
    stopping_before,
    write_lines,
)


def read_report_lines(output_dir, report_names):
    return {name: read_part_file_lines(output_dir / name) for name in report_names}


def test_invalid_numbers_are_quarantined_without_affecting_report(spark, tmp_path):
    files = examples.write_rating_files(
        tmp_path, ["1, 10, n/a, 1"] * 2, ["1, M, 18-24"]
    )
    output_dir = tmp_path / "out"
    rating_jobs.write_rating_report(
        spark, ratings.AGE_GROUP_REPORT, files, str(output_dir)
    )
    assert (
        read_part_file_lines(output_dir)
        == examples.EXPECTED_RATING_REPORTS["age_group_rating_report"]
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir / rating_jobs.QUARANTINE_FOLDER)),
        [("autumn.txt", "1, 10, n/a, 1", 2), ("people.txt", "1, M, 18-24", 1)],
    )


def test_strict_mode_fails_on_invalid_rating_even_for_unknown_movie(spark, tmp_path):
    files = examples.write_rating_files(tmp_path, more_ratings=["1, 99, four, 1"])
    with pytest.raises(InvalidNumberError, match="autumn.txt.*four"):
        rating_jobs.write_all_rating_reports(
            spark, files, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_strict_mode_fails_on_invalid_age_only_if_report_uses_age(spark, tmp_path):
    files = examples.write_rating_files(tmp_path, more_users=["8, F, old"])
    output_dir = str(tmp_path / "out")
    with pytest.raises(InvalidNumberError):
        rating_jobs.write_rating_report(
            spark, ratings.AGE_GROUP_REPORT, files, output_dir, strict=True
        )
    rating_jobs.write_rating_report(
        spark, ratings.GENDER_REPORT, files, output_dir, strict=True
    )


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    files = replace(
        examples.write_rating_files(tmp_path), users=str(tmp_path / "missing.txt")
    )
    with pytest.raises(FileNotFoundError):
        rating_jobs.write_all_rating_reports(spark, files, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        review_jobs.write_all_review_reports(
            spark, files.movies, files.users, f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("figures", "winners"),
    [
        ([("b", 4.0, 5), ("a", 4.0, 6), ("c", 5.0, 4)], ["a"]),
        ([("a", 4.21, 5), ("b", 4.24, 5)], ["b"]),
        ([("", 5.0, 5), ("a", 4.0, 5)], []),
        ([("a", 0.0, 9)], []),
    ],
)
def test_get_top_rated_title(spark, figures, winners):
    stats_df = spark.createDataFrame(
        figures, "title string, avg_rating double, n_ratings long"
    )
    assert [
        row.title for row in ratings.get_top_rated_title(stats_df).collect()
    ] == winners


def test_report_is_sorted_by_title_code_points_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    titles = [
        "A",
        "A\x01B",
        "a",
        "～",
        "\U0001f3ac",
        *(f"T{number}" for number in range(200)),
    ]
    files = rating_jobs.RatingFiles(
        write_lines(
            tmp_path / "r.txt", (f"1, {movie}, 3" for movie in range(len(titles)))
        ),
        write_lines(
            tmp_path / "m.txt", (f"{n}, {title}" for n, title in enumerate(titles))
        ),
    )
    report = ratings.MOVIE_REPORT
    output_dir = tmp_path / "out"
    rating_jobs.write_rating_report(
        session, report, files, str(output_dir), min_ratings=1
    )
    *lines, footer = read_part_file_lines(output_dir)
    assert len(list(output_dir.glob("part-*"))) > 1
    assert [line.split("\t")[0] for line in lines] == sorted(titles)
    assert footer.startswith("A is the highest") and footer.endswith(
        "at least 1 ratings.\t"
    )


def test_rating_reports_resume_after_crash(spark, tmp_path):
    files = examples.write_rating_files(tmp_path)
    output_dir = tmp_path / "out"
    with stopping_before("gender_rating_report"):
        rating_jobs.write_all_rating_reports(spark, files, str(output_dir))
    completed_paths = list_paths_recursively(output_dir)
    written_reports = rating_jobs.write_all_rating_reports(
        spark, files, str(output_dir)
    )
    assert written_reports == ["gender_rating_report"]
    assert completed_paths < list_paths_recursively(output_dir)
    assert (
        read_report_lines(output_dir, examples.EXPECTED_RATING_REPORTS)
        == examples.EXPECTED_RATING_REPORTS
    )
    assert rating_jobs.write_all_rating_reports(spark, files, str(output_dir)) == []


def test_review_reports_resume_after_repeated_crashes(spark, tmp_path):
    files = examples.write_review_files(tmp_path)
    output_dir = tmp_path / "out"

    def run():
        return review_jobs.write_all_review_reports(
            spark, *files, str(output_dir), threshold=1, top=2
        )

    with stopping_before("out/tokens"):
        run()
    assert not any(path.is_dir() for path in output_dir.iterdir())
    with stopping_before("out/negative_"):
        run()
    completed_paths = list_paths_recursively(output_dir)
    assert run() == ["negative_by_aspect", "negative_words"]
    assert completed_paths < list_paths_recursively(output_dir)
    assert (
        read_report_lines(output_dir, examples.EXPECTED_REVIEW_REPORTS)
        == examples.EXPECTED_REVIEW_REPORTS
    )
    assert len(read_part_file_lines(output_dir / "tokens")) == 13
