"""Jobs that read the rating, movie and user files and write the rating reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.ranking import number_lines
from starsift.operators.totals import rating_total_aggs
from starsift.plans.reports.ratings import (
    MIN_RATINGS,
    RATING_REPORTS,
    RatingReport,
    with_segments,
)
from starsift.session import run_concurrently
from starsift.sources.folders import (
    record_or_validate_run_args,
    exists,
    publishing,
    require_inputs,
)
from starsift.sources.records import (
    find_invalid_number_lines,
    parse_movies,
    parse_ratings,
    parse_users,
    raise_on_invalid_numbers,
)
from starsift.sources.tables import write_table
from starsift.sources.text_files import Paths, to_path_list, read_lines, write_delimited
from starsift.sources.workspace import materialize

# Output subfolder for lines with an invalid number. The leading underscore hides it from readers.
QUARANTINE_FOLDER = "_set_aside"


@dataclass(frozen=True)
class RatingFiles:
    """Input paths for the rating reports. Only the gender and age group reports need `users`."""

    ratings: Paths
    movies: str
    users: str | None = None

    @property
    def paths(self) -> list[str]:
        """All provided input paths."""
        return [
            *to_path_list(self.ratings),
            self.movies,
            *([self.users] if self.users else []),
        ]


class _ReportInputs(NamedTuple):
    """Rating totals, parsed movies and invalid lines derived from the input files."""

    totals: DataFrame
    movies: DataFrame
    bad_lines: DataFrame


def _scan(
    spark: SparkSession,
    files: RatingFiles,
    reports: Sequence[RatingReport],
    strict: bool,
) -> _ReportInputs:
    """Aggregate the rating files, grouping each distinct line with an invalid number separately."""
    segments = [segment for report in reports for segment in report.segments]
    if segments and not files.users:
        raise ValueError("the gender and age group reports need a user file")
    users = parse_users(read_lines(spark, files.users)) if segments else None
    bad_line = F.when(F.col("has_bad_number"), F.struct("file_name", "raw_line")).alias(
        "bad_line"
    )
    ratings = parse_ratings(read_lines(spark, files.ratings))
    n_copies = F.count("*").alias("n_copies")
    aggregated = materialize(
        with_segments(
            ratings.select("user_id", "movie_id", "rating", bad_line), users, *segments
        )
        .groupBy("movie_id", *segments, "bad_line")
        .agg(*rating_total_aggs(), n_copies)
    )
    bad_lines = aggregated.filter(F.col("bad_line").isNotNull()).select(
        "bad_line.*", "n_copies"
    )
    if "age_band" in segments:
        bad_age_lines = (
            find_invalid_number_lines(users)
            .groupBy("file_name", "raw_line")
            .agg(n_copies)
        )
        bad_lines = bad_lines.union(bad_age_lines)
    if strict:
        raise_on_invalid_numbers(bad_lines)
    movies = parse_movies(read_lines(spark, files.movies))
    return _ReportInputs(aggregated.filter(F.col("n_ratings") > 0), movies, bad_lines)


def write_rating_report(
    spark: SparkSession,
    report: RatingReport,
    files: RatingFiles,
    output_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    strict: bool = False,
) -> DataFrame:
    """Write one report to the new folder `output_dir` and return its stats and formatted lines.

    Lines with an invalid number are quarantined in `output_dir/_set_aside`, or fail the job if
    `strict` is set.
    """
    require_inputs(spark, files.paths)
    with publishing(spark, output_dir) as staging_dir:
        inputs = _scan(spark, files, [report], strict)
        report_df = materialize(report.table(inputs.totals, inputs.movies))
        report.lines(report_df, min_ratings).write.text(staging_dir)
        inputs.bad_lines.write.parquet(f"{staging_dir}/{QUARANTINE_FOLDER}")
    return report_df


def write_all_rating_reports(
    spark: SparkSession,
    files: RatingFiles,
    output_dir: str,
    *,
    min_ratings: int = MIN_RATINGS,
    strict: bool = False,
) -> list[str]:
    """Write the four reports to subfolders of `output_dir`, aggregating the ratings only once.

    Rerunning after an interruption skips completed reports. Returns the names of those written.
    """
    require_inputs(spark, files.paths)
    pending = [
        report
        for report in RATING_REPORTS
        if not exists(spark, f"{output_dir}/{report.name}")
    ]
    inputs = _scan(spark, files, pending, strict) if pending else None
    record_or_validate_run_args(
        spark, output_dir, inputs=files.paths, min_ratings=min_ratings
    )
    if pending and not exists(spark, f"{output_dir}/{QUARANTINE_FOLDER}"):
        write_table(inputs.bad_lines, f"{output_dir}/{QUARANTINE_FOLDER}")

    def write_report(report: RatingReport) -> None:
        report_df = materialize(report.table(inputs.totals, inputs.movies))
        write_delimited(
            report.lines(report_df, min_ratings), f"{output_dir}/{report.name}"
        )

    run_concurrently(spark, (partial(write_report, report) for report in pending))
    return [report.name for report in pending]


def read_rating_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the four report folders in `output_dir` as `(report, line_pos, report_line)`."""

    def read_report(name: str) -> DataFrame:
        lines = number_lines(read_lines(spark, f"{output_dir}/{name}"))
        return lines.select(F.lit(name), "line_no", "raw_line")

    report_dfs = run_concurrently(
        spark, (partial(read_report, report.name) for report in RATING_REPORTS)
    )
    return reduce(DataFrame.union, report_dfs).toDF("report", "line_pos", "report_line")
