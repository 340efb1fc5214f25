"""Test that streams match batch results after a mid-batch crash followed by a backlog."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starsift.plans.reports.queries import review_tokens
from starsift.registry import load_sql_definition
from starsift.sources.records import parse_movies
from starsift.sources.tables import read_table
from starsift.streaming import queries
from starsift.streaming.rating_events import RatingDedupStream, RatingRevisionStream
from starsift.streaming.rating_figures import GenreDailyStream, TitleRatingStream
from starsift.streaming.reviews import ComplaintAlertStream, TopWordsStream
from tests.comparing import assert_matches_sql, assert_rows_equal, select
from tests.files import stopping_before, write_lines


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "state")


@pytest.fixture
def stored(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def write_input_batch(job, df, batch_name):
    if "raw_line" in df.columns:
        df.select("raw_line").write.text(f"{job.inbox}/{batch_name}")
    else:
        df.write.parquet(f"{job.inbox}/{batch_name}")


@pytest.fixture
def run_with_stops(tmp_path, awkward_dir):
    """Simulate a crash before a table commit, then another before Spark commits the micro-batch."""

    def run(job, df, table_name, query):
        is_first_batch = F.expr(
            "batch_no < 0" if "batch_no" in df.columns else "line_no % 3 = 0"
        )
        write_input_batch(job, df.filter(is_first_batch), "first")
        with stopping_before(f"{table_name}/commit=", StreamingQueryException):
            job.catch_up()
        job.catch_up()
        for commit_file in tmp_path.glob("state/checkpoints/*/commits/*"):
            commit_file.unlink()
        write_input_batch(job, df.filter(~is_first_batch), "backlog")
        job.catch_up()
        assert_matches_sql(job.result(), load_sql_definition(query), awkward_dir)

    return run


def test_title_rating_stats(stored, folders, run_with_stops, awkward_dir):
    job = TitleRatingStream(parse_movies(stored("movie_lines")), *folders)
    run_with_stops(
        job, stored("rating_lines"), "titles", queries.stream_title_rating_stats
    )
    malformed_sql = r"""SELECT raw_line FROM rating_lines
        WHERE split_part(raw_line, ', ', 3) NOT SIMILAR TO '\s*[+-]?\d+(\.\d+)?\s*'"""
    assert_rows_equal(
        job.quarantine.read().select("raw_line"), select(awkward_dir, malformed_sql)
    )


def test_file_with_old_modification_time_is_processed(table, folders, tmp_path):
    job = TitleRatingStream(parse_movies(table("movie_lines", [(1, "7, T")])), *folders)
    write_lines(tmp_path / "inbox" / "new.txt", ["1, 7, 4"])
    old_file = write_lines(tmp_path / "old.txt", ["2, 7, 2"])
    os.utime(old_file, (10**9, 10**9))
    with job.running("0 seconds") as (query,):
        query.processAllAvailable()
        os.rename(old_file, tmp_path / "inbox" / "old.txt")
        query.processAllAvailable()
    assert_rows_equal(job.result(), [("T", 2, 3.0, False)])


def test_daily_genre_stats(stored, folders, run_with_stops, awkward_dir):
    job = GenreDailyStream(stored("movies"), *folders)
    run_with_stops(job, stored("ratings"), "days", queries.stream_genre_daily_ratings)
    late_rows_sql = """WITH usable AS (FROM ratings WHERE isfinite(rating) AND ts BETWEEN 1 AND 4e9)
        FROM usable u
        WHERE ts < (SELECT max(ts) FROM usable WHERE batch_no < u.batch_no) - 604800"""
    assert_rows_equal(job.late_rows.read(), select(awkward_dir, late_rows_sql))


def test_deduplication(stored, folders, run_with_stops, awkward_dir, spark):
    job = RatingDedupStream(spark, *folders)
    run_with_stops(job, stored("ratings"), "events", queries.stream_rating_dedup)
    incomplete_sql = """FROM ratings
        WHERE user_id IS NULL OR movie_id IS NULL OR ts IS NULL OR isfinite(rating) IS NOT TRUE"""
    assert_rows_equal(job.quarantine.read(), select(awkward_dir, incomplete_sql))
    events = job.result().collect()
    write_input_batch(job, stored("ratings"), "all-again")
    job.catch_up()
    assert_rows_equal(job.result(), events)


def test_redelivered_event_is_deduplicated_after_clock_rollback(
    spark, table, folders, tmp_path
):
    job = RatingDedupStream(spark, *folders)
    write_input_batch(job, table("ratings", [(1, 1, 4.0, 9, 1)]), "first")
    job.catch_up()
    write_input_batch(
        job, table("ratings", [(1, 1, 4.0, 9, 2), (1, 1, 5.0, 9, 2)]), "second"
    )
    with stopping_before("events/commit=", StreamingQueryException):
        job.catch_up()
    # The replayed micro-batch reads its timestamp from this offset log entry, so set it to 1970.
    offset_file = tmp_path / "state/checkpoints/events/offsets/1"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1", offset_file.read_text())
    )
    offset_file.with_name(".1.crc").unlink()
    job.catch_up()
    assert_rows_equal(job.result(), [(1, 1, 9, 4.0, 1), (1, 1, 9, 5.0, 2)])


def test_revisions(stored, folders, run_with_stops, spark):
    job = RatingRevisionStream(spark, *folders)
    run_with_stops(job, stored("ratings"), "accepted", queries.stream_rating_revisions)


def test_top_words(stored, folders, run_with_stops, awkward_dir, spark):
    job = TopWordsStream(stored("stopwords"), *folders)
    run_with_stops(
        job, stored("review_lines"), "top_words", queries.stream_top_category_words
    )
    tokens = spark.read.parquet(job.token_table)
    assert_matches_sql(tokens, load_sql_definition(review_tokens), awkward_dir)


def test_complaint_stats(stored, folders, run_with_stops, spark):
    job = ComplaintAlertStream(spark, *folders)
    run_with_stops(
        job, stored("reviews"), "alerts", queries.stream_negative_aspect_alerts
    )


def test_alert_fires_once_at_exact_threshold(spark, table, folders):
    job = ComplaintAlertStream(spark, *folders)
    for batch_no, n_negative in ((1, 4), (2, 6), (3, 7)):
        sentiments = ["negative"] * n_negative + ["positive"] * (10 - n_negative)
        rows = [
            (0, 1, "", "C", "BEDS", sentiment, batch_no) for sentiment in sentiments
        ]
        write_input_batch(job, table("reviews", rows), str(batch_no))
        job.catch_up()
    assert_rows_equal(job.alerts.read(), [(2, "BEDS", 10, 6, 10, 4, True)])
