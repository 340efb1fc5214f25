"""Streaming commands that process files as they arrive in a directory."""

from pyspark.sql import SparkSession

from starsift.cli.results import write_or_show
from starsift.sources.records import parse_movies
from starsift.sources.tables import read_table
from starsift.sources.text_files import read_lines, read_stopwords
from starsift.sources.versioned import NUM_STATE_PARTITIONS
from starsift.streaming.job import StreamJob
from starsift.streaming.rating_events import RatingDedupStream, RatingRevisionStream
from starsift.streaming.rating_figures import GenreDailyStream, TitleRatingStream
from starsift.streaming.reviews import (
    VOCABULARY_PARTITIONS,
    ComplaintAlertStream,
    TopWordsStream,
)


def stream_title_ratings(
    spark: SparkSession,
    inbox: str,
    movies: str,
    state: str,
    output: str | None = None,
    follow: bool = False,
) -> None:
    """Update per-title statistics from a stream of rating text files."""
    _run(
        TitleRatingStream(parse_movies(read_lines(spark, movies)), inbox, state),
        output,
        follow,
    )


def stream_genre_days(
    spark: SparkSession,
    inbox: str,
    tables: str,
    state: str,
    output: str | None = None,
    follow: bool = False,
) -> None:
    """Update daily per-genre statistics from a stream of Parquet ratings."""
    _run(
        GenreDailyStream(read_table(spark, tables, "movies"), inbox, state),
        output,
        follow,
    )


def stream_dedup(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str | None = None,
    follow: bool = False,
    state_partitions: int = NUM_STATE_PARTITIONS,
) -> None:
    """Deduplicate and store events from a stream of Parquet ratings."""
    _run(RatingDedupStream(spark, inbox, state, state_partitions), output, follow)


def stream_revisions(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str | None = None,
    follow: bool = False,
    state_partitions: int = NUM_STATE_PARTITIONS,
) -> None:
    """Record rating revisions from a stream of Parquet ratings."""
    _run(RatingRevisionStream(spark, inbox, state, state_partitions), output, follow)


def stream_top_words(
    spark: SparkSession,
    inbox: str,
    stopwords: str,
    state: str,
    output: str | None = None,
    follow: bool = False,
    state_partitions: int = VOCABULARY_PARTITIONS,
) -> None:
    """Update the top words from a stream of review text files."""
    stopwords_df = read_stopwords(spark, stopwords)
    _run(
        TopWordsStream(stopwords_df, inbox, state, state_partitions=state_partitions),
        output,
        follow,
    )


def stream_alerts(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str | None = None,
    follow: bool = False,
) -> None:
    """Alert on complaint spikes in a stream of Parquet reviews."""
    _run(ComplaintAlertStream(spark, inbox, state), output, follow)


def _run(job: StreamJob, output: str | None, follow: bool) -> None:
    if follow:
        with job.running():
            job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    write_or_show(job.result(), output)
