"""Queries that replay stored tables through the streaming jobs, one input batch at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.records import parse_movies
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path
from starsift.streaming.rating_events import RatingDedupStream, RatingRevisionStream
from starsift.streaming.rating_figures import GenreDailyStream, TitleRatingStream
from starsift.streaming.replay import replay_batches, replay_lines
from starsift.streaming.reviews import ComplaintAlertStream, TopWordsStream

# The review file is a single input batch, so its lines are split into this many batches for replay.
_NUM_REVIEW_BATCHES = 4


def stream_title_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title report's statistics, updating them as each rating file arrives.

    `is_best` flags the current top title. Invalid lines are quarantined without failing the stream.
    """
    rating_lines, movie_lines = read_tables(
        spark, data_dir, "rating_lines", "movie_lines"
    )
    job = TitleRatingStream(parse_movies(movie_lines), *_new_stream_paths(spark))
    return replay_lines(job, rating_lines, F.col("file_name"))


def stream_genre_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rating statistics per genre, finalized after one week.

    Ratings that arrive later than that are counted in `n_late` and stored in a side table.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return replay_batches(GenreDailyStream(movies, *_new_stream_paths(spark)), ratings)


def stream_rating_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of rating events.

    `first_batch_no` is the first input batch that contained the event.
    """
    job = RatingDedupStream(spark, *_new_stream_paths(spark))
    return replay_batches(job, read_table(spark, data_dir, "ratings"))


def stream_rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of rating revisions with the old and new values.

    Duplicates, unchanged ratings and events older than the latest one seen produce no entry.
    """
    job = RatingRevisionStream(spark, *_new_stream_paths(spark))
    return replay_batches(job, read_table(spark, data_dir, "ratings"))


def stream_top_category_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five words for each category and sentiment.

    Tokens are also stored, and counts are maintained for all words, even outside the top five.
    """
    lines, stopwords = read_tables(spark, data_dir, "review_lines", "stopwords")
    batch_key = F.pmod(F.xxhash64("line_no"), F.lit(_NUM_REVIEW_BATCHES))
    return replay_lines(
        TopWordsStream(stopwords, *_new_stream_paths(spark)), lines, batch_key
    )


def stream_negative_aspect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aspects with a rising complaint rate.

    Each input batch is compared with a baseline of all earlier batches. `is_alert` flags a
    complaint rate of at least 1.5 times the baseline.
    """
    job = ComplaintAlertStream(spark, *_new_stream_paths(spark))
    return replay_batches(job, read_table(spark, data_dir, "reviews"))


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "inbox"), scratch_path(spark, "stream")
