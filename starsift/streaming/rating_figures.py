"""Streaming jobs that incrementally aggregate rating statistics."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.functions.times import SECONDS_PER_DAY, utc_day
from starsift.operators.catalog import (
    explode_genres,
    get_movie_genres,
    get_movie_titles,
    totals_by_title,
)
from starsift.operators.totals import (
    avg_rating,
    is_valid_timed_rating,
    merged_total_aggs,
    compute_rating_totals,
    rating_total_aggs,
)
from starsift.plans.reports.ratings import get_top_rated_title
from starsift.session import run_concurrently
from starsift.sources.records import parse_ratings
from starsift.sources.tables import SCHEMAS
from starsift.sources.versioned import AppendTable, UpsertTable
from starsift.sources.workspace import cached, materialize
from starsift.streaming.job import StreamJob, foreach_input_batch

_TITLE_TOTALS_SCHEMA = "title string, rating_sum double, n_ratings bigint"
_DAILY_TOTALS_SCHEMA = (
    "genre string, rating_day date, rating_sum double, n_ratings bigint, n_late bigint"
)
_GENRE_DAY_KEYS = ("genre", "rating_day")


class TitleRatingStream(StreamJob):
    """Tracks the average rating and count per title. Malformed lines go to `quarantine`."""

    def __init__(self, movies: DataFrame, inbox: str, folder: str):
        super().__init__(movies.sparkSession, inbox, folder)
        self._titles = materialize(get_movie_titles(movies))
        self._totals = UpsertTable(
            self.spark,
            f"{folder}/titles",
            _TITLE_TOTALS_SCHEMA,
            ["title"],
            merged_total_aggs(),
        )
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", "file_name string, raw_line string"
        )

    def result(self) -> DataFrame:
        """Return `(title, n_ratings, avg_rating, is_best)`."""
        title_stats = self._totals.read().select("title", "n_ratings", avg_rating())
        top_title = get_top_rated_title(title_stats).select("title").scalar()
        return title_stats.withColumn("is_best", F.col("title").eqNullSafe(top_title))

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "titles", parse_ratings(self._lines()).writeStream.foreachBatch(
            self._update
        )

    def _update(self, micro_batch: DataFrame, epoch_id: int) -> None:
        with cached(micro_batch) as ratings:
            self.quarantine.commit(
                ratings.filter(F.col("rating").isNull()), str(epoch_id)
            )
            batch_totals = totals_by_title(
                compute_rating_totals(ratings, "movie_id"), self._titles
            )
            self._totals.commit(batch_totals, str(epoch_id))


class GenreDailyStream(StreamJob):
    """Tracks the rating count and average per genre and day. Late ratings go to `late_rows`.

    A rating is late if it is more than `max_delay` seconds behind the maximum event time of all
    earlier input batches. A Spark watermark would silently drop such rows, so the job tracks the
    maximum event time itself.
    """

    def __init__(
        self,
        movies: DataFrame,
        inbox: str,
        folder: str,
        max_delay: int = 7 * SECONDS_PER_DAY,
    ):
        super().__init__(movies.sparkSession, inbox, folder)
        self._genres = materialize(get_movie_genres(movies))
        self._max_delay = max_delay
        self._sums = [*merged_total_aggs(), F.sum("n_late").alias("n_late")]
        self._days = UpsertTable(
            self.spark,
            f"{folder}/days",
            _DAILY_TOTALS_SCHEMA,
            _GENRE_DAY_KEYS,
            self._sums,
        )
        self._newest = AppendTable(
            self.spark, f"{folder}/newest", "batch_no int, ts bigint"
        )
        self.late_rows = AppendTable(self.spark, f"{folder}/late", SCHEMAS["ratings"])

    def result(self) -> DataFrame:
        """Return `(genre, rating_day, n_ratings, avg_rating, n_late)`, including the latest days."""
        return self._days.read().select(
            "genre", "rating_day", "n_ratings", avg_rating(), "n_late"
        )

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "days", foreach_input_batch(
            self._rows("ratings").filter(is_valid_timed_rating()), self._update
        )

    def _update(self, ratings: DataFrame, batch_no: int, commit_id: str) -> None:
        prior_batches = self._newest.read().filter(F.col("batch_no") < batch_no)
        prior_max_ts = prior_batches.agg(F.max("ts")).first()[0] or 0
        is_late = F.col("ts") < prior_max_ts - self._max_delay
        per_movie = (
            ratings.withColumn("rating", F.when(~is_late, F.col("rating")))
            .groupBy("movie_id", utc_day(F.col("ts")).alias("rating_day"))
            .agg(*rating_total_aggs(), F.count_if(is_late).alias("n_late"))
        )
        per_genre = explode_genres(per_movie.join(self._genres, "movie_id")).groupBy(
            *_GENRE_DAY_KEYS
        )
        updates = {
            self._days: per_genre.agg(*self._sums),
            self._newest: ratings.groupBy("batch_no").agg(F.max("ts").alias("ts")),
            self.late_rows: ratings.filter(is_late),
        }
        run_concurrently(
            self.spark,
            (partial(table.commit, df, commit_id) for table, df in updates.items()),
        )
