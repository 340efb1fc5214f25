"""Streaming deduplication and change detection for rating events."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.lookup import lookup
from starsift.operators.sequences import OrderedGroups
from starsift.operators.totals import is_valid_rating, is_valid_timed_rating
from starsift.sources.tables import SCHEMAS
from starsift.sources.versioned import NUM_STATE_PARTITIONS, AppendTable, UpsertTable
from starsift.sources.workspace import cached, materialize
from starsift.streaming.job import StreamJob, foreach_input_batch

_USER_MOVIE_KEYS = ("user_id", "movie_id")
_EVENT_KEYS = (*_USER_MOVIE_KEYS, "ts", "rating")
_EVENTS_SCHEMA = (
    "user_id bigint, movie_id bigint, ts bigint, rating double, first_batch_no int"
)
_REVISIONS_SCHEMA = (
    "user_id bigint, movie_id bigint, ts bigint, batch_no int, "
    "old_ts bigint, old_rating double, new_rating double"
)


class RatingDedupStream(StreamJob):
    """Deduplicates rating events, no matter how late a duplicate arrives.

    An event is new if it has not been stored before, regardless of its age. State must never
    expire, so there is no watermark. Seen events are hashed by user into `n_parts` partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        n_parts: int = NUM_STATE_PARTITIONS,
    ):
        super().__init__(spark, inbox, folder)
        self._events = AppendTable(spark, f"{folder}/events", _EVENTS_SCHEMA)
        self._seen = UpsertTable(
            spark, f"{folder}/seen", _EVENTS_SCHEMA, _EVENT_KEYS, n_parts=n_parts
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", SCHEMAS["ratings"])

    def result(self) -> DataFrame:
        """Return one row per distinct event, with its `first_batch_no`."""
        return self._events.read()

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "events", self._rows("ratings").writeStream.foreachBatch(self._update)

    def _update(self, micro_batch: DataFrame, epoch_id: int) -> None:
        label = str(epoch_id)
        is_valid = is_valid_rating(*_USER_MOVIE_KEYS, "ts")
        with cached(micro_batch) as ratings:
            self.quarantine.commit(ratings.filter(~is_valid), label)
            first_batch_no = F.min("batch_no").alias("first_batch_no")
            events = ratings.filter(is_valid).groupBy(*_EVENT_KEYS).agg(first_batch_no)
            seen_events = self._seen.read(matching=events.select(*_EVENT_KEYS))
            self._events.commit(
                events.join(seen_events, list(_EVENT_KEYS), "left_anti"), label
            )
        self._seen.commit(self._events.read_commit(label), label)


class RatingRevisionStream(StreamJob):
    """Records each time a user changes their rating of a movie.

    An event is accepted if it is newer than all previous events for its user-movie pair; ties
    within a second go to the highest rating. Each pair's latest accepted event is stored in a state
    table. This keeps processing in the JVM and, unlike per-key state functions, lets one pair's
    events span multiple tasks. The table is hashed by user into `n_parts` partitions, and an input
    batch reads only the partitions it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        n_parts: int = NUM_STATE_PARTITIONS,
    ):
        super().__init__(spark, inbox, folder)
        self._revisions = AppendTable(spark, f"{folder}/revisions", _REVISIONS_SCHEMA)
        latest_event = F.max(
            F.struct("ts", -F.col("batch_no").cast("long"), "rating", "batch_no")
        )
        self._last_accepted = [
            latest_event[name].alias(name) for name in ("rating", "ts", "batch_no")
        ]
        self._accepted = UpsertTable(
            spark,
            f"{folder}/accepted",
            SCHEMAS["ratings"],
            _USER_MOVIE_KEYS,
            self._last_accepted,
            n_parts=n_parts,
        )

    def result(self) -> DataFrame:
        """Return one row per rating change, with the previous rating and timestamp."""
        return self._revisions.read()

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        valid_ratings = self._rows("ratings").filter(
            is_valid_timed_rating(*_USER_MOVIE_KEYS)
        )
        yield "revisions", foreach_input_batch(valid_ratings, self._update)

    def _update(self, ratings: DataFrame, batch_no: int, label: str) -> None:
        with cached(_deduplicate_and_order_events(ratings)) as ordered_events:
            events = ordered_events.withColumn("batch_no", F.lit(batch_no))
            user_movie_pairs = events.filter(F.col("previous_ts").isNull()).select(
                *_USER_MOVIE_KEYS
            )
            stored_events = materialize(self._accepted.read(matching=user_movie_pairs))
            self._revisions.commit(_detect_rating_changes(events, stored_events), label)
            self._accepted.commit(
                events.groupBy(*_USER_MOVIE_KEYS).agg(*self._last_accepted), label
            )


def _deduplicate_and_order_events(ratings: DataFrame) -> DataFrame:
    """Return one event per user-movie pair and second, with the pair's previous event in the batch.

    The same shuffle by pair is reused to find the distinct pairs and each pair's latest event.
    """
    previous_columns = (
        F.max(f"previous.{name}").alias(f"previous_{name}") for name in ("ts", "rating")
    )
    return (
        OrderedGroups.by_integer(ratings, _USER_MOVIE_KEYS, "ts")
        .max_before(ratings, previous=F.struct("ts", "rating"))
        .groupBy(*_USER_MOVIE_KEYS, "ts")
        .agg(F.max("rating").alias("rating"), *previous_columns)
    )


def _detect_rating_changes(events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return events newer than their pair's stored event that change the last accepted rating."""
    state_df = stored_events.select(
        *_USER_MOVIE_KEYS, F.struct("ts", "rating").alias("known")
    )
    is_previous_accepted = F.col("previous_ts") > F.zeroifnull("known.ts")
    old_columns = {
        f"old_{name}": F.when(
            is_previous_accepted, F.col(f"previous_{name}")
        ).otherwise(F.col("known")[name])
        for name in ("ts", "rating")
    }
    return (
        lookup(events, state_df, *_USER_MOVIE_KEYS, how="left")
        .withColumns(old_columns)
        .filter(
            (F.col("ts") > F.col("old_ts")) & (F.col("rating") != F.col("old_rating"))
        )
        .withColumnRenamed("rating", "new_rating")
    )
