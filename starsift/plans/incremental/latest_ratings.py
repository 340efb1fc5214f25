"""Incremental upserts of the latest rating per user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.totals import is_valid_timed_rating
from starsift.plans.incremental.batches import BatchConsumer
from starsift.sources.tables import SCHEMAS
from starsift.sources.versioned import AppendTable, UpsertTable

_PAIR_KEYS = ("user_id", "movie_id")
_PRECEDENCE = ("ts", "batch_no", "rating")
_CURRENT_SCHEMA = f"{SCHEMAS['ratings']}, first_ts bigint"


class LatestRatings(BatchConsumer):
    """Keeps one row per user and movie in `current` and routes invalid rows to `quarantine`.

    Deduplication keeps the latest timestamp, breaking ties by later batch, then higher rating. This
    is independent of arrival order, so a late-arriving row never overwrites a newer one.
    """

    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        latest = F.max(F.struct(*_PRECEDENCE))
        self._merge = [
            *(latest[name].alias(name) for name in _PRECEDENCE),
            F.min("first_ts").alias("first_ts"),
        ]
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", SCHEMAS["ratings"])
        self.current = UpsertTable(
            spark, f"{folder}/current", _CURRENT_SCHEMA, _PAIR_KEYS, self._merge
        )
        self.progress = self.current

    def _apply(self, batch: DataFrame, label: str) -> None:
        is_valid = is_valid_timed_rating(*_PAIR_KEYS)
        self.quarantine.commit(batch.filter(~is_valid), label)
        valid_ratings = batch.filter(is_valid).withColumn("first_ts", F.col("ts"))
        self.current.commit(valid_ratings.groupBy(*_PAIR_KEYS).agg(*self._merge), label)
