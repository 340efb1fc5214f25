"""Streaming jobs that compute top words and complaint alerts from reviews."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.ranking import top_per_group
from starsift.plans.reports.reviews import (
    TOKEN_SCHEMA,
    TOP_N,
    count_tokens,
    extract_labelled_tokens,
)
from starsift.sources.records import parse_reviews
from starsift.sources.versioned import AppendTable, SnapshotTable
from starsift.streaming.job import StreamJob, commit_stateful_batch

# Enough state partitions to hold counts for a few hundred million words.
VOCABULARY_PARTITIONS = 16

_GROUP_KEYS = ("category", "sentiment")
_TOP_WORDS_SCHEMA = (
    "category string, sentiment string, rank_no int, word string, n bigint"
)
_COMPLAINTS_SCHEMA = (
    "batch_no int, aspect string, n_rows bigint, n_negative bigint, "
    "prior_rows bigint, prior_negative bigint, is_alert boolean"
)


class TopWordsStream(StreamJob):
    """Appends review tokens to a table and publishes the top words per category and sentiment.

    Word counts are kept in Spark's state store. Counts only increase, so only the previous top
    words and the words updated in a micro-batch need ranking, rather than the whole vocabulary.
    """

    def __init__(
        self,
        stopwords: DataFrame,
        inbox: str,
        folder: str,
        top: int = TOP_N,
        state_partitions: int = VOCABULARY_PARTITIONS,
    ):
        super().__init__(stopwords.sparkSession, inbox, folder, state_partitions)
        self.token_table = f"{folder}/tokens"
        self._stopwords = stopwords
        self._size = top
        self._top = SnapshotTable(self.spark, f"{folder}/top_words", _TOP_WORDS_SCHEMA)

    def result(self) -> DataFrame:
        """Return `(category, sentiment, rank_no, word, n)`."""
        return self._top.read()

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        tokens = extract_labelled_tokens(parse_reviews(self._lines()), self._stopwords)
        yield "tokens", tokens.writeStream.format("parquet").option(
            "path", self.token_table
        )
        stored_tokens = self.spark.readStream.schema(TOKEN_SCHEMA).parquet(
            self.token_table
        )
        counts = count_tokens(stored_tokens, *_GROUP_KEYS, "word")
        yield "top_words", counts.writeStream.outputMode("update").foreachBatch(
            self._publish
        )

    def _publish(self, updated_counts: DataFrame, epoch_id: int) -> None:
        candidates = (
            updated_counts.unionByName(self._top.read().drop("rank_no"))
            .groupBy(*_GROUP_KEYS, "word")
            .agg(F.max("n").alias("n"))
        )
        ranked = top_per_group(
            candidates, _GROUP_KEYS, [F.desc("n"), "word"], self._size
        )
        commit_stateful_batch(self._top, ranked, epoch_id)


class ComplaintAlertStream(StreamJob):
    """Emits an alert when an aspect's complaint rate spikes in an input batch.

    An alert requires at least `min_complaints` negative reviews and a complaint rate of at least
    `spike_ratio` times the rate across all earlier batches. The state holds one row per input
    batch and aspect.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        min_complaints: int = 5,
        spike_ratio: float = 1.5,
    ):
        super().__init__(spark, inbox, folder, state_partitions=4)
        self._min_complaints = min_complaints
        self._jump = spike_ratio
        self._figures = SnapshotTable(spark, f"{folder}/figures", _COMPLAINTS_SCHEMA)
        self.alerts = AppendTable(spark, f"{folder}/alerts", _COMPLAINTS_SCHEMA)

    def result(self) -> DataFrame:
        """Return row and complaint counts, prior totals and `is_alert` per batch and aspect."""
        return self._figures.read()

    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        counts = (
            self._rows("reviews")
            .dropna(subset=["aspect", "sentiment"])
            .groupBy("batch_no", "aspect")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("sentiment") == "negative").alias("n_negative"),
            )
        )
        yield "alerts", counts.writeStream.outputMode("complete").foreachBatch(
            self._publish
        )

    def _publish(self, counts: DataFrame, epoch_id: int) -> None:
        aspect_window = Window.partitionBy("aspect").orderBy("batch_no")
        prior_window = aspect_window.rowsBetween(Window.unboundedPreceding, -1)
        n_rows = F.col("n_rows")
        n_negative = F.col("n_negative")
        prior_rows = F.zeroifnull(F.sum(n_rows).over(prior_window))
        prior_negative = F.zeroifnull(F.sum(n_negative).over(prior_window))
        # Cross-multiply to compare rates, using doubles to avoid 64-bit integer overflow.
        is_spike = (
            n_negative.cast("double") * prior_rows
            >= self._jump * prior_negative * n_rows
        )
        is_alert = (n_negative >= self._min_complaints) & (prior_rows > 0) & is_spike
        complaint_stats = counts.withColumns(
            {
                "prior_rows": prior_rows,
                "prior_negative": prior_negative,
                "is_alert": is_alert,
            }
        )
        commit_stateful_batch(self._figures, complaint_stats, epoch_id)
        triggered_alerts = self._figures.read().filter("is_alert")
        new_alerts = triggered_alerts.join(
            self.alerts.read(), ["batch_no", "aspect"], "left_anti"
        )
        self.alerts.commit(new_alerts, str(epoch_id))
