"""Word counts per category and sentiment, updated incrementally for new and edited reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import lookup
from starsift.operators.sizes import materialize_for_size_stats
from starsift.operators.words import explode_tokens, without_stopwords
from starsift.plans.incremental.batches import BatchConsumer
from starsift.sources.tables import SCHEMAS
from starsift.sources.versioned import NUM_STATE_PARTITIONS, UpsertTable

_KEYS = ("category", "sentiment", "word")
_COUNTS_SCHEMA = "category string, sentiment string, word string, n bigint"


class _CurrentReviews(UpsertTable):
    """Keeps all rows from each review's latest commit, plus all rows with a null id."""

    def _merged(self, versions: DataFrame) -> DataFrame:
        latest = versions.groupBy("id").agg(F.max("version").alias("version"))
        current = lookup(
            versions,
            materialize_for_size_stats(latest),
            "id",
            "version",
            how="left_semi",
        )
        return (
            versions.filter(F.col("id").isNull())
            .unionByName(current)
            .select(*self.schema.names)
        )


class WordCounts(BatchConsumer):
    """Maintains word counts as reviews are inserted and updated.

    A batch's rows for a review replace all its earlier rows, whose word counts are subtracted. Only
    the incoming and replaced texts are tokenized. Rows with a null id are never replaced. Reviews
    are stored in `n_parts` partitions by id, and a batch reads only the affected partitions.
    """

    def __init__(
        self, stopwords: DataFrame, folder: str, n_parts: int = NUM_STATE_PARTITIONS
    ):
        spark = stopwords.sparkSession
        self._stopwords = stopwords
        merge_exprs = [F.sum("n").alias("n")]
        self._counts = UpsertTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, _KEYS, merge_exprs
        )
        self._reviews = _CurrentReviews(
            spark, f"{folder}/reviews", SCHEMAS["reviews"], ["id"], n_parts=n_parts
        )
        self.progress = self._reviews

    def counts(self) -> DataFrame:
        """Return `(category, sentiment, word, n)` for the words in the current reviews."""
        return self._counts.read().filter(F.col("n") > 0)

    def current_reviews(self) -> DataFrame:
        """Return the stored reviews that no later batch has replaced."""
        return self._reviews.read()

    def _apply(self, batch: DataFrame, label: str) -> None:
        replaced = self._reviews.read(matching=batch.select("id").dropna().distinct())
        signed_reviews = batch.withColumn("sign", F.lit(1)).unionByName(
            replaced.withColumn("sign", F.lit(-1))
        )
        deltas = (
            explode_tokens(signed_reviews, "category", "sentiment", "sign")
            .groupBy(*_KEYS)
            .agg(F.sum("sign").alias("n"))
            .filter(F.col("n") != 0)
        )
        self._counts.commit(without_stopwords(deltas, self._stopwords), label)
        self._reviews.commit(batch, label)
