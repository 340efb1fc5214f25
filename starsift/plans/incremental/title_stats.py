"""Mean rating and rating count per title, with a per-batch history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.catalog import get_movie_titles, totals_by_title
from starsift.operators.totals import avg_rating, compute_rating_totals
from starsift.plans.incremental.batches import BatchConsumer
from starsift.sources.versioned import AppendTable, UpsertTable
from starsift.sources.workspace import materialize

_TOTALS_SCHEMA = "title string, rating_sum double, n_ratings bigint"
_VERSIONS_SCHEMA = f"{_TOTALS_SCHEMA}, batch_no int, n_new bigint, previous_avg double"


class TitleStats(BatchConsumer):
    """Maintains running totals per title. A batch updates only the titles rated in it."""

    def __init__(self, movies: DataFrame, folder: str):
        spark = movies.sparkSession
        self._titles = materialize(get_movie_titles(movies))
        self._editions = AppendTable(spark, f"{folder}/history", _VERSIONS_SCHEMA)
        self._totals = UpsertTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, ["title"])
        self.progress = self._totals

    def current(self) -> DataFrame:
        """Return `(title, n_ratings, avg_rating)` over all applied batches."""
        return self._totals.read().select("title", "n_ratings", avg_rating())

    def history(self) -> DataFrame:
        """Return the updated statistics and previous mean for each batch and title rated in it."""
        return self._editions.read().select(
            "batch_no", "title", "n_new", "n_ratings", avg_rating(), "previous_avg"
        )

    def _apply(self, batch: DataFrame, label: str) -> None:
        movie_totals = compute_rating_totals(batch, "movie_id", "batch_no")
        batch_totals = totals_by_title(movie_totals, self._titles, "batch_no")
        old_totals = self._totals.read().toDF("title", "old_sum", "old_n")
        updated_totals = batch_totals.join(old_totals, "title", "left").select(
            "title",
            "batch_no",
            (F.col("rating_sum") + F.zeroifnull("old_sum")).alias("rating_sum"),
            (F.col("n_ratings") + F.zeroifnull("old_n")).alias("n_ratings"),
            F.col("n_ratings").alias("n_new"),
            F.try_divide("old_sum", "old_n").alias("previous_avg"),
        )
        self._editions.commit(updated_totals, label)
        self._totals.commit(self._editions.read_commit(label), label)
