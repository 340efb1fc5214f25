"""The movie catalog, maintained by upserting incoming movie files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.lookup import get_latest_values
from starsift.sources.records import parse_movies
from starsift.sources.versioned import SnapshotTable

_SCHEMA = "movie_id string, title string, genres string, outcome string"


class MovieCatalog:
    """A table with one row per movie id, including its `outcome` from the latest merge.

    Each incoming file is a full export, so each merge commits a full snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(spark, folder, _SCHEMA)

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self._table.read()

    def initialize(self, movies: DataFrame) -> None:
        """Write the initial snapshot from `movies` if none exists."""
        snapshot = get_latest_values(movies, "movie_id", "title", "genres").withColumns(
            {"movie_id": F.col("movie_id").cast("string"), "outcome": F.lit("inserted")}
        )
        if not self._table.labels():
            self._table.commit(snapshot)

    def merge(self, movie_lines: DataFrame) -> None:
        """Upsert a movie file, keeping stored movies and values that are missing from it."""
        valid_movies = parse_movies(movie_lines).filter(F.col("title").isNotNull())
        values = F.struct("title", "genres")
        incoming = get_latest_values(
            valid_movies, "movie_id", "title", "genres"
        ).select("movie_id", values.alias("new"))
        existing = self.read().select("movie_id", values.alias("old"))
        outcome = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNull(), "absent")
            .when(values == F.col("old"), "unchanged")
            .otherwise("updated")
        )
        merged = existing.join(incoming, "movie_id", "full").withColumns(
            {
                name: F.coalesce(f"new.{name}", f"old.{name}")
                for name in ("title", "genres")
            }
        )
        self._table.commit(merged.withColumn("outcome", outcome))
