"""Deletion of departed users, their ratings and their contribution to the movie totals."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.lookup import lookup
from starsift.operators.totals import avg_rating, compute_rating_totals
from starsift.sources import folders
from starsift.sources.tables import SCHEMAS
from starsift.sources.workspace import materialize, scratch_scope

_TABLE_SCHEMAS = {
    "users": SCHEMAS["users"],
    "ratings": SCHEMAS["ratings"],
    "movie_totals": "movie_id bigint, n_ratings bigint, avg_rating double",
}
_GENERATION_PREFIX = "generation="
_LEADING_INTEGER = r"\A[\x00-\x20]*([+-]?[0-9]+)"


class PurgeRecord(NamedTuple):
    """Audit record of one purge. Contains no user identifiers."""

    n_users: int
    n_ratings: int


def find_departed_users(users: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Return each `user_id` in `users` that is missing from the user file.

    Only the leading id is parsed, so an otherwise malformed line still prevents its user's deletion.
    """
    leading_id = F.regexp_extract("raw_line", _LEADING_INTEGER, 1).try_cast("bigint")
    active_ids = user_lines.select(leading_id.alias("user_id")).distinct()
    return (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(active_ids, "user_id", "left_anti")
    )


class RatingStore:
    """Stores the `users`, `ratings` and `movie_totals` tables and supports purging users.

    The tables and the purge audit log share one generation directory. A purge publishes the next
    generation with a single atomic rename, so a failure never leaves partially updated state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def initialize(self, users: DataFrame, ratings: DataFrame) -> None:
        """Write the initial generation if none exists."""
        if not self._generations():
            with folders.publishing_removably(
                self._spark, self._generation(0)
            ) as staging:
                self._write(staging, users, ratings)
                folders.write_json(self._spark, f"{staging}/erasures.json", [])

    def read(self, table: str) -> DataFrame:
        """Read `table` from the current generation. The result is valid until the next purge."""
        return self._read(self._generations()[-1], table)

    def erasures(self) -> list[PurgeRecord]:
        """Return the audit record of each purge, oldest first."""
        records = folders.read_json(
            self._spark, f"{self._generations()[-1]}/erasures.json"
        )
        return [PurgeRecord(*record) for record in records]

    def purge(self, user_lines: DataFrame) -> list[str]:
        """Delete the users missing from a full user file. If there are none, nothing is written.

        Removes old generations written by this run. Returns the directories left by earlier runs:
        they may still contain purged rows, so the caller must remove them to complete the purge.
        """
        with scratch_scope(self._spark):
            departed_ids = materialize(
                find_departed_users(self.read("users"), user_lines)
            )
            if not departed_ids.isEmpty():
                self._erase(departed_ids)
        old_paths = self._generations()[:-1] + folders.list_staging_paths(
            self._spark, self._folder
        )
        return [
            path for path in old_paths if not folders.remove_if_owned(self._spark, path)
        ]

    def _erase(self, departed_ids: DataFrame) -> None:
        users = self.read("users")
        ratings = self.read("ratings")
        history = self.erasures()
        retained = (
            lookup(df, departed_ids, "user_id", how="left_anti")
            for df in (users, ratings)
        )
        with folders.publishing_removably(
            self._spark, self._generation(len(history) + 1)
        ) as staging:
            self._write(staging, *retained)
            n_deleted_ratings = ratings.count() - self._read(staging, "ratings").count()
            audit_log = [*history, PurgeRecord(departed_ids.count(), n_deleted_ratings)]
            folders.write_json(self._spark, f"{staging}/erasures.json", audit_log)

    def _write(self, generation_dir: str, users: DataFrame, ratings: DataFrame) -> None:
        users.write.parquet(f"{generation_dir}/users")
        ratings.write.parquet(f"{generation_dir}/ratings")
        movie_ratings = self._read(generation_dir, "ratings").filter(
            F.col("movie_id").isNotNull()
        )
        totals = compute_rating_totals(movie_ratings, "movie_id").select(
            "movie_id", "n_ratings", avg_rating()
        )
        totals.write.parquet(f"{generation_dir}/movie_totals")

    def _read(self, generation_dir: str, table: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{generation_dir}/{table}"
        )

    def _generation(self, generation_no: int) -> str:
        return f"{self._folder}/{_GENERATION_PREFIX}{generation_no:09d}"

    def _generations(self) -> list[str]:
        names = folders.list_visible_names(self._spark, self._folder)
        return [
            f"{self._folder}/{name}"
            for name in names
            if name.startswith(_GENERATION_PREFIX)
        ]
