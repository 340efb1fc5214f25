"""Rating statistics per title and age band, restated as users move between bands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.audience import age_band
from starsift.operators.catalog import get_movie_titles, totals_by_title
from starsift.operators.lookup import get_latest_non_null
from starsift.operators.totals import avg_rating, compute_rating_totals
from starsift.operators.users import join_user_attributes
from starsift.sources.records import parse_users
from starsift.sources.versioned import UpsertTable
from starsift.sources.workspace import materialize

_AGES_SCHEMA = "user_id bigint, age int, old_age int"
_STATS_SCHEMA = (
    "title string, age_band string, rating_sum double, n_ratings bigint, "
    "old_sum double, old_n bigint"
)
_VERSION = "edition"


class AgeGroupStats:
    """Maintains user ages and totals per title and age band for a static ratings table.

    Age changes are committed first, with their previous values, and the statistics are derived from
    that commit. If a run fails between the two commits, the next call brings the statistics in sync.
    """

    def __init__(self, ratings: DataFrame, movies: DataFrame, folder: str):
        spark = ratings.sparkSession
        self._ratings = ratings
        self._titles = get_movie_titles(movies)
        self._ages = UpsertTable(spark, f"{folder}/ages", _AGES_SCHEMA, ["user_id"])
        self._figures = UpsertTable(
            spark, f"{folder}/figures", _STATS_SCHEMA, ["title", "age_band"]
        )

    def current(self) -> DataFrame:
        """Return `(title, age_band, n_ratings, avg_rating)` for each group that has ratings."""
        stats = self._figures.read().filter(F.col("n_ratings") > 0)
        return stats.select("title", "age_band", "n_ratings", avg_rating())

    def initialize(self, users: DataFrame) -> None:
        """Load the initial ages from `users` and compute their statistics. Idempotent."""
        ages = get_latest_non_null(users, "user_id", "age").withColumn(
            "old_age", F.lit(None).cast("int")
        )
        self._ages.commit(ages, f"{_VERSION}0")
        self._follow_ages()

    def apply(self, user_lines: DataFrame) -> DataFrame:
        """Upsert ages from a user file and return old and new statistics for affected groups."""
        old_ages = self._ages.read().select("user_id", F.col("age").alias("old_age"))
        joined = _parse_latest_ages(user_lines).join(old_ages, "user_id", "left")
        changed_ages = materialize(
            joined.filter(~F.col("age").eqNullSafe(F.col("old_age")))
        )
        if not changed_ages.isEmpty():
            self._ages.commit(changed_ages, f"{_VERSION}{len(self._editions())}")
        return self._follow_ages().select(
            "title",
            "age_band",
            "old_n",
            F.try_divide("old_sum", "old_n").alias("old_avg"),
            F.col("n_ratings").alias("new_n"),
            avg_rating().alias("new_avg"),
        )

    def _editions(self) -> list[str]:
        n_versions = sum(label.startswith(_VERSION) for label in self._ages.labels())
        return [f"{_VERSION}{version}" for version in range(n_versions)]

    def _follow_ages(self) -> DataFrame:
        """Apply pending age table versions to the statistics and return the last restatement."""
        restated = self._figures.read().limit(0)
        for label in self._editions():
            if not self._figures.has(label):
                deltas = self._moved_totals(self._ages.read_commit(label))
                self._figures.commit(self._restated(deltas), label)
                restated = self._figures.read_commit(label)
        return restated

    def _moved_totals(self, changed_ages: DataFrame) -> DataFrame:
        """Compute the net change in rating totals per title and age band."""
        band_changes = changed_ages.select(
            "user_id",
            age_band(F.col("old_age")).alias("left"),
            age_band(F.col("age")).alias("entered"),
        ).filter(~F.col("left").eqNullSafe(F.col("entered")))
        totals = compute_rating_totals(
            join_user_attributes(self._ratings, band_changes),
            "movie_id",
            "left",
            "entered",
        )
        structs = (
            F.struct(
                F.col(band_col).alias("age_band"),
                (sign * F.col("rating_sum")).alias("rating_sum"),
                (sign * F.col("n_ratings")).alias("n_ratings"),
            )
            for band_col, sign in (("left", -1), ("entered", 1))
        )
        deltas = totals.select("movie_id", F.inline(F.array(*structs))).dropna(
            subset="age_band"
        )
        return totals_by_title(deltas, self._titles, "age_band")

    def _restated(self, deltas: DataFrame) -> DataFrame:
        keys = self._figures.keys
        old_totals = self._figures.read().select(
            *keys,
            F.col("rating_sum").alias("old_sum"),
            F.col("n_ratings").alias("old_n"),
        )
        return (
            deltas.join(old_totals, keys, "left")
            .fillna(0)
            .withColumn("rating_sum", F.col("old_sum") + F.col("rating_sum"))
            .withColumn("n_ratings", F.col("old_n") + F.col("n_ratings"))
        )


def _parse_latest_ages(user_lines: DataFrame) -> DataFrame:
    """Return the latest parseable age per user, skipping ids that are not canonical integers."""
    numeric_id = F.col("user_id").try_cast("bigint")
    valid_users = parse_users(user_lines).filter(
        numeric_id.cast("string") == F.col("user_id")
    )
    return get_latest_non_null(
        valid_users.withColumn("user_id", numeric_id), "user_id", "age"
    )
