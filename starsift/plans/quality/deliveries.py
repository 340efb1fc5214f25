"""Data quality audit for each batch of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalog import STAR_SCALE
from starsift.functions.times import is_valid_timestamp
from starsift.sources.workspace import materialize

_EVENT_KEYS = ("user_id", "movie_id", "rating", "ts")


def audit_batches(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Return the row count and the number of rows failing each quality check, per `batch_no`.

    Every occurrence of an event after the first is a duplicate, whether in the same batch or a
    later one. A row is late-arriving if an earlier batch already contained a later timestamp.
    """
    batch_counts = materialize(_aggregate_batch_counts(ratings))
    audit = summary = materialize(_summarize_row_checks(batch_counts))
    for check_counts in (
        _count_unknown_ids(batch_counts, movies, "movie_id", "n_unknown_movie"),
        _count_unknown_ids(batch_counts, users, "user_id", "n_unknown_user"),
        _count_first_occurrences(ratings),
        _count_late_rows(batch_counts, summary),
    ):
        audit = audit.join(check_counts, "batch_no", "left")
    return audit.fillna(0).select(
        "batch_no",
        "n_rows",
        "n_incomplete",
        "n_off_scale",
        "n_bad_time",
        "n_unknown_movie",
        "n_unknown_user",
        (F.col("n_rows") - F.col("n_first_copies")).alias("n_repeats"),
        "n_late",
    )


def _aggregate_batch_counts(ratings: DataFrame) -> DataFrame:
    """Aggregate each batch's counts by movie, by user and by valid timestamp in a single pass."""
    failure_conditions = {
        "n_incomplete": F.greatest(*(F.col(name).isNull() for name in _EVENT_KEYS)),
        "n_off_scale": ~F.col("rating").isin(*STAR_SCALE),
        "n_bad_time": ~is_valid_timestamp(F.col("ts")),
    }
    flagged = ratings.withColumns(
        {
            **failure_conditions,
            "time": F.when(~failure_conditions["n_bad_time"], F.col("ts")),
        }
    )
    keys = ("movie_id", "user_id", "time")
    return flagged.groupingSets(
        [("batch_no", key) for key in keys], "batch_no", *keys
    ).agg(
        (F.grouping("time") == 0).alias("is_by_time"),
        F.count("*").alias("n_rows"),
        *(F.count_if(name).alias(name) for name in failure_conditions),
    )


def _summarize_row_checks(batch_counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in batch_counts.columns
        if name.startswith("n_")
    )
    by_time = batch_counts.filter("is_by_time")
    return by_time.groupBy("batch_no").agg(*sums, F.max("time").alias("latest_ts"))


def _count_unknown_ids(
    batch_counts: DataFrame, dimension: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    unmatched = batch_counts.dropna(subset=join_key).join(
        dimension.select(join_key).distinct(), join_key, "left_anti"
    )
    return unmatched.groupBy("batch_no").agg(F.sum("n_rows").alias(output_col))


def _count_first_occurrences(ratings: DataFrame) -> DataFrame:
    events = ratings.groupBy(*_EVENT_KEYS).agg(F.min("batch_no").alias("batch_no"))
    return events.groupBy("batch_no").agg(F.count("*").alias("n_first_copies"))


def _count_late_rows(batch_counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Count rows older than their batch's watermark, the latest timestamp in any earlier batch.

    The watermarks are held in a map literal with one entry per batch.
    """
    map_entries, watermark = [], 0
    for batch in summary.select("batch_no", "latest_ts").orderBy("batch_no").collect():
        map_entries += [F.lit(batch.batch_no), F.lit(watermark)]
        watermark = max(watermark, batch.latest_ts or 0)
    batch_watermark = F.create_map(*map_entries).cast("map<int, bigint>")[
        F.col("batch_no")
    ]
    late_counts = batch_counts.filter(F.col("time") < batch_watermark)
    return late_counts.groupBy("batch_no").agg(F.sum("n_rows").alias("n_late"))
