"""Broadcast and repartitioning decisions based on the optimizer's size estimates."""

from pyspark.sql import DataFrame

from starsift.sources.workspace import materialize

# Spark's default minimum file split size, and the smallest input size that justifies the overhead
# of a task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 32 * 2**10


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` to correct a likely size overestimate, unless it is already broadcastable."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame too small for one split per core, ahead of expensive per-row work.

    Larger and streaming DataFrames are returned unchanged, so this never shuffles more than a few
    megabytes per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = 0 if df.isStreaming else _estimate_size_bytes(df) // n_cores
    should_repartition = _MIN_TASK_BYTES <= bytes_per_core < _MIN_SPLIT_BYTES
    return df.repartition(n_cores) if should_repartition else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of work that is expensive relative to the input size.

    The partition count is explicit so that AQE does not coalesce the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
