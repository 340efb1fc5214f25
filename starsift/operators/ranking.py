"""Ranking and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.workspace import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group by `order_by`, with a 1-based `rank_no`.

    Spark applies the limit before the shuffle as well (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a task shuffles at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def number_runs(df: DataFrame, run_key: Column, output_col: str) -> DataFrame:
    """Add a global 1-based row number across presorted runs, ordering the runs by `run_key`.

    A run is a contiguous range of one partition, such as a file split. The rows are not shuffled:
    only per-run counts are collected, and per-run offsets are broadcast.
    """
    indexed_df = materialize(
        df.withColumns({"_run": run_key, "_id": F.monotonically_increasing_id()})
    )
    run_stats = (
        indexed_df.groupBy("_run")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .orderBy("_run")
        .toArrow()
    )
    run_sizes = run_stats["size"].to_numpy()
    offsets = run_sizes.cumsum() - run_sizes + 1 - run_stats["first_id"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        run_stats.select(["_run"]).append_column(output_col, [offsets])
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_run")
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_id")).drop(
        "_run", "_id"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number using a distributed sort on `order_by`."""
    return number_runs(df.orderBy(*order_by), F.spark_partition_id(), output_col)


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_no` from `read_lines` with a 1-based line number across files in path order."""
    file_split = F.struct("line_no.file_path", "line_no.file_block_start")
    numbered_lines = number_runs(lines, file_split, "_number")
    return numbered_lines.withColumn("line_no", F.col("_number")).drop("_number")
