"""Replay historical data through a streaming job one batch at a time, e.g. for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.sources.folders import list_visible_names, move
from starsift.sources.workspace import scratch_path
from starsift.streaming.job import StreamJob


def replay_batches(job: StreamJob, df: DataFrame) -> DataFrame:
    """Replay `df` as Parquet files in `batch_no` order and return the job's result."""
    staging_dir = scratch_path(job.spark, "outbox")
    df.withColumn("delivery", F.col("batch_no")).write.partitionBy("delivery").parquet(
        staging_dir
    )
    partition_dirs = list_visible_names(job.spark, staging_dir)
    return _replay_files(
        job,
        staging_dir,
        sorted(partition_dirs, key=lambda name: int(name.partition("=")[2])),
    )


def replay_lines(job: StreamJob, lines: DataFrame, batch_key: Column) -> DataFrame:
    """Replay `raw_line` as text files, one batch per `batch_key`, and return the job's result."""
    staging_dir = scratch_path(job.spark, "outbox")
    lines.select(batch_key.alias("delivery"), "raw_line").write.partitionBy(
        "delivery"
    ).text(staging_dir)
    return _replay_files(job, staging_dir, list_visible_names(job.spark, staging_dir))


def _replay_files(
    job: StreamJob, staging_dir: str, partition_dirs: list[str]
) -> DataFrame:
    with job.running(interval="0 seconds") as queries:
        for name in partition_dirs:
            move(
                job.spark,
                f"{staging_dir}/{name}",
                f"{job.inbox}/{name.replace('=', '-')}",
            )
            for query in queries:
                query.processAllAvailable()
    return job.result()
