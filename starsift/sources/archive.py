"""Restore archived input files as text, so that the file-based jobs can be rerun on them.

The archive stores each input file as a table with one row per line.
"""

from functools import partial

from pyspark.sql import SparkSession

from starsift.session import run_concurrently
from starsift.sources.tables import read_table
from starsift.sources.workspace import scratch_path

# Line order matters only in these files, where later lines override earlier ones.
_ORDERED_TABLES = ("movie_lines", "user_lines")


def restore_file(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a line table, or the stopword list, as text in scratch space and return the path."""
    lines = read_table(spark, data_dir, table)
    if table in _ORDERED_TABLES:
        lines = lines.orderBy("line_no")
    writer = lines.drop("line_no").dropna().write
    if "file_name" in lines.columns:
        writer = writer.partitionBy("file_name")
    path = scratch_path(spark, table)
    writer.text(path)
    return path


def restore_files(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Restore several tables concurrently and return their paths in argument order."""
    return run_concurrently(
        spark, (partial(restore_file, spark, data_dir, name) for name in tables)
    )
