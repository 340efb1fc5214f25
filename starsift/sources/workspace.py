"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.folders import remove_temp_path, get_temp_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPED_NAMES: ContextVar[list[str] | None] = ContextVar("scoped_names", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the `scratch_scope` or session ends."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    if (scoped_names := _SCOPED_NAMES.get()) is not None:
        scoped_names.append(name)
    return f"{get_temp_folder(spark, get_checkpoint_dir(spark))}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block."""
    scoped_names: list[str] = []
    token = _SCOPED_NAMES.set(scoped_names)
    try:
        yield
    finally:
        _SCOPED_NAMES.reset(token)
        for name in scoped_names:
            remove_temp_path(spark, get_checkpoint_dir(spark), name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, lets multiple plans reuse the result, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "table"))


class RollingTable:
    """A scratch table for iterative algorithms that retains only the latest iteration's result."""

    def __init__(self) -> None:
        self._name: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous result, which `rows` may depend on."""
        spark = rows.sparkSession
        previous_name = self._name
        path = scratch_path(spark, "iteration")
        materialized_df, self._name = (
            _write_and_read_back(rows, path),
            path.rpartition("/")[2],
        )
        if previous_name:
            remove_temp_path(spark, get_checkpoint_dir(spark), previous_name)
        return materialized_df


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
