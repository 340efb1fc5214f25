"""Versioned tables stored as a series of plain Parquet directories.

Each commit adds a `commit=<label>` directory through an atomic rename. Data is never overwritten or
deleted, so readers never see a partial commit and a crash leaves the previous state intact. Commits
are idempotent per label, so jobs can be rerun safely. Committing never lists earlier commits, so it
stays cheap as the table's history grows.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starsift.sources.folders import (
    exists,
    list_visible_names,
    publishing,
    read_json,
    write_json,
)

# Partition count for keyed state. Choose enough partitions to keep each within a few gigabytes.
NUM_STATE_PARTITIONS = 8

_KEY_PARTITION_COLUMN = "key_part"


def partition_value(folder_name: str) -> str:
    """Decode the value of a `column=value` directory name. Null becomes an empty string."""
    escaped = folder_name.partition("=")[2]
    return "" if escaped == "__HIVE_DEFAULT_PARTITION__" else unquote(escaped)


class AppendTable:
    """An append-only table containing the rows of all its commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def labels(self) -> list[str]:
        """Return the labels of all completed commits."""
        return [
            name.removeprefix("commit=")
            for name in list_visible_names(self.spark, self.path)
        ]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return exists(self.spark, self._folder(label))

    def commit(self, df: DataFrame, label: str | None = None) -> None:
        """Write `df` as a new commit. Do nothing if `label` has already been committed."""
        if label is None or not self.has(label):
            self._write(df.to(self.schema), label or uuid.uuid4().hex)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later commits."""
        return self._scan(self.labels()).select(*self.schema.names)

    def read_commit(self, label: str) -> DataFrame:
        """Return the rows committed under `label`."""
        return self._scan([label] if self.has(label) else []).select(*self.schema.names)

    def _folder(self, label: str) -> str:
        return f"{self.path}/commit={label}"

    def _write(self, df: DataFrame, label: str) -> None:
        with publishing(self.spark, self._folder(label)) as staging_path:
            df.write.parquet(staging_path)

    def _scan(self, labels: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("commit", StringType())
            .add(_KEY_PARTITION_COLUMN, StringType())
        )
        if not labels:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, labels))


class _PartitionVersion(NamedTuple):
    """A reference to one commit's data for a partition, with its compaction level."""

    number: int
    label: str
    level: int


class PartitionedTable(AppendTable):
    """A table with dynamic partition overwrite semantics on its first partition column.

    Just before a commit is published, a numbered entry listing the resulting live commits is
    written to `_log`. The latest entry whose commit exists defines the table's state.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *partition_columns: str
    ):
        super().__init__(spark, path, schema)
        self._partition_columns = partition_columns

    def replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Commit `df`, also replacing the given `partitions` even if it has no rows for them."""
        self._write(
            df.to(self.schema), uuid.uuid4().hex, kept=dict.fromkeys(partitions, [])
        )

    def read(self) -> DataFrame:
        """Read the latest version of each partition without scanning superseded files."""
        return self._scan_versions(self._state()[1]).select(*self.schema.names)

    def superseded_folders(self) -> list[str]:
        """Return the commit directories that `read` no longer scans, for a retention job to empty.

        The directories must not be deleted, since their names record which labels are committed.
        """
        live_labels = {
            version.label
            for versions in self._state()[1].values()
            for version in versions
        }
        return [
            self._folder(label) for label in self.labels() if label not in live_labels
        ]

    def _record(self, log_index: int) -> str:
        return f"{self.path}/_log/{log_index:012d}.json"

    def _state(self) -> tuple[int, dict[str, list[_PartitionVersion]]]:
        """Return the next log index, found by binary search, and each partition's live versions."""
        upper_bound = 1
        while exists(self.spark, self._record(upper_bound - 1)):
            upper_bound *= 2
        next_log_index = bisect_left(
            range(upper_bound),
            True,
            key=lambda n: not exists(self.spark, self._record(n)),
        )
        for log_index in reversed(range(next_log_index)):
            label, live_versions = read_json(self.spark, self._record(log_index))
            if self.has(label):
                return next_log_index, {
                    partition: [_PartitionVersion(*v) for v in versions]
                    for partition, versions in live_versions.items()
                }
        return next_log_index, {}

    def _write(
        self,
        df: DataFrame,
        label: str,
        kept: dict[str, list[_PartitionVersion]] | None = None,
        level: int = 0,
    ) -> None:
        """Publish a commit. Partitions in `df` or `kept` retain only their `kept` old versions."""
        (log_index, live_versions), kept = self._state(), kept or {}
        with publishing(self.spark, self._folder(label)) as staging_path:
            df.write.partitionBy(*self._partition_columns).parquet(staging_path)
            partition_dirs = (
                list_visible_names(self.spark, staging_path)
                if self._partition_columns
                else [""]
            )
            version = _PartitionVersion(log_index, label, level)
            updated_versions = {
                partition: [*kept.get(partition, []), version]
                for partition in map(partition_value, partition_dirs)
            }
            write_json(
                self.spark,
                self._record(log_index),
                [label, live_versions | kept | updated_versions],
            )

    def _scan_versions(
        self, live_versions: dict[str, list[_PartitionVersion]]
    ) -> DataFrame:
        """Read the given versions and add `version`, which numbers their commits oldest first."""
        ordered_labels = [
            v.label
            for v in sorted(
                {v for versions in live_versions.values() for v in versions}
            )
        ]
        version_keys = [
            f"{v.label}/{partition}"
            for partition, versions in live_versions.items()
            for v in versions
        ]
        partition = F.concat_ws(
            "", *(F.col(name).cast("string") for name in self._partition_columns[:1])
        )
        df = self._scan(ordered_labels).filter(
            F.concat_ws("/", "commit", partition).isin(version_keys)
        )
        commit_order = F.lit(ordered_labels).cast("array<string>")
        return df.withColumn("version", F.array_position(commit_order, F.col("commit")))


class SnapshotTable(PartitionedTable):
    """A table that is fully replaced by each commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)


class UpsertTable(PartitionedTable):
    """A merge-on-read table with one row per key, where each commit upserts its rows.

    A commit writes only its own rows, which are merged with earlier versions on read. By default
    the latest row per key is used. `merge` can specify other aggregates for the value columns, such
    as sums, provided they can be reapplied to their own results. Null is a valid key.

    Rows are hash-partitioned on the first key column and sorted within partitions. The partition
    count, `n_parts`, must never change. When a partition has `compact_after` versions at one level,
    only those are compacted into a single version at the next level, so write amplification is
    logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Sequence[Column] | None = None,
        compact_after: int = 8,
        n_parts: int = 1,
    ):
        super().__init__(spark, path, schema, _KEY_PARTITION_COLUMN)
        self.keys = list(keys)
        value_columns = (name for name in self.schema.names if name not in keys)
        self._merge = merge or [
            F.max_by(name, "version").alias(name) for name in value_columns
        ]
        self._compact_after = compact_after
        self._first_key = F.col(keys[0]).cast(self.schema[keys[0]].dataType)
        self._part = F.pmod(F.xxhash64(self._first_key), F.lit(n_parts)).cast("string")

    def commit(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert the rows of `df`, which must have unique keys."""
        if label is None or not self.has(label):
            self._write(
                self._laid_out(df), label or uuid.uuid4().hex, kept=self._state()[1]
            )
        while self._compact():
            pass

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `matching`.

        With `matching`, the scan is pruned to the partitions and min/max range of those keys.
        """
        live_versions = self._state()[1]
        if matching is None or not live_versions:
            return self._merged(self._scan_versions(live_versions))
        key = self._first_key
        key_stats = matching.agg(F.collect_set(self._part), F.min(key), F.max(key))
        partitions, min_key, max_key = key_stats.first()
        candidates = self._scan_versions(
            {partition: live_versions.get(partition, []) for partition in partitions}
        )
        return self._merged(
            candidates.filter(key.between(min_key, max_key)).join(
                matching, self.keys, "left_semi"
            )
        )

    def _merged(self, versioned_df: DataFrame) -> DataFrame:
        return (
            versioned_df.groupBy(*self.keys)
            .agg(*self._merge)
            .select(*self.schema.names)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.to(self.schema).withColumn(
            _KEY_PARTITION_COLUMN, self._part
        )
        return partitioned_df.hint(
            "rebalance", _KEY_PARTITION_COLUMN
        ).sortWithinPartitions(_KEY_PARTITION_COLUMN, *self.keys)

    def _compact(self) -> bool:
        """Compact the partitions at the lowest eligible level; return whether there were any."""
        live_versions = self._state()[1]
        n = self._compact_after
        eligible = {
            partition: v
            for partition, v in live_versions.items()
            if len(v) >= n and v[-n].level == v[-1].level
        }
        if eligible:
            level = min(versions[-1].level for versions in eligible.values())
            eligible = {
                partition: versions
                for partition, versions in eligible.items()
                if versions[-1].level == level
            }
            merged_df = self._merged(
                self._scan_versions(
                    {partition: v[-n:] for partition, v in eligible.items()}
                )
            )
            retained_versions = {
                partition: versions[:-n] for partition, versions in eligible.items()
            }
            self._write(
                self._laid_out(merged_df),
                f"compacted-{uuid.uuid4().hex}",
                retained_versions,
                level + 1,
            )
        return bool(eligible)
