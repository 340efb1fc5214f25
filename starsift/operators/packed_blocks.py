"""Iterative computation over numeric facts with so many keys that shuffling values dominates cost.

Each value is sent once to every block that contains its key, so fewer blocks mean less shuffle. A
block is a list of compressed chunks that a task decompresses one at a time. This lets blocks grow
in size rather than in number as the data grows, up to `PACKED_BLOCK_ROWS` facts each.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.vectors import packed, unpack_array
from starsift.sources.workspace import materialize

PACKED_BLOCK_ROWS = 16_000_000

_PIECE_ROWS = 500_000
_MIN_BLOCK_ROWS = 50_000
# Computing on a block is cheaper than shuffling its values, so use fewer blocks than cores.
_CORES_PER_BLOCK = 2


class BlockChunk(NamedTuple):
    """Facts for complete groups. `groups` indexes `group_ids`; `keys` indexes the block's values."""

    group_ids: np.ndarray
    groups: np.ndarray
    keys: np.ndarray
    measures: np.ndarray


class Block:
    """A block with its `values` sorted by key. Iteration decompresses one chunk at a time."""

    def __init__(self, pieces: pa.Table, values: pa.Table, key: str):
        self.values = values.sort_by(key)
        self._key_ids = self.values[key].to_numpy()
        self._columns = pieces.drop_columns("block").columns

    def __iter__(self) -> Iterator[BlockChunk]:
        for packed_row in zip(*self._columns, strict=True):
            group_ids, group_sizes, key_ids, key_indices, measures = (
                unpack_array(c.as_buffer()) for c in packed_row
            )
            group_indices = np.arange(len(group_sizes)).repeat(group_sizes)
            yield BlockChunk(
                group_ids,
                group_indices,
                np.searchsorted(self._key_ids, key_ids)[key_indices],
                measures,
            )

    def sums(self, term: Callable[[BlockChunk], np.ndarray]) -> np.ndarray:
        """Sum the per-fact results of `term` by key."""
        return sum(
            np.bincount(chunk.keys, term(chunk), len(self.values)) for chunk in self
        )


class PackedBlocks:
    """Non-null `(group, key, measure)` facts, partitioned once. Hot groups are not supported.

    Use as a context manager to release the cache. Lost blocks are recomputed from the facts.
    """

    def __init__(self, facts: DataFrame, group_col: str, key: str, measure_col: str):
        n_rows = facts.count()
        n_cores = facts.sparkSession.sparkContext.defaultParallelism
        target_parallelism = min(n_cores / _CORES_PER_BLOCK, n_rows / _MIN_BLOCK_ROWS)
        n_blocks = math.ceil(max(1, n_rows / PACKED_BLOCK_ROWS, target_parallelism))
        # Spark does not treat a single-row cache as sorted and would re-sort it on every use.
        n_chunks = max(2, n_blocks * (1 + n_rows // n_blocks // _PIECE_ROWS))
        binary_fields = (
            f"{name} binary"
            for name in ("group_ids", "sizes", "key_ids", "keys", measure_col)
        )
        chunks = (
            facts.select(group_col, key, measure_col)
            .repartition(n_chunks, group_col)
            .withColumn("block", F.spark_partition_id() % n_blocks)
            .mapInArrow(_pack_partition, ", ".join(["block int", *binary_fields]))
        )
        # Use more partitions than blocks to reduce hash collisions.
        self._key, self._n_partitions = key, 4 * n_blocks
        self._pieces = self._by_block(chunks).sortWithinPartitions("block").persist()
        keys_by_block = self._pieces.select("block", "key_ids").groupBy("block")
        routes = keys_by_block.applyInArrow(
            _get_required_keys, "key bigint, block int"
        ).toDF(key, "block")
        self._routes = materialize(
            routes.groupBy(key).agg(F.collect_list("block").alias("block"))
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pieces.unpersist()

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_partitions, "block")

    def apply(
        self, values: DataFrame, block_fn: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `block_fn` to each block. `values` must have one row for every key."""
        key = self._key
        routed_values = self._routes.join(values, key).withColumn(
            "block", F.explode("block")
        )
        cogrouped = self._pieces.groupBy("block").cogroup(
            self._by_block(routed_values).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda pieces, block_values: block_fn(Block(pieces, block_values, key)),
            schema,
        )


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's facts into a single row of compressed arrays."""
    if not (batch_list := list(batches)):
        return
    facts = pa.Table.from_batches(batch_list)
    groups, keys, measures, block_ids = (column.to_numpy() for column in facts.columns)
    sort_order = np.lexsort((keys, groups))
    group_ids, group_sizes = np.unique(groups, return_counts=True)
    key_ids, keys = np.unique(keys[sort_order], return_inverse=True)
    arrays = (
        group_ids,
        group_sizes,
        key_ids,
        keys.astype(np.int32),
        measures[sort_order],
    )
    yield pa.record_batch(
        [block_ids[:1], *([packed(array)] for array in arrays)],
        names=["block", "group_ids", "sizes", "key_ids", "keys", facts.column_names[2]],
    )


def _get_required_keys(pieces: pa.Table) -> pa.Table:
    key_ids = np.unique(
        np.concatenate(
            [unpack_array(packed_ids.as_buffer()) for packed_ids in pieces["key_ids"]]
        )
    )
    block_ids = pa.repeat(pieces["block"][0], len(key_ids))
    return pa.table({"key": key_ids.astype(np.int64), "block": block_ids})
