"""Block partitioning for iterative algorithms that group facts and look up values by another key."""

import math
from collections.abc import Callable
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import RepeatedLookup
from starsift.sources.workspace import materialize

# Approximate maximum and minimum fact rows per block. Smaller blocks do not justify a task.
BLOCK_ROWS = 1_000_000
_MIN_BLOCK_ROWS = 50_000


class Blocks:
    """Facts hash-partitioned once into cached blocks. Groups are never split, so must not be hot.

    Each iteration shuffles only the values, sending each once to every block that contains its key.
    Use as a context manager to release the cache. Lost blocks are recomputed from the facts.
    """

    def __init__(self, facts: DataFrame, group_key: str, key: str):
        n_rows = facts.count()
        parallelism = facts.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(1, n_rows / BLOCK_ROWS, min(parallelism, n_rows / _MIN_BLOCK_ROWS))
        )
        facts_with_block = facts.withColumn(
            "block", F.pmod(F.xxhash64(group_key), F.lit(n_blocks))
        )
        # Use more partitions than blocks to reduce hash collisions.
        self._n_partitions = 2 * n_blocks
        self._facts = (
            self._by_block(facts_with_block).sortWithinPartitions("block").persist()
        )
        self._routes = RepeatedLookup(
            materialize(self._facts.select("block", key).distinct()), key
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._facts.unpersist()
        self._routes.__exit__(*exc_info)

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_partitions, "block")

    def apply(
        self,
        values: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `step(facts, values)` for each block. `values` must have one row for every key."""
        routed_values = self._by_block(self._routes.join(values))
        cogrouped = self._facts.groupBy("block").cogroup(routed_values.groupBy("block"))
        # Wrap in a lambda because Spark accepts only plain functions, not arbitrary callables.
        return cogrouped.applyInArrow(
            lambda facts, block_values: step(facts, block_values), schema
        )
