"""Skew-tolerant running aggregates over the preceding rows of ordered groups."""

from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starsift.operators.lookup import lookup
from starsift.operators.skew import HotKeys
from starsift.sources.workspace import materialize

# In seconds this is about three days, so the valid timestamp range spans 15,259 blocks.
_INTEGERS_PER_BLOCK = 2**18
_RATING_BLOCK_DECIMALS = 3


def _preceding_rows_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class OrderedGroups:
    """Running aggregates over ordered groups. The group and order columns must be non-null.

    Non-skewed groups use a window function. A hot group is never shuffled to a single task: it is
    pre-aggregated to one row per distinct order value and split into blocks, each seeded with the
    aggregate of the preceding blocks. `block` must be non-decreasing in the order column.
    """

    def __init__(
        self,
        skew_like: DataFrame,
        group_cols: Sequence[str],
        order_col: str,
        block: Column,
    ):
        self._hot = HotKeys(skew_like, *group_cols)
        self._group = list(group_cols)
        self._order = order_col
        self._block = block

    @classmethod
    def by_integer(
        cls, skew_like: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> Self:
        """Order groups by an integer timestamp or count, detecting hot keys from `skew_like`."""
        return cls(
            skew_like,
            group_cols,
            order_col,
            F.floor(F.col(order_col) / _INTEGERS_PER_BLOCK),
        )

    @classmethod
    def by_rating(cls, skew_like: DataFrame, group_cols: Sequence[str]) -> Self:
        """Order groups by `rating`, detecting hot keys from `skew_like`."""
        return cls(
            skew_like, group_cols, "rating", F.round("rating", _RATING_BLOCK_DECIMALS)
        )

    def sum_before(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add each expression's sum over the group's strictly earlier rows, or 0 if none."""
        return self._look_back(df, F.sum, exprs).withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in exprs}
        )

    def max_before(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add each expression's maximum over the group's strictly earlier rows, or null if none."""
        return self._look_back(df, F.max, exprs)

    def _look_back(
        self, df: DataFrame, agg_fn: Callable, exprs: Mapping[str, Column]
    ) -> DataFrame:
        def apply_window(subset_df: DataFrame) -> DataFrame:
            partitioned_df = (
                subset_df if self._hot.fits_one_task else self._hot.gathered(subset_df)
            )
            return self._by_window(partitioned_df, agg_fn, exprs)

        return self._hot.route(
            df,
            ordinary=apply_window,
            hot=lambda subset_df: self._by_blocks(subset_df, agg_fn, exprs),
        )

    def _by_window(
        self, df: DataFrame, agg_fn: Callable, exprs: Mapping[str, Column]
    ) -> DataFrame:
        rows_window = _preceding_rows_window(self._group, self._order)
        if isinstance(df.schema[self._order].dataType, IntegralType):
            range_window = rows_window.rangeBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {n: agg_fn(v).over(range_window) for n, v in exprs.items()}
            )
        # No frame expresses "strictly less" for non-integers, so ties use their first row's result.
        ties_window = rows_window.rangeBetween(Window.currentRow, Window.currentRow)
        running_df = df.withColumns(
            {n: agg_fn(v).over(rows_window) for n, v in exprs.items()}
        )
        return running_df.withColumns(
            {name: F.first(name).over(ties_window) for name in exprs}
        )

    def _by_blocks(
        self, df: DataFrame, agg_fn: Callable, exprs: Mapping[str, Column]
    ) -> DataFrame:
        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {name: agg_fn(name).over(window) for name in exprs}

        group_cols, order_col = self._group, self._order
        partial_aggs = materialize(
            df.groupBy(*group_cols, order_col)
            .agg(*(agg_fn(expr).alias(name) for name, expr in exprs.items()))
            .withColumn("_block", self._block)
        )
        block_prefixes = (
            partial_aggs.groupBy(*group_cols, "_block")
            .agg(*(agg_fn(name).alias(name) for name in exprs))
            .withColumns(aggregate_over(_preceding_rows_window(group_cols, "_block")))
        )
        # Each prefix row has a null order value, so it sorts first in its block.
        running_aggs = (
            partial_aggs.unionByName(block_prefixes, allowMissingColumns=True)
            .withColumns(
                aggregate_over(
                    _preceding_rows_window([*group_cols, "_block"], order_col)
                )
            )
            .filter(F.col(order_col).isNotNull())
            .drop("_block")
        )
        return lookup(df, running_aggs, *group_cols, order_col)
