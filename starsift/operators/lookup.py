"""Joins between a large fact table and a lookup table with one or a few rows per key."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.sizes import fits_broadcast
from starsift.operators.skew import HotKeys


def last_value(column: str) -> Column:
    """Aggregate a column to its latest non-null value by `line_no`, keeping the column name."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("line_no"))).alias(
        column
    )


def get_latest_values(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null key, with each column's latest non-null value by `line_no`.

    Later lines override earlier ones. Keys are unique, so joining to the result causes no fan-out.
    """
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*map(last_value, columns))


def get_latest_non_null(df: DataFrame, key: str, column: str) -> DataFrame:
    """Apply `get_latest_values` to one column, dropping keys whose values are all null."""
    return get_latest_values(df.filter(F.col(column).isNotNull()), key, column)


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    how: str = "inner",
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a lookup table of any size, handling skewed join keys in the facts.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and hot
    keys in the facts are salted. Adaptive query execution is not sufficient, as it does not split
    a skewed partition when the other side of the join comes directly from an aggregation.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Hot key detection evaluates `facts`; if
    that is expensive, pass a cheaper DataFrame with the same hot keys as `skew_like`.
    """
    if fits_broadcast(lookup_df):
        return facts.join(F.broadcast(lookup_df), list(join_keys), how)
    if facts.isStreaming:
        return facts.join(lookup_df, list(join_keys), how)
    hot_keys = HotKeys(facts if skew_like is None else skew_like, *join_keys)
    return (
        hot_keys.salted(facts)
        .join(hot_keys.replicated(lookup_df), hot_keys.salted_keys, how)
        .drop("_salt")
    )


class RepeatedLookup:
    """An inner `lookup` that joins the same facts to a new lookup table on each iteration.

    The first time a lookup table is too large to broadcast, the facts are salted, repartitioned,
    sorted and cached, so later joins shuffle only the lookup table. Use as a context manager to
    release the cache.
    """

    def __init__(self, facts: DataFrame, key: str):
        self._facts = facts
        self._key = key
        self._hot: HotKeys | None = None
        self._shuffled: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._shuffled is not None:
            self._shuffled.unpersist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join the facts to `lookup_df` on the key."""
        if fits_broadcast(lookup_df):
            return self._facts.join(F.broadcast(lookup_df), self._key)
        if self._shuffled is None:
            self._hot = HotKeys(self._facts, self._key)
            join_keys = self._hot.salted_keys
            salted = self._hot.salted(self._facts)
            self._shuffled = (
                salted.repartition(*join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )
        return self._shuffled.join(
            self._hot.replicated(lookup_df), self._hot.salted_keys
        ).drop("_salt")
