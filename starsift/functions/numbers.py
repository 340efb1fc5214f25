"""Arithmetic and number formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRE_ROUND_DECIMALS = 12


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, using a range to allow Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Divide, returning `default` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def uniform_hash(*cols: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2.0**53


def format_decimal(value: Column, decimals: int, null_value: str = "NA") -> Column:
    """Format to `decimals` places, rounding half away from zero. Nulls become `null_value`.

    Floating-point noise is removed first: the mean of 3.3 and 3.4 is computed as
    3.3499999999999996, and should format as 3.4 regardless of summation order.
    """
    formatted = F.format_string(f"%.{decimals}f", F.round(value, _PRE_ROUND_DECIMALS))
    return F.when(value.isNull(), null_value).otherwise(formatted)
