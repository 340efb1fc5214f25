"""Array helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated only once per row. Use directly in a `select`.

    Catalyst inlines a projected expression into each filter that it pushes below the projection,
    which repeats an expensive split or regex. It does not push filters through a generator.
    """
    return F.explode(F.array(expr))


def sliding_window_structs(items: Column, *field_names: str) -> Column:
    """Build a struct of consecutive elements starting at each position, null-padded at the end."""
    shifted = (
        F.slice(items, start, F.array_size(items)).alias(name)
        for start, name in enumerate(field_names, start=1)
    )
    return F.arrays_zip(*shifted)


def append_item(items: Column, item: Column) -> Column:
    """Append `item` to the array, treating a null array as empty."""
    return F.coalesce(F.array_append(items, item), F.array(item))


def append_null(items: Column) -> Column:
    """Prepend a null sentinel to a string array to represent the whole row after `explode`."""
    sentinel = F.array(F.lit(None).cast("string"))
    return F.coalesce(F.concat(sentinel, items), sentinel)
