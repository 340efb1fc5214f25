"""Column expressions for movie titles and genres, and the rating scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.fields import trimmed

STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))


def listed_genres(genres: Column) -> Column:
    """Split a genre field for reports, trimming items and preserving order and duplicates.

    Only trailing empty items are dropped, so an empty field yields one empty genre and a field
    containing only pipes yields none.
    """
    items = F.split(F.rtrim(genres, F.lit("|")), r"\|")
    only_pipes = genres.rlike(r"\A\|+\z")
    return F.when(only_pipes, F.array()).otherwise(F.transform(items, trimmed))


def distinct_genres(genres: Column) -> Column:
    """Split a genre field into distinct, non-empty names for analytics."""
    items = F.transform(F.split(genres, r"\|"), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))


def release_year(title: Column) -> Column:
    """Extract the year from a title's trailing `(YYYY)`, or return null if absent."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)\z", 1).try_cast("int")
