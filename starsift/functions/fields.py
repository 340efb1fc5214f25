"""Parsing and formatting of delimited lines. None of the formats support quoting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the rating, movie and user files, the review file, and the reports.
COMMA = ", "
SEMICOLON = ";"
TAB = "\t"

_PADDING_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def trimmed(text: Column) -> Column:
    """Strip spaces and control characters, tabs included, from both ends."""
    # Few fields are padded, and checking both ends is three times cheaper than the regex.
    is_padded = (text < "!") | (F.substring(text, -1, 1) < "!")
    return F.when(is_padded, F.regexp_replace(text, _PADDING_PATTERN, "")).otherwise(
        text
    )


def is_blank(line: Column) -> Column:
    """Check whether the line contains only spaces and control characters."""
    return ~line.rlike(_NON_BLANK_PATTERN)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double, or return null if malformed.

    A plain cast would also accept `NaN`, `1e9` and `4d`, none of which is a valid rating.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null on malformed input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def format_delimited_line(fields: Iterable[Column], separator: str) -> Column:
    """Join values into a line, writing nulls as empty strings to preserve field positions."""
    return F.concat_ws(
        separator, *(F.coalesce(f.cast("string"), F.lit("")) for f in fields)
    )
