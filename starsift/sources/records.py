"""Parsers that convert `raw_line` into typed columns for the four input formats.

Each parser preserves its input columns and all candidate records. Missing or unparseable fields
become null, and the caller decides whether to drop, quarantine or fail on malformed lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.functions.fields import (
    COMMA,
    SEMICOLON,
    is_blank,
    null_if_empty,
    plain_decimal,
    parse_integer,
    trimmed,
)

LABEL_COLUMNS = ("category", "aspect", "sentiment")
REVIEW_FIELDS = ("id", "review", *LABEL_COLUMNS)
_MOVIE_FIELDS = ("movie_id", "title", "genres")
_USER_FIELDS = ("user_id", "gender", "age", "occupation", "zip_code")


class InvalidNumberError(ValueError):
    """Raised when a strict job encounters a non-numeric rating or age."""


def with_fields(lines: DataFrame, separator: str, limit: int = -1) -> DataFrame:
    """Split each line on `separator` into `fields`. The last of `limit` fields holds the rest."""
    return lines.withColumn(
        "fields", evaluate_once(F.split("raw_line", separator, limit))
    )


def trimmed_field(index: int) -> Column:
    """Return the trimmed element of `fields` at zero-based `index`, or null if out of range."""
    return trimmed(F.get("fields", index))


def _has_invalid_number(column_name: str) -> Column:
    return (F.col("n_fields") >= 3) & F.col(column_name).isNull()


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse `user, movie, rating, seconds`. IDs remain strings, so `010` and `10` are distinct."""
    other_columns = {
        "user_id": trimmed_field(0),
        "movie_id": trimmed_field(1),
        "ts": parse_integer(trimmed_field(3)),
        "n_fields": F.size("fields"),
    }
    return (
        with_fields(lines, COMMA, 4)
        .withColumn("rating", evaluate_once(plain_decimal(trimmed_field(2))))
        .withColumns(other_columns)
        .withColumn("has_bad_number", _has_invalid_number("rating"))
        .drop("fields")
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse `id, title, genres`. A title that contains the separator is truncated."""
    columns = {name: trimmed_field(index) for index, name in enumerate(_MOVIE_FIELDS)}
    return (
        with_fields(lines, COMMA, len(_MOVIE_FIELDS))
        .withColumns(columns)
        .drop("fields")
    )


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse `id, gender, age, occupation, zip code`."""
    columns = {name: trimmed_field(index) for index, name in enumerate(_USER_FIELDS)}
    columns.update(age=parse_integer(columns["age"], "int"), n_fields=F.size("fields"))
    users = with_fields(lines, COMMA, len(_USER_FIELDS)).withColumns(columns)
    return users.withColumn("has_bad_number", _has_invalid_number("age")).drop("fields")


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse `id;review;category;aspect;sentiment`, skipping blank lines.

    Fields are not trimmed, empty fields become null and extra fields are ignored. A semicolon in
    the review text shifts the label columns; use `n_fields` to detect these lines.
    """
    columns = {
        name: null_if_empty(F.get("fields", i)) for i, name in enumerate(REVIEW_FIELDS)
    }
    columns.update(id=parse_integer(F.get("fields", 0)), n_fields=F.size("fields"))
    split_lines = with_fields(lines.filter(~is_blank(F.col("raw_line"))), SEMICOLON)
    return split_lines.withColumns(columns).drop("fields")


def find_invalid_number_lines(records: DataFrame) -> DataFrame:
    """Return `(file_name, raw_line)` for parsed ratings or users with a non-numeric third field."""
    return records.filter("has_bad_number").select("file_name", "raw_line")


def raise_on_invalid_numbers(invalid_lines: DataFrame) -> None:
    """Raise `InvalidNumberError` with an example line if `find_invalid_number_lines` found any."""
    example = invalid_lines.first()
    if example is not None:
        raise InvalidNumberError(
            f"bad number in {example.file_name}: {example.raw_line!r}"
        )
