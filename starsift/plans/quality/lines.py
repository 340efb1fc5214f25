"""Detect malformed lines in the four input sources and repair those that are recoverable."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.fields import (
    COMMA,
    SEMICOLON,
    is_blank,
    plain_decimal,
    parse_integer,
)
from starsift.operators.lookup import lookup
from starsift.operators.sizes import materialize_for_size_stats
from starsift.sources.folders import publishing
from starsift.sources.records import (
    LABEL_COLUMNS,
    REVIEW_FIELDS,
    trimmed_field,
    with_fields,
)

SOURCES = ("rating_lines", "movie_lines", "user_lines", "review_lines")

_STRICT_SOURCES = ("rating_lines", "user_lines")
_LINES_SCHEMA = "source_table string, line_no bigint, raw_line string, reason string, stops_strict_run boolean"
_COUNTS_SCHEMA = (
    "source_table string, n_read bigint, reason string, n_quarantined bigint"
)


class QuarantineResult(NamedTuple):
    """Quarantined lines, plus their counts by source and reason alongside the total lines read."""

    lines: DataFrame
    counts: DataFrame


def malformed_lines(lines: DataFrame, source: str) -> DataFrame:
    """Return the malformed `(line_no, raw_line)` rows, each with the first check it failed.

    `source` must be one of `SOURCES`.
    """
    reason = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in _error_conditions(source).items()
        )
    )
    checked_df = with_fields(
        lines, SEMICOLON if source == "review_lines" else COMMA
    ).select(
        F.lit(source).alias("source_table"),
        "line_no",
        "raw_line",
        reason.alias("reason"),
    )
    stops_strict_run = (F.col("reason") == "bad_number") & F.lit(
        source in _STRICT_SOURCES
    )
    return checked_df.filter(F.col("reason").isNotNull()).withColumn(
        "stops_strict_run", stops_strict_run
    )


def _error_conditions(source: str) -> dict[str, Column]:
    n_fields = F.size("fields")
    conditions = {"blank": is_blank(F.col("raw_line")), "too_few_fields": n_fields < 3}
    if source == "rating_lines":
        conditions["bad_number"] = plain_decimal(trimmed_field(2)).isNull()
    elif source == "user_lines":
        conditions["bad_number"] = parse_integer(trimmed_field(2), "int").isNull()
    elif source == "review_lines":
        conditions["too_few_fields"] = n_fields < len(REVIEW_FIELDS)
        conditions["too_many_fields"] = n_fields > len(REVIEW_FIELDS)
        conditions["bad_number"] = parse_integer(F.get("fields", 0)).isNull()
    elif source != "movie_lines":
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")
    return conditions


def quarantine_lines(
    sources: Mapping[str, DataFrame], output_dir: str
) -> QuarantineResult:
    """Write `lines`, partitioned by source, and `counts` to the new directory `output_dir`.

    A source with no malformed lines gets a single row in `counts`, with a null reason.
    """
    malformed_df = reduce(
        DataFrame.union, map(malformed_lines, sources.values(), sources.keys())
    )
    read_counts_df = reduce(
        DataFrame.union, map(_count_lines_read, sources.values(), sources.keys())
    )
    spark = malformed_df.sparkSession
    with publishing(spark, output_dir) as staging_dir:
        malformed_df.write.partitionBy("source_table").parquet(f"{staging_dir}/lines")
        staged_df = spark.read.schema(_LINES_SCHEMA).parquet(f"{staging_dir}/lines")
        reason_counts_df = staged_df.groupBy("source_table", "reason").agg(
            F.count("*").alias("n_quarantined")
        )
        read_counts_df.join(reason_counts_df, "source_table", "left").fillna(
            0
        ).write.parquet(f"{staging_dir}/counts")
    return QuarantineResult(
        spark.read.schema(_LINES_SCHEMA)
        .parquet(f"{output_dir}/lines")
        .select(*malformed_df.columns),
        spark.read.schema(_COUNTS_SCHEMA).parquet(f"{output_dir}/counts"),
    )


def _count_lines_read(lines: DataFrame, source: str) -> DataFrame:
    return lines.agg(F.lit(source).alias("source_table"), F.count("*").alias("n_read"))


def repair_shifted_reviews(lines: DataFrame) -> DataFrame:
    """Reparse review lines whose label columns were shifted by a semicolon in the text.

    A line with extra fields is treated as shifted if its last three fields match the labels of a
    well-formed line. Otherwise the extra fields are trailing and do not affect parsing.
    """
    n_fields = F.size("fields")
    review_text = F.array_join(
        F.slice("fields", 2, n_fields - 1 - len(LABEL_COLUMNS)), SEMICOLON
    )
    labeled_df = with_fields(lines, SEMICOLON).withColumns(
        {
            name: F.get("fields", n_fields + offset)
            for offset, name in enumerate(LABEL_COLUMNS, -len(LABEL_COLUMNS))
        }
    )
    known_labels_df = (
        labeled_df.filter(n_fields == len(REVIEW_FIELDS))
        .select(*LABEL_COLUMNS)
        .distinct()
    )
    valid_labels_df = materialize_for_size_stats(
        known_labels_df.filter(F.least(*LABEL_COLUMNS) != "")
    )
    candidates_df = labeled_df.filter(n_fields > len(REVIEW_FIELDS)).select(
        "line_no",
        parse_integer(F.get("fields", 0)).alias("id"),
        review_text.alias("review"),
        *LABEL_COLUMNS,
    )
    return lookup(
        candidates_df, valid_labels_df, *LABEL_COLUMNS, how="left_semi"
    ).select(*candidates_df.columns)
