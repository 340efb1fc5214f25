"""Single-pass, bounded-memory frequent phrase detection using Misra-Gries summaries.

A summary of `c` counters undercounts by at most `1 / (c + 1)` of its input, and is mergeable
(Agarwal et al., 2012). Each task keeps one, so the full phrase set is never shuffled or stored.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import sliding_window_structs
from starsift.operators.words import with_words
from starsift.sources.workspace import materialize

_SUMMARY_SCHEMA = pa.schema([("phrase", pa.string()), ("n", pa.int64())])


def find_frequent_phrases(
    reviews: DataFrame,
    stopwords: DataFrame,
    ngram_size: int = 3,
    error: float = 1 / 10_000,
) -> DataFrame:
    """Return `(phrase, approx_n, n_total)` for frequent n-grams of `ngram_size` words.

    As fractions of `n_total`: every phrase above twice `error` is reported, none below `error` is,
    and `approx_n` underestimates the true count by less than `error`.
    """
    word_cols = [f"word_{index}" for index in range(ngram_size)]
    phrases = (
        with_words(reviews.select("review"), stopwords)
        .select(F.inline(sliding_window_structs(F.col("words"), *word_cols)))
        .filter(F.col(word_cols[-1]).isNotNull())
        .select(
            F.concat_ws(" ", *word_cols).alias("phrase"),
            F.lit(1).cast("long").alias("n"),
        )
    )
    summarize = partial(_summarize_partition, n_counters=math.ceil(1 / error))
    counts = materialize(
        phrases.mapInArrow(summarize, "phrase string, n bigint")
        .groupBy("phrase")
        .agg(F.sum("n").alias("approx_n"))
    )
    return (
        counts.filter(F.col("phrase").isNotNull())
        .withColumn("n_total", counts.agg(F.sum("approx_n")).scalar())
        .filter(F.col("approx_n") >= error * F.col("n_total"))
    )


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, plus a null-phrase row with the residual count."""
    summary, n_seen = _SUMMARY_SCHEMA.empty_table(), 0
    for batch in batches:
        n_seen += len(batch)
        combined = pa.concat_tables([summary, pa.table(batch).cast(_SUMMARY_SCHEMA)])
        totals = combined.group_by("phrase", use_threads=False).aggregate(
            [("n", "sum")]
        )
        counts = totals["n_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.sort(counts)[-n_counters - 1]
        summary = pa.table([totals["phrase"], counts], schema=_SUMMARY_SCHEMA).filter(
            counts > 0
        )
    yield from summary.to_batches()
    yield pa.record_batch(
        [[None], [n_seen - summary["n"].to_numpy().sum()]], schema=_SUMMARY_SCHEMA
    )
