"""Confidence in the title ranking, estimated by bootstrapping each title's ratings (Efron, 1979).

Resamples are drawn from a title's histogram, so their cost is independent of the rating count.
Ratings are binned to three significant digits, which bounds the histogram size. Resampled means
are not shuffled; tasks emit only each title's interval and each resample's local top title.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.operators.catalog import get_movie_titles, totals_by_title
from starsift.operators.totals import (
    avg_rating,
    merge_totals,
    merged_total_aggs,
    compute_rating_totals,
)
from starsift.sources.workspace import materialize

_MAX_CELLS_PER_CHUNK = 2**22
# Each row holds either a title's confidence interval or a resample's top title and mean.
_BOOTSTRAP_SCHEMA = pa.schema(
    {
        "title": pa.string(),
        "low_avg": pa.float64(),
        "high_avg": pa.float64(),
        "resample": pa.int64(),
        "mean": pa.float64(),
    }
)


def bootstrap_title_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    min_ratings: int = 5,
    n_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return the win share and 95% confidence interval of each title with at least `min_ratings`.

    The title with the highest mean wins a resample. Ties go to the title that sorts first.
    """
    rating_bin = F.format_string("%.2e", "rating").alias("digits")
    bin_totals = merge_totals(
        compute_rating_totals(ratings, "movie_id", "rating"), "movie_id", rating_bin
    )
    histogram = F.sort_array(F.collect_list(F.struct(avg_rating(), "n_ratings"))).alias(
        "bars"
    )
    titles = totals_by_title(bin_totals, get_movie_titles(movies), "digits").groupBy(
        "title"
    )
    titles = materialize(
        titles.agg(histogram, *merged_total_aggs()).where(
            F.col("n_ratings") >= min_ratings
        )
    )

    seeded_df = titles.select(
        "title", "bars", F.xxhash64("title", F.lit(seed)).alias("seed")
    )
    resampled_df = seeded_df.mapInArrow(
        partial(_bootstrap_batches, n_resamples), from_arrow_schema(_BOOTSTRAP_SCHEMA)
    )
    bootstrap_results = materialize(resampled_df)
    win_counts = (
        bootstrap_results.dropna(subset="resample")
        .groupBy("resample")
        .agg(F.min_by("title", F.struct(-F.col("mean"), "title")).alias("title"))
        .groupBy("title")
        .count()
    )
    win_share = (F.zeroifnull("count") / n_resamples).alias("win_share")
    return (
        titles.join(bootstrap_results.where(F.col("resample").isNull()), "title")
        .join(win_counts, "title", "left")
        .select("title", "n_ratings", avg_rating(), win_share, "low_avg", "high_avg")
    )


def _bootstrap_means(bins: list[dict], seed: int, n_resamples: int) -> np.ndarray:
    values, counts = (
        np.array([b[name] for b in bins]) for name in ("avg_rating", "n_ratings")
    )
    rng = np.random.default_rng(seed % 2**64)
    sample_size = counts.sum()
    chunks = np.array_split(
        np.arange(n_resamples), 1 + n_resamples * len(bins) // _MAX_CELLS_PER_CHUNK
    )
    resamples = (
        rng.multinomial(sample_size, counts / sample_size, len(chunk))
        for chunk in chunks
    )
    return np.concatenate(
        [bin_counts / sample_size @ values for bin_counts in resamples]
    )


def _bootstrap_batches(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_means, top_title_idx, rows = (
            np.full(n_resamples, -np.inf),
            np.zeros(n_resamples, int),
            [],
        )
        for index, record in enumerate(batch.sort_by("title").to_pylist()):
            means = _bootstrap_means(record["bars"], record["seed"], n_resamples)
            low, high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
            rows.append({"title": record["title"], "low_avg": low, "high_avg": high})
            # Round so that equal means tie regardless of floating-point summation order.
            means = np.where(
                np.abs(means) < 1e6, means.clip(-1e6, 1e6).round(10), means
            )
            top_title_idx[means > max_means], max_means = index, np.maximum(
                max_means, means
            )
        rows += [
            {
                "title": rows[title_idx]["title"],
                "resample": resample,
                "mean": max_means[resample],
            }
            for resample, title_idx in enumerate(top_title_idx)
        ]
        yield pa.RecordBatch.from_pylist(rows, _BOOTSTRAP_SCHEMA)
