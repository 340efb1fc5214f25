"""Tests for shuffle volume and task skew in pairwise jobs, measured from Spark's event log."""

import json
import random
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from starsift.operators.cooccurrence import top_k_by_cosine
from starsift.plans.similarity.movies import to_baskets
from starsift.plans.similarity.raters import find_similar_raters
from starsift.plans.similarity.rules import mine_association_rules
from starsift.sources.workspace import materialize
from tests.comparing import assert_rows_equal


@pytest.fixture
def shuffles_of(spark):
    """Provide a job runner that returns the result and per-task shuffle write metrics by stage."""
    log_path = Path(urlparse(spark.conf.get("spark.eventLog.dir")).path)
    (log_path,) = log_path.glob(f"{spark.sparkContext.applicationId}*")

    def sync_log_offset() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return log_path.stat().st_size

    def run_job(job: Callable[[], DataFrame]) -> tuple[DataFrame, list[list[dict]]]:
        start_offset = sync_log_offset()
        result = materialize(job())
        stages = defaultdict(list)
        sync_log_offset()
        with log_path.open("rb") as event_log:
            event_log.seek(start_offset)
            for line in event_log:
                if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                    task = json.loads(line)
                    stages[task["Stage ID"]].append(
                        task["Task Metrics"]["Shuffle Write Metrics"]
                    )
        return result, list(stages.values())

    return run_job


def make_ratings_df(table, baskets):
    return table(
        "ratings",
        [(u, m, 5.0, 1, 1) for u, movies in enumerate(baskets) for m in movies],
    )


def largest_share(stages: list[list[dict]]) -> float:
    """Return the largest task's share of records written in the stage that shuffles most rows."""
    counts = max(
        ([task["Shuffle Records Written"] for task in stage] for stage in stages),
        key=sum,
    )
    return max(counts) / sum(counts)


def test_shuffle_bytes_do_not_scale_with_basket_size(
    table, shuffles_of, record_property
):
    rng, bytes_by_size = random.Random(0), {}
    for size in (40, 400):
        ratings_df = make_ratings_df(
            table, [rng.sample(range(2000), size) for _ in range(40_000 // size)]
        )
        _, stages = shuffles_of(
            lambda df=ratings_df: top_k_by_cosine(to_baskets(df), 5, 2)
        )
        bytes_by_size[size] = sum(
            task["Shuffle Bytes Written"] for stage in stages for task in stage
        )
    record_property("shuffled_bytes", bytes_by_size)
    assert bytes_by_size[400] < 1.2 * bytes_by_size[40]


def test_association_rules_avoid_skew_with_identical_baskets(
    table, shuffles_of, record_property
):
    rules_df, stages = shuffles_of(
        lambda: mine_association_rules(make_ratings_df(table, [range(60)] * 5))
    )
    record_property("largest_share", largest_share(stages))
    assert rules_df.count() == 60 * 59 + 60 * 59 * 58 // 2
    assert largest_share(stages) < 0.25


def test_similar_raters_avoid_skew_with_only_popular_movies(
    table, shuffles_of, record_property
):
    rng = random.Random(1)
    baskets = [set(rng.sample(range(50), 10)) for _ in range(2500)]
    pairs_df, stages = shuffles_of(
        lambda: find_similar_raters(make_ratings_df(table, baskets))
    )
    record_property("largest_share", largest_share(stages))
    overlaps = (
        (a, b, len(baskets[a] & items))
        for b, items in enumerate(baskets)
        for a in range(b)
    )
    assert_rows_equal(
        pairs_df, [(a, b, n, n / (20 - n)) for a, b, n in overlaps if n >= 7]
    )
    assert largest_share(stages) < 0.25
