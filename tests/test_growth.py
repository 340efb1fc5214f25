"""Scalability tests that bound shuffle volume and per-task load relative to input size."""

import json
import random
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import packed_blocks
from starsift.operators.cooccurrence import compute_co_occurrences, top_k_co_occurrences
from starsift.plans.estimates.gaps import estimate_gap_quantiles
from starsift.plans.graph import scores
from starsift.plans.models import accents, backtest, factorization, recommender
from starsift.plans.ratings import raters, trends
from starsift.plans.similarity.movies import to_baskets
from starsift.sources.tables import read_table
from starsift.sources.workspace import materialize
from starsift.streaming.rating_events import RatingRevisionStream
from tests.awkward_tables import write_table
from tests.comparing import assert_rows_equal

N_RATINGS = 60_000


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and tasks sized to a tenth of the ratings."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.starsift.taskRows", N_RATINGS // 10)
    return session


@pytest.fixture(scope="module")
def ratings(cluster, tmp_path_factory) -> DataFrame:
    """Generate ratings in which each user rates 20 of 60 movies, spread over four batches."""
    rng = random.Random(0)
    ratings_dir = tmp_path_factory.mktemp("ratings")
    rows = [
        (user, movie, rng.randint(1, 10) / 2, rng.randint(1, 10**8), rng.randint(1, 4))
        for user in range(N_RATINGS // 20)
        for movie in rng.sample(range(60), 20)
    ]
    write_table(ratings_dir, "ratings", rows)
    return read_table(cluster, str(ratings_dir), "ratings")


@pytest.fixture
def tasks_of(spark) -> Callable[[Callable], list[dict]]:
    """Return a helper that runs a job and reads its task metrics from the Spark event log."""
    log_path = Path(urlparse(spark.conf.get("spark.eventLog.dir")).path)
    (log_path,) = log_path.glob(f"{spark.sparkContext.applicationId}*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def collect_task_metrics(job: Callable) -> list[dict]:
        listener_bus.waitUntilEmpty(60_000)
        start_offset = log_path.stat().st_size
        if isinstance(result := job(), DataFrame):
            materialize(result)
        listener_bus.waitUntilEmpty(60_000)
        with log_path.open("rb") as events:
            events.seek(start_offset)
            task_end_events = (
                line
                for line in events
                if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            )
            return [
                metrics
                for line in task_end_events
                if (metrics := json.loads(line).get("Task Metrics"))
            ]

    return collect_task_metrics


def total_shuffle_written(tasks: list[dict], unit: str = "Records") -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
    )


def test_factorization_shuffles_ratings_once(ratings, tasks_of, tmp_path):
    tasks = tasks_of(
        lambda: factorization.Factorization().fit(ratings, f"{tmp_path}/model")
    )
    assert total_shuffle_written(tasks) < 1.2 * N_RATINGS


def test_factorization_is_independent_of_block_and_chunk_size(
    ratings, tmp_path, monkeypatch
):
    def fit_and_predict(model_name: str) -> DataFrame:
        factorization.Factorization(iterations=2).fit(
            ratings, f"{tmp_path}/{model_name}"
        )
        return factorization.predict_ratings(
            ratings.filter("user_id < 50"), f"{tmp_path}/{model_name}"
        )

    expected = fit_and_predict("whole").collect()
    monkeypatch.setattr(packed_blocks, "PACKED_BLOCK_ROWS", 20_000)
    monkeypatch.setattr(packed_blocks, "_PIECE_ROWS", 7_000)
    assert_rows_equal(fit_and_predict("cut"), expected)


def max_task_shuffle_records(tasks: list[dict]) -> int:
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def test_user_profiles_limit_rows_per_task(cluster, ratings, tasks_of, tmp_path):
    write_table(tmp_path, "movies", [(n, n, "T", "A|B") for n in range(60)])
    tasks = tasks_of(
        lambda: raters.build_user_profiles(
            ratings, read_table(cluster, str(tmp_path), "movies")
        )
    )
    output_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert max_task_shuffle_records(output_tasks) < N_RATINGS / 5


def test_tokens_are_not_shuffled_per_spelling_and_context(cluster, tasks_of, tmp_path):
    # Synthetic reviews in which every unaccented form has five accented spellings.
    rng = random.Random(0)
    words = [consonant + vowel for consonant in "bcl" for vowel in "àáảãạ"]
    texts = (" ".join(rng.choices(words, k=20)) for _ in range(1000))
    write_table(
        tmp_path, "reviews", [(n, n, t, "C", "A", None, 1) for n, t in enumerate(texts)]
    )
    reviews = read_table(cluster, str(tmp_path), "reviews")
    tasks = tasks_of(
        lambda: accents.evaluate_restoration(reviews, f"{tmp_path}/restored")
    )
    assert total_shuffle_written(tasks) < 20 * 1000


def test_shuffle_size_does_not_scale_with_tile_count(ratings, tasks_of):
    few_tiles_bytes, many_tiles_bytes = (
        total_shuffle_written(
            tasks_of(lambda n=n: compute_co_occurrences(to_baskets(ratings), 5, n)),
            "Bytes",
        )
        for n in (N_RATINGS, N_RATINGS // 10)
    )
    assert many_tiles_bytes < 1.3 * few_tiles_bytes


def test_backtest_does_not_repeatedly_shuffle_rating_history(ratings, tasks_of):
    assert (
        total_shuffle_written(tasks_of(lambda: backtest.backtest_strategies(ratings)))
        < 16 * N_RATINGS
    )


def test_pagerank_partitions_pairs_in_three_shuffles(ratings, tasks_of):
    assert (
        total_shuffle_written(
            tasks_of(lambda: scores.compute_preference_pagerank(ratings))
        )
        < 3.5 * N_RATINGS
    )


def test_sessionization_limits_rows_per_task(ratings, tasks_of):
    assert (
        max_task_shuffle_records(tasks_of(lambda: raters.sessionize_ratings(ratings)))
        < N_RATINGS / 5
    )


def test_shuffle_size_does_not_scale_with_neighbour_count(ratings, tasks_of, tmp_path):
    def measure_shuffle_bytes(n_neighbours: int) -> int:
        model_dir = f"{tmp_path}/{n_neighbours}"
        recommender.fit_recommender(ratings, model_dir, n_neighbours)
        popular = materialize(recommender.get_popular_unrated(ratings, model_dir))
        return total_shuffle_written(
            tasks_of(lambda: recommender.recommend(ratings, popular, model_dir)),
            "Bytes",
        )

    assert measure_shuffle_bytes(10) < 1.1 * measure_shuffle_bytes(1)


def test_gap_quantiles_limit_rows_per_task(cluster, ratings, tasks_of, tmp_path):
    write_table(tmp_path, "users", [(n, n, "F", 30, "job", "") for n in range(100)])
    tasks = tasks_of(
        lambda: estimate_gap_quantiles(
            ratings, read_table(cluster, str(tmp_path), "users")
        )
    )
    assert max_task_shuffle_records(tasks) < N_RATINGS / 5


def test_user_biases_are_not_shuffled(ratings, tasks_of):
    assert (
        total_shuffle_written(
            tasks_of(lambda: scores.compute_bias_adjusted_means(ratings))
        )
        < 2.2 * N_RATINGS
    )


def test_large_basket_pairs_are_scored_in_chunks(spark):
    def score(pairs):
        if isinstance(pairs.n_common, np.ndarray) and len(pairs.n_common) > 300_000:
            raise MemoryError(f"{len(pairs.n_common)} pairs at once")
        return pairs.n_common

    words = spark.range(2600).select(F.lit("context"), F.hex("id"), F.lit(1.0))
    top_pairs = top_k_co_occurrences(
        words.toDF("basket", "item", "weight"), 1, 1, score
    )
    assert_rows_equal(top_pairs.groupBy("partner").count(), [("0", 2599), ("1", 1)])


def test_burst_detection_shuffles_ratings_once(ratings, tasks_of):
    tasks = tasks_of(lambda: trends.detect_burst_days(ratings))
    assert total_shuffle_written(tasks) < 1.1 * N_RATINGS
    assert max_task_shuffle_records(tasks) < N_RATINGS / 4


def test_revision_batch_is_grouped_by_user_and_movie_once(
    cluster, ratings, tasks_of, tmp_path
):
    job = RatingRevisionStream(cluster, f"{tmp_path}/inbox", f"{tmp_path}/state")
    first_batch = ratings.filter("user_id = 0").withColumn(
        "rating", F.col("rating") + 1
    )
    first_batch = first_batch.withColumns({"ts": F.col("ts") - 1, "batch_no": F.lit(1)})
    first_batch.write.parquet(f"{job.inbox}/1")
    job.catch_up()
    ratings.withColumn("batch_no", F.lit(2)).write.parquet(f"{job.inbox}/2")
    assert total_shuffle_written(tasks_of(job.catch_up)) < 3.5 * N_RATINGS
    assert job.result().count() == 20
