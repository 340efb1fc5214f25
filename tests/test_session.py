"""Test config overrides and concurrent actions on a shared SparkSession."""

import pytest

from starsift.session import overriding, run_concurrently

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_overridden_config_is_restored_after_failure(spark):
    original = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with pytest.raises(KeyError), overriding(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", "spark.starsift.x": "1"}
    ):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
        raise KeyError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get("spark.starsift.x", None),
    ) == (original, None)


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]
