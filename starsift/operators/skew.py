"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.starsift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
TASK_ROWS_SETTING = "spark.starsift.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Limits the data collected and broadcast. Any key beyond the limit has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4

Transform = Callable[[DataFrame], DataFrame]


def _plan_partitioning(key_hashes: DataFrame) -> tuple[DataFrame | None, int, bool]:
    """Return `(_key_hash, _n_salts)` for any hot keys, the task count, and whether one suffices."""
    spark = key_hashes.sparkSession
    hot_key_threshold = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    n_buckets = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    fraction = sample_threshold / hot_key_threshold
    key_counts = dict(
        key_hashes.sample(fraction=fraction, seed=0)
        .rollup("_key_hash")
        .count()
        .filter(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    n_sampled = key_counts.pop(None, 0)
    samples_per_task = rows_per_task * fraction
    samples_per_salt = max(
        sample_threshold, min(n_sampled / n_buckets, samples_per_task)
    )
    salt_counts = {
        key: math.ceil(n / samples_per_salt)
        for key, n in key_counts.items()
        if n > samples_per_salt
    }
    salt_table = pa.table(
        {"_key_hash": list(salt_counts), "_n_salts": list(salt_counts.values())}
    )
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_sampled / sample_threshold
    )
    n_tasks = math.ceil(max(1, n_sampled / samples_per_task, target_parallelism))
    return (
        spark.createDataFrame(salt_table) if salt_counts else None,
        n_tasks,
        n_sampled <= samples_per_task,
    )


class HotKeys:
    """The most frequent keys of a DataFrame, including null, detected by sampling at construction.

    A key is hot if its row count exceeds both `spark.starsift.hotKeyRows` and the smaller of
    `spark.starsift.taskRows` and a quarter of the average shuffle partition. Each hot key gets
    enough salt buckets to keep every bucket under that size.

    Sampling only affects which execution path a row takes, never the result.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = list(keys)
        self._key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in keys)
        )
        key_hashes = df.select(self._key_hash.alias("_key_hash"))
        self._salt_counts, self._n_tasks, self.fits_one_task = _plan_partitioning(
            key_hashes
        )

    def __bool__(self) -> bool:
        return self._salt_counts is not None

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of `salted` and `replicated`."""
        return [*self.keys, "_salt"] if self else self.keys

    def salted(self, df: DataFrame) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets.

        The salt is a hash of the row's values and input partition ID. This spreads even duplicate
        rows and, unlike a random salt, is deterministic across task retries.
        """
        if not self:
            return df
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        salt = F.pmod(
            F.xxhash64(*hashable_cols, F.spark_partition_id()), F.col("_n_salts")
        )
        return self._with_salt_count(df).withColumn("_salt", salt).drop("_n_salts")

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        if not self:
            return df
        salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
        return self._with_salt_count(df).withColumn("_salt", salts).drop("_n_salts")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-skewed keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        annotated_df = self._with_salt_count(df)
        is_hot = F.col("_n_salts") > 1
        return annotated_df.filter(~is_hot).drop("_n_salts"), annotated_df.filter(
            is_hot
        ).drop("_n_salts")

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply `hot` to rows with hot keys and the cheaper `ordinary` transform to the rest."""
        if not self:
            return ordinary(df)
        non_skewed_df, hot_df = self.split(df)
        return ordinary(non_skewed_df).unionByName(hot(hot_df))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Partition the rows of ordinary keys by key, about `spark.starsift.taskRows` to a task.

        The number of partitions follows the rows, so a task's memory does not. Adaptive execution
        goes by compressed bytes instead, and never adds partitions.
        """
        return df.repartition(self._n_tasks, *self.keys)

    def per_key(self, df: DataFrame, transform: Transform) -> DataFrame:
        """Apply a chain of aggregations whose grouping columns all include these keys.

        Non-skewed keys are shuffled once for the whole chain. Hot keys are not pre-partitioned,
        so each aggregation distributes them by its own, finer grouping.
        """
        return self.route(
            df, lambda subset_df: transform(self.gathered(subset_df)), transform
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        join_condition = self._key_hash == F.col("_key_hash")
        joined_df = df.join(F.broadcast(self._salt_counts), join_condition, "left")
        return joined_df.drop("_key_hash").fillna({"_n_salts": 1})
