"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so clustered or duplicate
vectors cannot cause skew. Each task searches one shard for one block and emits `k` rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import concat_ranges
from starsift.llm.vp_tree import VantagePointTree
from starsift.sources.workspace import materialize

RELAXATION = 2.0
SHARD_VALUES = 2**20

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_valid)
    grouped_by_id = valid_vectors.groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    deduplicated = grouped_by_id.agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimension", F.size("embedding"))


def _compute_partition_count(vectors: DataFrame, values_per_partition: int) -> int:
    n_values = vectors.agg(F.sum(F.array_size("embedding"))).first()[0]
    return math.ceil((n_values or 1) / values_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _select_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices a query could match: the `k + 1` smallest ids per distinct vector."""
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, counts = np.unique(
        vector_bytes, return_inverse=True, return_counts=True
    )
    return np.lexsort((ids, group_ids))[
        concat_ranges(np.zeros_like(counts), counts) <= k
    ]


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    relaxation: float = RELAXATION,
    values_per_shard: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `(query_id, rank, vec_id, score)`.

    Both inputs have `(vec_id, embedding)`, and a query never matches its own id. `score` is the
    exact distance in double precision, with ties broken by smallest id. A `relaxation` of 1 gives
    an exact search; larger values prune more, and a result may then be up to that many times as far
    as the true neighbour. Each shard and query block holds about `values_per_shard` components.

    Rows are skipped if the id is null or the vector is null, all zeros, or has a null or non-finite
    component. Duplicate ids are deduplicated by keeping the smallest vector. Vectors of different
    dimensions are not compared. Other columns are ignored, and empty input gives an empty result.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _NEIGHBOURS_SCHEMA.empty_table()
        ids, points = _to_numpy_arrays(shard)
        candidates = _select_candidates(ids, points, k)
        matches = VantagePointTree(ids[candidates], points[candidates]).nearest(
            *_to_numpy_arrays(block), k, relaxation
        )
        return pa.table(list(matches), schema=_NEIGHBOURS_SCHEMA)

    queries = materialize(_filter_valid_vectors(queries))
    n_blocks = _compute_partition_count(queries, values_per_shard)
    n_shards = _compute_partition_count(vectors, values_per_shard)
    blocks = queries.withColumn("block", _hash_partition_id(n_blocks))
    shards = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(n_shards)
    )
    group_keys = ["dimension", "block", "shard"]
    neighbours = (
        blocks.withColumn("shard", _explode_partition_ids(n_shards))
        .groupBy(*group_keys)
        .cogroup(
            shards.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found (1 if none exist), for tuning `relaxation`."""
    n_exact = exact.count()
    n_found = exact.join(approximate, ["query_id", "vec_id"], "left_semi").count()
    return n_found / n_exact if n_exact else 1.0
