"""Near-duplicate detection with SimHash (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated before the search. A tree fitted on a small sample partitions them
into overlapping shards. Each shard builds a local tree to find close pairs and emits only their
spanning forest. The sample affects partitioning, but never the results.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starsift.llm.batches import share
from starsift.llm.hamming import ShardTree, build_spanning_forest
from starsift.llm.tables import document_key, unique_column_name
from starsift.operators.components import connected_components
from starsift.operators.lookup import lookup
from starsift.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 50_000

_SEED = 42
_SAMPLES_PER_SHARD = 32
# Caps the size of the fitted and broadcast tree. Past this limit, shards grow instead.
_MAX_SAMPLE_SIZE = 250_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with too few words is
    treated as one shingle. A null text or one with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Build `(source, target)` edges between near-duplicate values of the `fingerprint` column.

    The edges yield the same connected components as all pairs within `max_distance` would.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    points = distinct_fingerprints.select("fingerprint")
    n_points = points.count()
    sample_size = min(_MAX_SAMPLE_SIZE, n_points * _SAMPLES_PER_SHARD // shard_size)
    sample = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, n_points))) < sample_size
    )
    sample = np.sort(sample.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    broadcast_tree = share(
        points.sparkSession, ShardTree.fit(sample, _SAMPLES_PER_SHARD, max_distance)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_ids, fingerprints in broadcast_tree.value.route(
                batch[0].to_numpy().view(np.uint64)
            ):
                yield pa.record_batch(
                    {"shard": shard_ids, "fingerprint": fingerprints.view(np.int64)}
                )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        endpoints = build_spanning_forest(
            shard["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        return pa.table(
            [nodes.view(np.int64) for nodes in endpoints], names=["source", "target"]
        )

    sharded = points.mapInArrow(assign_shards, "shard bigint, fingerprint bigint")
    return sharded.groupBy("shard").applyInArrow(
        build_shard_edges, "source bigint, target bigint"
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return `(key, fingerprint)` per row and `(fingerprint, first)` per distinct fingerprint.

    `first` is the smallest document key in the fingerprint's connected component.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint_col)
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = materialize(
        build_fingerprint_edges(distinct_fingerprints, max_distance, shard_size)
    )
    components = connected_components(edges).toDF("fingerprint", "component")

    clustered = distinct_fingerprints.join(components, "fingerprint")
    min_keys = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("first"))
    )
    canonical_keys = lookup(components, min_keys, "component").drop("component")
    return doc_fingerprints, canonical_keys.unionByName(
        distinct_fingerprints.join(components, "fingerprint", "left_anti")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` input row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and empty
    texts share fingerprint 0. Other columns are ignored, and empty input gives an empty result.
    `shard_size` is the approximate number of fingerprints that a task searches at once.
    """
    doc_fingerprints, canonical_keys = _cluster_fingerprints(
        documents, shingle_words, max_distance, shard_size
    )
    component_ids = materialize(
        canonical_keys.select(
            "fingerprint", F.col("first.doc_id").alias("component_id")
        )
    )
    members = doc_fingerprints.select("key.doc_id", "fingerprint")
    return lookup(members, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    _, canonical_keys = _cluster_fingerprints(
        documents, shingle_words, max_distance, shard_size
    )
    join_key = unique_column_name(documents, "key")
    keys_to_keep = canonical_keys.select(
        F.col("first").cast("string").alias(join_key)
    ).distinct()
    distinct_docs = documents.withColumn(
        join_key, document_key().cast("string")
    ).dropDuplicates([join_key])
    # An inner join on a scalar key reuses the dropDuplicates shuffle; a struct key or a semi-join
    # would not.
    return distinct_docs.join(keys_to_keep.hint("shuffle_hash"), join_key).drop(
        join_key
    )
