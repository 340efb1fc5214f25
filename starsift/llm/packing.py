"""Pack tokenized documents into training sequences with best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length. Segments are hash-partitioned into
shards of bounded size, which also mixes the sources, and each shard is packed in one task. Token
ids are shuffled once, using the narrowest dtype that fits them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    array_to_buffers,
    array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    share,
    iter_text_batches,
)
from starsift.llm.bpe import ID_TYPE, BpeTokenizer
from starsift.sources.folders import publishing

END_OF_TEXT = "<|endoftext|>"

_SEGMENTS_DDL = "doc_id bigint, row_hash bigint, copy bigint, doc_offset bigint, length int, ids binary"
_SEQUENCES_DDL = (
    "shard bigint, sequence_no int, n_tokens int, id_bytes int, input_ids binary, "
    "position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


class FreeSpaceIndex:
    """Index of open sequences by remaining capacity, backed by a max segment tree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._sequences: list[list[int]] = [[] for _ in range(self._n_leaves)]

    def offer(self, free_space: int, sequence_no: int) -> None:
        """Add a sequence to the index with its remaining capacity."""
        self._sequences[free_space].append(sequence_no)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for `length` as `(free_space, sequence_no)`, or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._n_leaves
        sequence_no = self._sequences[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_no

    def _refresh(self, free_space: int) -> None:
        tree = self._largest
        node = self._n_leaves + free_space
        tree[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def assign_best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return the sequence number for each length, using best-fit bin packing in input order."""
    index = FreeSpaceIndex(capacity)
    assignments = []
    n_sequences = 0
    for length in lengths:
        free_space, sequence_no = index.take_tightest(length) or (capacity, n_sequences)
        n_sequences = max(n_sequences, sequence_no + 1)
        index.offer(free_space - length, sequence_no)
        assignments.append(sequence_no)
    return assignments


def pack_documents(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    sequence_length: int = 2048,
    shard_bytes: int = 8 * 2**20,
    eos_token: str = END_OF_TEXT,
) -> DataFrame:
    """Pack `(doc_id, text)` into one row per training sequence, keyed by `(shard, sequence_no)`.

    - `input_ids`: `sequence_length` little-endian unsigned integers of `id_bytes` each. The first
      `n_tokens` are document tokens, and the rest are `eos_token` padding.
    - `position_ids`: same encoding, restarting at 0 in each segment; 0 for padding.
    - `cu_seqlens`: 0 followed by each segment's end offset, as variable-length attention expects.
    - `doc_ids`, `doc_offsets`: each segment's source document and starting token offset in it.

    Each row's tokens, followed by `eos_token`, appear exactly once. A null or empty text therefore
    yields only that token, duplicate rows are all packed, and null ids stay null. Other columns are
    ignored, and empty input gives an empty result. Segments of equal length are packed in order of
    id and offset. Each shard holds about `shard_bytes` of text. If there are no duplicate rows, the
    result is independent of the input partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    eos_id = tokenizer.special_ids[eos_token]
    id_type = (
        np.dtype("<u2") if max(tokenizer.n_ids, sequence_length) <= 2**16 else ID_TYPE
    )
    broadcast_tokenizer = share(documents.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        copy_counters = defaultdict(count)
        for batch in batches:
            copy_indices = [
                next(copy_counters[row_hash])
                for row_hash in batch["row_hash"].to_pylist()
            ]
            metadata = batch.drop_columns("text").append_column(
                "copy", pa.array(copy_indices, pa.int64())
            )
            for rows, texts in iter_text_batches(batch["text"]):
                data, offsets = array_to_buffers(
                    broadcast_tokenizer.value.encode(texts)
                )
                end_offsets = offsets[1:] // ID_TYPE.itemsize
                token_ids = np.insert(
                    data.view(ID_TYPE).astype(id_type), end_offsets, eos_id
                )
                lengths = np.diff(end_offsets, prepend=0) + 1
                yield _split_into_segments(
                    metadata[rows], token_ids, lengths, sequence_length
                )

    def pack_segments(segments: pa.Table) -> pa.Table:
        return _pack_shard(segments, sequence_length, id_type, eos_id)

    row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
    texts = documents.select(F.col("doc_id").cast("bigint"), row_hash, "text")
    n_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    # Duplicate rows would all hash to one shard, so salt them with a per-task copy index and the
    # partition id. A retried task assigns the same indices regardless of row order.
    partition_salt = F.when(F.col("copy") > 0, F.spark_partition_id())
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    shard_id = F.pmod(
        F.xxhash64("row_hash", "doc_offset", "copy", partition_salt), F.lit(n_shards)
    )
    segments = (
        texts.mapInArrow(tokenize_and_split, _SEGMENTS_DDL)
        .withColumn("shard", shard_id)
        .drop("row_hash", "copy")
    )
    return segments.groupBy("shard").applyInArrow(pack_segments, _SEQUENCES_DDL)


def _split_into_segments(
    metadata: pa.RecordBatch,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
) -> pa.RecordBatch:
    """Split each document in the concatenated `token_ids` into full segments and a remainder."""
    n_segments = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_segments)
    doc_offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * capacity
    segment_lengths = np.minimum(doc_lengths[doc_indices] - doc_offsets, capacity)
    return (
        metadata.take(doc_indices)
        .append_column("doc_offset", pa.array(doc_offsets))
        .append_column("length", pa.array(segment_lengths, pa.int32()))
        .append_column(
            "ids",
            array_from_buffers(
                token_ids,
                lengths_to_offsets(segment_lengths) * token_ids.itemsize,
                pa.binary(),
            ),
        )
    )


def _pack_shard(
    segments: pa.Table, capacity: int, id_type: np.dtype, pad_id: int
) -> pa.Table:
    tiebreakers = [(column, "ascending") for column in ("doc_id", "doc_offset", "ids")]
    segments = segments.sort_by([("length", "descending"), *tiebreakers])
    assignments = np.array(assign_best_fit(segments["length"].to_pylist(), capacity))
    segments = (
        segments.take(np.argsort(assignments, kind="stable"))
        .combine_chunks()
        .to_batches()[0]
    )

    lengths = segments["length"].to_numpy()
    n_segments = np.bincount(assignments)
    segment_offsets = lengths_to_offsets(n_segments)
    token_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[segment_offsets])
    token_mask = np.arange(capacity) < n_tokens[:, None]
    cu_seqlens = token_offsets[concat_ranges(segment_offsets[:-1], n_segments + 1)]
    cu_seqlens -= np.repeat(token_offsets[segment_offsets[:-1]], n_segments + 1)

    def pad_sequences(values: np.ndarray, pad_value: int) -> pa.Array:
        padded = np.full(token_mask.shape, pad_value, id_type)
        padded[token_mask] = values
        return array_from_buffers(
            padded, np.arange(len(padded) + 1) * padded[0].nbytes, pa.binary()
        )

    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], len(n_tokens)),
            "sequence_no": np.arange(len(n_tokens), dtype=np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "id_bytes": np.full(len(n_tokens), id_type.itemsize, np.int32),
            "input_ids": pad_sequences(
                array_to_buffers(segments["ids"].cast(pa.binary()))[0].view(id_type),
                pad_id,
            ),
            "position_ids": pad_sequences(
                concat_ranges(np.zeros_like(lengths), lengths), 0
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                lengths_to_offsets(n_segments + 1), cu_seqlens.astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(segment_offsets, segments["doc_id"]),
            "doc_offsets": pa.ListArray.from_arrays(
                segment_offsets, segments["doc_offset"]
            ),
        }
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads it."""
    spark = sequences.sparkSession
    with publishing(spark, path) as staging_path:
        sequences.write.parquet(staging_path, compression="zstd")
    return spark.read.schema(sequences.schema).parquet(path)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode stored `input_ids` or `position_ids` for a data loader, one row per sequence."""
    if not len(sequences):
        return np.empty((0, 0), ID_TYPE)
    data, _ = array_to_buffers(sequences[column].combine_chunks())
    return data.view(f"<u{sequences['id_bytes'][0].as_py()}").reshape(
        len(sequences), -1
    )
