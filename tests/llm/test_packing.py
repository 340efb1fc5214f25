"""Tests for sequence packing: agreement with naive best fit, and a lossless matrix round trip."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starsift.llm import packing
from starsift.llm.bpe import tokenizer_path
from starsift.llm.queries import BYTE_VOCABULARY
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 50256


def documents(n_documents: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(n_documents)
    ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_bin(capacity):
    rng = random.Random(capacity)
    remaining_capacities = []
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    for length, bin_index in zip(
        lengths, packing.assign_best_fit(lengths, capacity), strict=True
    ):
        if all(remaining < length for remaining in remaining_capacities):
            remaining_capacities.append(capacity)
        assert remaining_capacities[bin_index] == min(
            remaining for remaining in remaining_capacities if remaining >= length
        )
        remaining_capacities[bin_index] -= length


def test_written_matrices_contain_every_token_exactly_once(
    corpus, byte_tokenizer, tmp_path
):
    rows = documents(400) + EDGE_CASE_DOCUMENTS
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "").ids, EOS_TOKEN_ID]
        expected.update(
            (doc_id, n, tuple(ids[n : n + 64])) for n in range(0, len(ids), 64)
        )

    input_df = with_conflicting_columns(corpus("documents", rows))
    sequences_df = packing.pack_documents(
        input_df, byte_tokenizer, 64, shard_bytes=100_000
    )
    packing.write_sequences(sequences_df, str(tmp_path / "packed"))
    packed_table = pq.read_table(tmp_path / "packed")
    actual = Counter()
    matrices = (
        packing.as_matrix(packed_table, name).tolist()
        for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(packed_table.to_pylist(), *matrices, strict=True):
        segments, n_padding = list(pairwise(row["cu_seqlens"])), 64 - row["n_tokens"]
        expected_positions = [n for start, end in segments for n in range(end - start)]
        assert positions == expected_positions + [0] * n_padding
        assert ids[row["n_tokens"] :] == [EOS_TOKEN_ID] * n_padding
        segment_tokens = (tuple(ids[start:end]) for start, end in segments)
        actual.update(
            zip(row["doc_ids"], row["doc_offsets"], segment_tokens, strict=True)
        )
    assert actual == expected
    assert len(packed_table["shard"].unique()) > 1
    assert sum(packed_table["n_tokens"].to_pylist()) > 0.98 * 64 * len(packed_table)


def test_packing_is_independent_of_partitioning(corpus, byte_tokenizer):
    input_df = corpus("documents", documents(100))
    single_partition_df, multi_partition_df = (
        packing.pack_documents(input_df.repartition(n), byte_tokenizer, 64, 5000)
        for n in (1, 3)
    )
    assert_rows_equal(single_partition_df, multi_partition_df.collect())


def test_duplicate_rows_do_not_skew_shards(corpus, byte_tokenizer):
    input_df = corpus("documents", [(1, "the same")] * 2000)
    sequences_df = packing.pack_documents(
        input_df, byte_tokenizer, 64, shard_bytes=2000
    )
    shard_sizes = [
        size for _, size in sequences_df.groupBy("shard").sum("n_tokens").collect()
    ]
    assert sum(shard_sizes) == 3 * 2000 and max(shard_sizes) < 0.2 * sum(shard_sizes)


def test_empty_input_returns_no_sequences(corpus, byte_tokenizer):
    assert (
        packing.pack_documents(corpus("documents", []), byte_tokenizer).collect() == []
    )
