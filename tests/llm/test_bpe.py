"""Test BPE backtracking against naive merging, and tokenization against `tokenizers`."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm import batches, bpe, queries
from starsift.llm.merges import BacktrackingEncoder
from starsift.llm.tables import read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, with_conflicting_columns


def reference_bpe_merge(piece: str, ranks: dict) -> list[str]:
    tokens = list(piece)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def library_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    ranks = {}
    while len(ranks) < 25:
        pair = rng.choice(tokens[:12]), rng.choice(tokens)
        if "".join(pair) not in tokens:
            ranks[pair] = len(ranks)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder({token: i for i, token in enumerate(tokens)}, ranks)
    for _ in range(100):
        piece = "".join(rng.choices(tokens, k=rng.randrange(8)))
        assert [tokens[i] for i in encoder.encode(piece)] == reference_bpe_merge(
            piece, ranks
        )


@pytest.mark.parametrize(
    "file_name", [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def test_round_trip_matches_reference_tokenizer(file_name):
    rng = random.Random(0)
    path = bpe.tokenizer_path(file_name)
    parts = [
        *"aAst'1.,éß́Σİ中😀\t\n\x1c\x85  \U0001e900",
        "'ll",
        "<|endoftext|>",
        *" " * 8,
    ]
    texts = [f"a{chr(n)}b {chr(n)} .{chr(n)}1" for n in range(0x400)]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    reference = Tokenizer.from_file(path)
    actual = bpe.BpeTokenizer(path).round_trip(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        library_round_trip(reference, t) for t in texts
    ]


def test_query_digests_match_reference_tokenizer(spark, corpus, small_dir, tmp_path):
    documents = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    corpus("documents", documents + EDGE_CASE_DOCUMENTS, folder=tmp_path)
    reference = Tokenizer.from_file(bpe.tokenizer_path(queries.WORD_VOCABULARY))
    expected = []
    for doc_id, text in documents + EDGE_CASE_DOCUMENTS:
        id_bytes, decoded = library_round_trip(reference, text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (id_bytes, decoded.encode())
        )
        expected.append((doc_id, len(id_bytes) // 4, *digests))
    assert_rows_equal(queries.run_bpe_round_trip(spark, str(tmp_path)), expected)


def test_byte_level_round_trip_is_lossless(corpus, byte_tokenizer):
    encoded = bpe.encode(
        with_conflicting_columns(corpus("documents", EDGE_CASE_DOCUMENTS)),
        byte_tokenizer,
    )
    counts_match = F.size(bpe.as_id_array()) == bpe.n_tokens()
    actual = bpe.decode(encoded, byte_tokenizer).select(
        "doc_id", "decoded", "key", counts_match
    )
    assert_rows_equal(
        actual,
        [(doc_id, text or "", "mine", True) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )


def test_empty_input_returns_no_rows(corpus, byte_tokenizer):
    assert (
        bpe.encode_and_decode(corpus("documents", []), byte_tokenizer).collect() == []
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with open(bpe.tokenizer_path(queries.BYTE_VOCABULARY), encoding="utf-8") as file:
        config = json.load(file) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeTokenizer(str(tmp_path / "other.json"))


def test_slices_cover_batch_without_splitting_texts(monkeypatch, byte_tokenizer):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5)
    texts = ["abc", None, "de f", "é" * 20, "", "g"]
    slices = [part for _, part in batches.iter_text_batches(pa.array(texts))]
    decoded = [
        byte_tokenizer.round_trip(part).field("decoded").to_pylist() for part in slices
    ]
    assert decoded == [["abc", "", "de f"], ["é" * 20], ["", "g"]]
