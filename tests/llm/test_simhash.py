"""Tests for SimHash fingerprints and near-duplicate groups against all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starsift.llm import queries, simhash
from starsift.llm.hamming import (
    ShardTree,
    find_pairs_within_distance,
    build_spanning_forest,
)
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints) -> list[set[int]]:
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ member).bit_count() <= 2 for member in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints with neighbours within Hamming distance 3, plus a dense cluster."""
    rng = np.random.default_rng(0)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(64, size=(3, 1500), dtype=np.uint64)
    )
    base_points = rng.integers(2**64, size=1500, dtype=np.uint64)
    cluster = base_points[0] ^ rng.integers(2**14, size=900, dtype=np.uint64)
    return np.unique(
        np.concatenate(
            [base_points, base_points ^ (flip_masks & base_points[::-1]), cluster]
        )
    )


@pytest.fixture(scope="module")
def documents():
    """Return near-duplicates linked only transitively, plus exact duplicates and edge cases."""
    rng, rows = random.Random(0), []
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(20):
            words[rng.randrange(300)] = generate_text(rng, 1)
            rows.append((rng.randrange(10**6), " ".join(words)))
    rows += [(n, "One  much\tcopied TEXT") for n in range(100)] + EDGE_CASE_DOCUMENTS
    return [(doc_id, text, reference_simhash(text)) for doc_id, text in rows]


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_pairs_from_overlapping_shards_match_brute_force(points, distance):
    shards, actual_pairs = defaultdict(list), set()
    for shard_ids, routed_points in ShardTree.fit(points[::20], 16, distance).route(
        points
    ):
        for shard_id, point in zip(shard_ids, routed_points, strict=True):
            shards[shard_id].append(point)
    for members in shards.values():
        for left, right in find_pairs_within_distance(np.array(members), distance):
            actual_pairs.update(
                zip(np.minimum(left, right), np.maximum(left, right), strict=True)
            )
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= distance, 1)
    )
    assert actual_pairs == set(zip(points[left], points[right], strict=True))
    assert max(map(len, shards.values())) < len(points) / 3


def test_dense_cluster_yields_one_edge_per_non_root_point():
    sources, targets = build_spanning_forest(np.arange(4096, dtype=np.uint64), 2)
    assert sources.tolist() == list(range(1, 4096)) and not targets.any()


def test_query_labels_each_group_with_min_doc_id(spark, corpus, documents, tmp_path):
    corpus("documents", [row[:2] for row in documents], folder=tmp_path)
    expected = []
    for group in reference_duplicate_groups(
        fingerprint for *_, fingerprint in documents
    ):
        members = [
            (doc_id, f"{fingerprint:016x}")
            for doc_id, _, fingerprint in documents
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    assert_rows_equal(queries.find_simhash_groups(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_group_across_shards(
    corpus, cluster_like, documents, capsys
):
    input_df = with_conflicting_columns(
        corpus("documents", [row[:2] for row in documents], cluster_like)
    )
    deduplicated_df = simhash.deduplicate_documents(input_df, shard_size=16)
    expected = Counter(
        min(
            (row[0] for row in documents if row[2] in group and row[0] is not None),
            default=None,
        )
        for group in reference_duplicate_groups(
            fingerprint for *_, fingerprint in documents
        )
    )
    assert deduplicated_df.columns == input_df.columns
    deduplicated_df.explain("formatted")
    text_shuffle_pattern = r"Exchange\nInput .*(?:text|valueSet)#"
    assert len(re.findall(text_shuffle_pattern, capsys.readouterr().out)) == 1
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_empty_input_returns_no_groups(corpus):
    assert simhash.find_near_duplicate_groups(corpus("documents", [])).collect() == []
