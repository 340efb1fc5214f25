"""Test leak detection against a reference edit distance, and its recall on injected leaks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import decontamination, queries
from starsift.llm.cgk import EmbeddingTables, find_best_alignment
from starsift.llm.decontamination import BenchmarkIndex, LeakRule
from starsift.llm.tables import read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)


def reference_substring_edit_distance(pattern: list, words: list) -> tuple[int, int]:
    prev_row = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        row = [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return min(prev_row), prev_row.index(min(prev_row))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = generate_text(rng, n_inserted).split()
    return " ".join(words)


def test_bit_parallel_alignment_matches_reference():
    rng = random.Random(0)
    for _ in range(150):
        pattern, words = (rng.choices(range(3), k=rng.randint(1, 90)) for _ in range(2))
        assert find_best_alignment(pattern, words) == reference_substring_edit_distance(
            pattern, words
        )


def test_single_insertion_preserves_most_of_embedding():
    original = np.arange(1, 101)
    windows = np.array([original, np.insert(original, 10, 500)[:100], original + 100])
    embeddings = EmbeddingTables(windows[:1], n_walks=64).embed(windows)
    insertion_distance, unrelated_distance = (
        np.median((embeddings[..., 0] != embeddings[..., i]).mean(axis=0))
        for i in (1, 2)
    )
    assert insertion_distance < 0.1 and unrelated_distance > 0.9


@pytest.mark.parametrize("share", [0, 0.1, 0.2, 0.3])
def test_meets_target_recall_without_false_positives(share):
    rng = random.Random(1)
    items = [generate_text(rng, rng.choice([5, 9, 15, 30, 55])) for _ in range(150)]
    edited_items = [
        apply_random_edits(item, int(share * len(item.split())), rng) for item in items
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 9]))} {edited_item} {generate_text(rng, rng.choice([0, 9]))}"
        for edited_item in edited_items
    ]
    expected = set()
    for i, (item, text) in enumerate(zip(map(str.split, items), texts, strict=True)):
        distance, end = reference_substring_edit_distance(item, text.split())
        if distance <= len(item) // 5:
            expected.add((i, i, len(item), distance, end))
    leaks = (
        BenchmarkIndex(list(enumerate(items)), LeakRule())
        .search(pa.array(texts))
        .to_pylist()
    )
    actual = {
        (i, *leak.values()) for i, doc_leaks in enumerate(leaks) for leak in doc_leaks
    }
    assert actual <= expected and len(actual) >= (0.95 if share else 1) * len(expected)


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(block_bytes=200)], ids=["one block", "blocks"]
)
def test_handles_edge_case_items_and_documents(corpus, rule):
    rng = random.Random(2)
    question = generate_text(rng, 13)
    answer = generate_text(rng, 12)
    other_item = generate_text(rng, 10)
    items = [
        (1, f"{question}\n{answer}"),
        (None, other_item),
        (2, other_item),
        (2, other_item),
    ]
    items += [(3, None), (4, ""), (5, "no id here")]
    partial_docs = [
        (13, other_item[: len(other_item) // 2]),
        (14, other_item[len(other_item) // 2 :]),
    ]
    clean_docs = [(12, answer), *partial_docs, *EDGE_CASE_DOCUMENTS]
    contaminated_docs = [
        (10, f"So: {question.upper()}, {answer}!"),
        (11, question),
        *[(None, other_item)] * 2,
    ]
    tables = with_conflicting_columns(
        corpus("documents", contaminated_docs + clean_docs)
    ), corpus("benchmark", items)
    expected = [
        (10, 1, 25, 0, 26),
        (11, 1, 13, 0, 13),
        *[(None, item_id, 10, 0, 10) for item_id in (None, 2)] * 2,
    ]
    assert_rows_equal(decontamination.find_leaks(*tables, rule), expected)
    assert_rows_equal(
        decontamination.drop_contaminated_documents(*tables, rule).select(
            "doc_id", "text"
        ),
        clean_docs,
    )


def test_detects_long_item_by_passage():
    rng = random.Random(3)
    item = generate_text(rng, 20_000)
    texts = [
        apply_random_edits(item, 3000, rng),
        " ".join(item.split()[5000:5300]),
        generate_text(rng, 500),
    ]
    leaks = BenchmarkIndex([(7, item)], LeakRule()).search(pa.array(texts)).to_pylist()
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [7],
        [7],
        [],
    ]


def test_empty_documents_or_benchmark_returns_no_leaks(corpus):
    rows = [(1, "one two three four five")]
    for documents, items in ((rows, []), ([], rows)):
        leaks = decontamination.find_leaks(
            corpus("documents", documents), corpus("benchmark", items)
        )
        assert leaks.collect() == []


def test_query_finds_all_exact_matches(spark, medium_dir):
    documents, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (row.doc_id, item_id)
        for row in documents
        for item_id, text in items
        if text in row.text
    }
    actual = {
        row[:2] for row in queries.find_benchmark_leaks(spark, medium_dir).collect()
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
