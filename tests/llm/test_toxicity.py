"""Tests for block-max search against dense dot products, and toxicity scores on held-out data."""

import random

import numpy as np
import pytest

from starsift.llm import queries, toxicity
from starsift.llm.block_max import BlockMaxIndex
from starsift.llm.tables import read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zwyxe", "qujjo", "vexxa", "jyzzu"]


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_block_skipping_returns_exact_top_k_and_breaks_ties_by_row(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 9, size=(3000, 40)) / 8 * (rng.random((3000, 40)) < 0.05)
    matrix[:, 39] = 0
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 40, block_size=8)
    for query in [*matrix[:40], np.eye(40)[39]]:
        scores = matrix @ query
        expected_rows = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (
            actual_rows.tolist() == expected_rows.tolist()
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_flags_toxic_documents_with_evidence_and_keeps_edge_cases(corpus, cluster_like):
    rng = random.Random(0)
    rows = [
        (
            n,
            " ".join(
                [generate_text(rng, 50), *rng.sample(TOXIC_WORDS, 2 * (n % 5 == 0))]
            ),
        )
        for n in range(400)
    ]
    rows += [(400, "you ZWYXES!"), *EDGE_CASE_DOCUMENTS]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(300)] * 2
    labels += [
        (None, 1, 1),
        (301, 1, None),
        (302, 1, 7),
        (-1, 1, 0),
        (-4, 1, 0),
        (10**9, 1, 1),
    ]
    input_df = with_conflicting_columns(corpus("documents", rows, cluster_like))
    model = toxicity.fit_toxicity_model(
        input_df, corpus("labels", labels, cluster_like)
    )

    scored_rows = toxicity.score_toxicity(input_df, model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        is_toxic = int(row.doc_id in range(0, 401, 5))
        # The inflected toxic word shares only its stem with the training data, so confidence is lower.
        assert row.score == pytest.approx(
            is_toxic, abs=0.5 if row.doc_id == 400 else 0.1
        )
        assert [
            (neighbour.doc_id % 5, neighbour.toxic) for neighbour in row.evidence
        ] == [(0, 1)] * 10 * is_toxic
    clean_rows = [
        (doc_id, "mine") for doc_id, _ in rows if doc_id not in range(0, 401, 5)
    ]
    assert_rows_equal(
        toxicity.drop_toxic_documents(input_df, model).select("doc_id", "score"),
        clean_rows,
    )


def test_keeps_all_documents_without_training_data(corpus):
    model = toxicity.fit_toxicity_model(corpus("documents", []), corpus("labels", []))
    result_df = toxicity.drop_toxic_documents(
        corpus("documents", EDGE_CASE_DOCUMENTS), model
    )
    assert_rows_equal(result_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)
    assert toxicity.score_toxicity(corpus("documents", []), model).collect() == []


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    scored_df = (
        queries.compute_toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    scores, y_pred, y_true = np.array(
        scored_df.select("score", "predicted", "toxic").collect()
    ).T
    assert 2 * (y_pred * y_true).sum() / (y_pred + y_true).sum() > 0.95
    assert np.mean((scores - y_true) ** 2) < 0.01
