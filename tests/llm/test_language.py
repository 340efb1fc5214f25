"""Tests for language identification: forward-backward against brute force, and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.llm import language, queries
from starsift.llm.crf import forward_backward
from starsift.llm.tables import held_out, read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, with_conflicting_columns

# Synthetic languages. Both contain the word "la", so it can only be labelled from context.
SYLLABLES = {
    "hard": ["kra", "tok", "grum", "bri", "zat"],
    "soft": ["mé", "lou", "wi", "nea", "sy"],
}


def generate_language_text(rng: random.Random, lang: str, n_words: int) -> str:
    words = ("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))
    return " ".join("la" if n % 5 == 2 else word for n, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_language_text(rng, lang, 50), lang)
        for lang in ["hard"] * 200 + ["soft"] * 5
    ]
    rows += [(None, "none"), ("12 !", "digits"), ("words", None)]
    return language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), 40
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    token_ids = rng.integers(6, size=lengths.sum())
    marginals = np.zeros((len(token_ids), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(token_ids)), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        logits = scores[token_ids[positions], paths].sum(1)
        logits += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        for path, probability in zip(
            paths, np.exp(logits) / np.exp(logits).sum(), strict=True
        ):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    result = forward_backward(scores, token_ids, lengths, transitions)
    assert result[0] == pytest.approx(marginals) and result[1] == pytest.approx(
        transition_counts
    )


def test_segments_code_switched_text_at_language_boundaries(model):
    rng = random.Random(1)
    expected_spans = [
        ("hard", 0, 20),
        ("soft", 20, 5),
        ("hard", 25, 10),
        ("soft", 35, 65),
    ]
    text = ". ".join(
        generate_language_text(rng, lang, n_words)
        for lang, _, n_words in expected_spans
    )
    result = model.identify(pa.array(["", "kratok", text])).to_pylist()[2]
    assert model.languages == ["hard", "soft"]
    assert [tuple(span.values()) for span in result["spans"]] == expected_spans
    assert (result["lang_pred"], result["score"]) == (
        "soft",
        pytest.approx((5 + 65) / 100, abs=0.02),
    )


def test_edge_case_documents_are_undetermined_only_without_letters(corpus, model):
    input_df = with_conflicting_columns(corpus("documents", EDGE_CASE_DOCUMENTS))
    result_df = language.identify_languages(input_df, model)
    is_undetermined = (
        (F.col("lang_pred") == "und") & (F.col("score") == 0) & (F.size("spans") == 0)
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        result_df.select("doc_id", is_undetermined, F.col("score").between(0, 1)),
        expected,
    )


def test_predicts_undetermined_without_training_data(corpus):
    empty_model = language.fit_language_model(corpus("documents", []))
    result_df = language.identify_languages(
        corpus("documents", [(1, "word")]), empty_model
    )
    assert_rows_equal(result_df.select("lang_pred", "score"), [("und", 0.0)])
    assert (
        language.identify_languages(corpus("documents", []), empty_model).collect()
        == []
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    documents_df = read_corpus_table(spark, medium_dir, "documents")
    masked_df = documents_df.withColumn(
        "lang", F.when(held_out(), "secret").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.detect_document_languages(spark, str(tmp_path)).filter(
        "held_out"
    )
    result_df = result_df.join(documents_df, "doc_id")
    assert np.mean([row.lang == row.lang_pred for row in result_df.collect()]) > 0.97
