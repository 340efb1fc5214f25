"""Tests for the corpus pipeline on synthetic data that exercises every stage."""

import random

import corpus_pipeline
from starsift.sources.workspace import materialize
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_removes_expected_content(spark, corpus, tmp_path):
    rng = random.Random(0)
    footer = "\nSent from my phone"
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 3000)
    clean_docs = [(n, generate_text(rng, 60)) for n in range(150)]
    # "zwyx" is a synthetic placeholder for a toxic word.
    toxic_docs = [(n, f"{generate_text(rng, 60)} zwyx") for n in range(200, 240)]
    footer_docs = [(n, generate_text(rng, 60)) for n in range(300, 310)]
    duplicates = [
        (400, long_text),
        (401, f"{long_text} more"),
        (402, clean_docs[0][1].upper()),
    ]
    duplicates += [(n, clean_docs[1][1]) for n in range(410, 430)]
    rows = [
        *clean_docs,
        *toxic_docs,
        *duplicates,
        (500, f"{generate_text(rng, 40)} {benchmark_text}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows += [(doc_id, text + footer) for doc_id, text in footer_docs]
    corpus("labels", [(n, 1, int(n >= 200)) for n in range(230)], folder=tmp_path)
    corpus("benchmark", [(1, benchmark_text)], folder=tmp_path)
    results = [with_conflicting_columns(corpus("documents", rows, folder=tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))

    ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in results]
    near_duplicate_ids = {401, 402, *range(410, 430), -1, -2}
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        set(range(200, 240)),
        set(),
        near_duplicate_ids,
        {500},
        set(),
    ]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    footer_removed_df = (
        results[-2]
        .filter("doc_id between 301 and 309")
        .select("doc_id", "text", "n_chars")
    )
    assert_rows_equal(
        footer_removed_df,
        [(doc_id, text, len(text)) for doc_id, text in footer_docs[1:]],
    )
    assert results[-1].filter("n_tokens > 0").count() == results[-2].count() - 1


def test_keeps_first_occurrence_of_passage_shared_by_unrelated_documents(spark, corpus):
    rng = random.Random(1)
    passage = generate_text(rng, 51)
    short_line = generate_text(rng, 50)
    footer = generate_text(rng, 200)
    unique_texts = {doc_id: generate_text(rng, 150) for doc_id in (1, 2, 3, 4, None)}
    suffixes = {
        1: f"\n{passage}\n{short_line}",
        2: f"\n{passage}\n{short_line}",
        None: f"\n{passage}",
    }
    rows = [
        (doc_id, f"{text}{suffixes.get(doc_id, '')}\n{footer}")
        for doc_id, text in unique_texts.items()
    ]
    result_df = corpus_pipeline.drop_template_lines(
        spark, corpus("documents", rows), ""
    )
    expected = unique_texts | {1: rows[0][1], 2: f"{unique_texts[2]}\n{short_line}"}
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )


def test_defers_passage_removal_in_near_duplicates_until_deduplication(
    corpus, cluster_like
):
    rng = random.Random(2)
    passage, preface, remark, essay = (
        generate_text(rng, n_words) for n_words in (60, 60, 20, 400)
    )
    short_lines = "\n".join(generate_text(rng, 6) for _ in range(20))
    originals = [
        (1, f"{generate_text(rng, 90)}\n{passage}"),
        (2, f"{short_lines}\n{passage}"),
    ]
    originals += [(3, f"{preface}\n{essay} end")]
    duplicates = [
        (4, originals[1][1]),
        (5, originals[1][1].upper()),
        (None, f"{preface}\n{essay}\nend"),
    ]
    rows = [*originals, *duplicates, (6, f"{passage}\n{remark}")]
    input_df = corpus("documents", rows, cluster_like)
    line_filtered_df = materialize(
        corpus_pipeline.drop_template_lines(cluster_like, input_df, "")
    )
    assert_rows_equal(line_filtered_df.select("doc_id", "text"), rows)
    result_df = corpus_pipeline.drop_near_duplicates(cluster_like, line_filtered_df, "")
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars"),
        [
            (doc_id, text, len(text))
            for doc_id, text in [
                originals[0],
                (2, short_lines),
                originals[2],
                (6, remark),
            ]
        ],
    )


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        corpus(name, [], folder=tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
