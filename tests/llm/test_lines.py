"""Tests for line templates against a pure-Python reference implementation and hand-written cases."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from starsift.llm import lines
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)


def get_token_position_keys(line: str) -> tuple[tuple, ...]:
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    tokens = tokens if set(masked) == {"<*>"} else masked
    return tuple(
        (len(tokens), *tokens[:2], position, token)
        for position, token in enumerate(tokens)
    )


def reference_cluster_patterns(pattern_counts: Counter) -> dict[tuple, tuple]:
    def get_priority(pattern: tuple) -> tuple[int, int]:
        return pattern_counts[pattern], xxh64_intdigest(
            " ".join(key[-1] for key in pattern).encode(), 42
        )

    key_counts = Counter(
        key for pattern in pattern_counts.elements() for key in pattern
    )
    ranked = sorted(filter(None, pattern_counts), key=get_priority)
    templates = {}
    leader_by_pattern = {}
    leader_ranks = {key: rank for rank, pattern in enumerate(ranked) for key in pattern}
    for pattern in ranked:
        min_matches = math.ceil(round(0.7 * len(pattern), 9))
        support = sorted(map(key_counts.get, pattern))[-min_matches]
        if support >= 5:
            constants = [
                key for key in pattern if key_counts[key] >= max(5, support / 2)
            ]
            templates[pattern] = tuple(
                key[-1] if key in constants else "<*>" for key in pattern
            )
            ((leader, n_matches),) = Counter(
                map(leader_ranks.get, constants)
            ).most_common(1)
            leader_by_pattern[pattern] = (
                ranked[leader] if n_matches >= min_matches else pattern
            )
    return {pattern: templates[leader] for pattern, leader in leader_by_pattern.items()}


def reference_remove_templates(rows: list[tuple], keep_first: bool) -> list[tuple]:
    occurrences = [
        (row, get_token_position_keys(line))
        for row in rows
        for line in (row[1] or "").split("\n")
    ]
    clusters = reference_cluster_patterns(
        Counter(pattern for _, pattern in occurrences)
    )
    docs_by_template = defaultdict(set)
    for row, pattern in occurrences:
        if pattern in clusters:
            docs_by_template[clusters[pattern]].add(row)

    def should_keep_line(row: tuple, line: str) -> bool:
        matching_docs = docs_by_template[clusters.get(get_token_position_keys(line))]
        return len(matching_docs) < 5 or (keep_first and row == min(matching_docs))

    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if should_keep_line((doc_id, text), line)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_drop_recurring_lines_matches_reference(
    corpus, spark, cluster_like, keep_first
):
    rng = random.Random(0)

    def generate_line() -> str:
        near_miss = " ".join(rng.choices(["a", "b", "c", "7"], k=rng.randint(1, 7)))
        byline = (
            f"Posted by {generate_text(rng, 1)} in the forum at {rng.randrange(99)}"
        )
        return rng.choice(
            [near_miss, near_miss, byline, generate_text(rng, 9), "", " All  rights\r"]
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 6))))
        for n in range(300)
    ]
    rows += EDGE_CASE_DOCUMENTS
    input_df = with_conflicting_columns(
        corpus("documents", rows, cluster_like if keep_first else spark)
    )
    result_df = lines.drop_recurring_lines(input_df, keep_first=keep_first)
    assert result_df.columns == input_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text"), reference_remove_templates(rows, keep_first)
    )


def test_templates_mask_variable_fields_and_count_distinct_documents(corpus):
    names = ["ann", "bob", "cy", "dee", "eve"]
    rows = [
        (n, f"Last edited by {name} on 0{n}.05. today") for n, name in enumerate(names)
    ]
    rows += [(10 + n, "in four documents") for n in range(4)]
    rows += [(20, "in one document\n" * 9), *[(21, "in a repeated row")] * 9]
    notice = "We use cookies a b c d e f g h"
    rows += [
        (30 + n, notice.replace(f" {letter}", " x"))
        for n, letter in enumerate("abdefg")
    ]
    result_df = lines.find_recurring_templates(corpus("documents", rows))
    expected_notice = ("We use cookies <*> <*> c <*> <*> <*> <*> h", 6, 6, 30)
    assert_rows_equal(
        result_df, [("Last edited by <*> on <*> today", 5, 5, 0), expected_notice]
    )


def test_keeps_duplicate_long_line_only_in_first_document(corpus, cluster_like):
    rng = random.Random(1)
    passage = generate_text(rng, 51)
    short_line = generate_text(rng, 50)
    single_doc_line = generate_text(rng, 60)
    unchanged = [
        (1, f"{passage}\n{short_line}\n{passage}"),
        *[(4, f"{single_doc_line}\n{single_doc_line}")] * 2,
    ]
    unchanged += EDGE_CASE_DOCUMENTS
    rows = [*unchanged, (2, f"{short_line}\n {passage}\r\nend"), (None, passage)]
    input_df = with_conflicting_columns(corpus("documents", rows, cluster_like))
    result_df = lines.drop_recurring_lines(
        input_df, lines.TemplateRule(passage_tokens=50)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [*unchanged, (2, f"{short_line}\nend"), (None, "")],
    )


def test_empty_input_returns_no_rows(corpus):
    rule = lines.TemplateRule(passage_tokens=50)
    result_df = lines.drop_recurring_lines(
        corpus("documents", []), rule, count_as="lines"
    )
    assert result_df.columns[-1] == "lines" and result_df.collect() == []
