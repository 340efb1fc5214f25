"""Benchmark contamination detection using exact and fuzzy matching.

Every item-length window of every text is considered. An n-gram count filter prunes windows that
provably cannot match. The remaining candidates are embedded and looked up in the `cgk` LSH tables,
and each collision is verified by exact edit distance. The benchmark is indexed and broadcast in
blocks of bounded size, so the corpus is scanned once per block and never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    Words,
    make_text_udf,
    lookup_indices,
    concat_ranges,
    share,
)
from starsift.llm.cgk import EmbeddingTables, find_best_alignment
from starsift.sources.workspace import RollingTable, materialize

_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22

_LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("matched_words", pa.int32()),
        ("edit_distance", pa.int32()),
        ("end_word", pa.int64()),
    ]
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. Words are alphanumeric sequences, compared in lowercase.

    - `max_edit_share`: maximum word-level edit distance (insertions, substitutions and deletions)
      between an item and a matching span of text, as a fraction of the item's length.
    - `recall`: target single-window recall for matches at the maximum edit distance. Closer
      matches have higher recall, and exact matches are always found.
    - `min_item_words`: minimum item length. Shorter items occur by chance and are ignored.
    - `min_line_words`: minimum length for a line of an item to also be matched on its own, such as
      a question without its answers.
    - `passage_words`: maximum passage length. Longer items and lines are split evenly into passages
      that are matched independently. If the whole matches, at least one passage does.
    - `block_bytes`: approximate limit on the benchmark text indexed and broadcast at once.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    min_item_words: int = 5
    min_line_words: int = 13
    passage_words: int = 128
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share < 1 and 0 < self.recall <= 1):
            raise ValueError("max_edit_share must be in [0, 1) and recall in (0, 1]")
        if min(self.min_item_words, self.min_line_words, self.passage_words) < 1:
            raise ValueError("an item, line or passage needs at least one word")


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each word n-gram of length `size` along the last axis."""
    ngram_count = max(0, words.shape[-1] - size + 1)
    hashes = np.uint64(0)
    for offset in range(size):
        hashes = (hashes + words[..., offset : offset + ngram_count]) * _HASH_MULTIPLIER
    return hashes


class _LengthGroup:
    """Distinct patterns of the same length, each mapped to its benchmark item ids."""

    def __init__(self, item_ids_by_pattern: dict[tuple[int, ...], set], rule: LeakRule):
        self.patterns = np.array(list(item_ids_by_pattern), np.uint32)
        self.item_ids = list(item_ids_by_pattern.values())
        self.length = self.patterns.shape[1]
        self.max_edits = math.floor(round(rule.max_edit_share * self.length, 9))
        self.gram_size = min(_MAX_NGRAM_SIZE, self.length // (self.max_edits + 1))
        self._tables = EmbeddingTables.for_recall(
            self.patterns, self.max_edits, rule.recall
        )

    def possible_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return candidate match start positions, given the positions of n-gram hits.

        Each edit changes at most n n-grams, which gives a lower bound on the hits in a match.
        """
        min_hits = self.length + 1 - self.gram_size * (self.max_edits + 1)
        earliest = hits[min_hits - 1 :] - (
            self.length + self.max_edits - self.gram_size
        )
        latest = hits[: len(earliest)]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest = np.maximum(earliest, np.concatenate([[0], latest + 1])[:-1])
        return concat_ranges(earliest, latest - earliest + 1)

    def matches(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Look up the windows at `starts` in the LSH tables and verify the collisions.

        Yields `(text index, pattern index, edit distance, end offset)` for each match.
        """
        for batch in self._tables.batches(len(starts)):
            text_ids = np.searchsorted(offsets, starts[batch], side="right") - 1
            positions = starts[batch, None] + np.arange(self.length)
            windows = np.where(
                positions < offsets[text_ids + 1, None],
                words.take(positions, mode="clip"),
                0,
            )
            pattern_ids, window_ids = self._tables.collisions(windows)
            text_ids = text_ids[window_ids]
            positions = positions[window_ids, 0]

            # Overlapping windows that collide with the same pattern are verified together.
            is_new_pair = np.diff(pattern_ids, prepend=-1) | np.diff(
                text_ids, prepend=-1
            )
            run_starts = np.flatnonzero(
                is_new_pair | (np.diff(positions, prepend=0) > self.length)
            ).tolist()
            for run_start, run_end in zip(
                run_starts, [*run_starts[1:], len(positions)]
            ):
                text_id = text_ids[run_start]
                pattern_id = pattern_ids[run_start]
                start = max(offsets[text_id], positions[run_start] - self.length)
                end = min(
                    offsets[text_id + 1], positions[run_end - 1] + 2 * self.length
                )
                distance, match_end = find_best_alignment(
                    self.patterns[pattern_id].tolist(), words[start:end].tolist()
                )
                if distance <= self.max_edits:
                    yield text_id, pattern_id, distance, start + match_end - offsets[
                        text_id
                    ]


class _NgramFilter:
    """N-gram prefilter for length groups that use the same n-gram size."""

    def __init__(self, groups: list[_LengthGroup]):
        self._groups = groups
        self._size = groups[0].gram_size
        ngrams = [np.unique(_grams(group.patterns, self._size)) for group in groups]
        order = np.argsort(np.concatenate(ngrams))
        self._grams = np.concatenate(ngrams)[order]
        self._owners = np.repeat(np.arange(len(groups)), list(map(len, ngrams)))[order]
        self._may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_known[self._grams >> (64 - _FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[_LengthGroup, np.ndarray]]:
        """Return each group whose n-grams occur in `words`, with the sorted hit positions."""
        ngrams = _grams(words, self._size)
        positions = np.flatnonzero(
            self._may_be_known[(ngrams >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        bucket_starts = np.searchsorted(self._grams, ngrams[positions])
        counts = (
            np.searchsorted(self._grams, ngrams[positions], side="right")
            - bucket_starts
        )
        hit_groups = self._owners[concat_ranges(bucket_starts, counts)]
        positions = np.repeat(positions, counts)[np.argsort(hit_groups, kind="stable")]
        group_ids, hit_counts = np.unique(hit_groups, return_counts=True)
        return zip(
            (self._groups[i] for i in group_ids),
            np.split(positions, np.cumsum(hit_counts)),
        )


class BenchmarkIndex:
    """Search index over one block of benchmark `(item_id, text)` pairs."""

    def __init__(self, items: list[tuple[int | None, str]], rule: LeakRule):
        segments = [(item_id, text, rule.min_item_words) for item_id, text in items]
        for item_id, text in items:
            segments += [
                (item_id, line, rule.min_line_words) for line in text.split("\n")
            ]
        words = Words.of(pa.array([text for _, text, _ in segments], pa.string()))
        self._vocabulary = words.vocabulary

        patterns_by_length = defaultdict(lambda: defaultdict(set))
        for (item_id, _, min_words), codes in zip(
            segments, np.split(words.codes + 1, words.offsets[1:])
        ):
            if len(codes) >= min_words:
                for passage in np.array_split(
                    codes, math.ceil(len(codes) / rule.passage_words)
                ):
                    patterns_by_length[len(passage)][tuple(passage.tolist())].add(
                        item_id
                    )
        groups_by_ngram_size = defaultdict(list)
        for group in (
            _LengthGroup(patterns, rule) for patterns in patterns_by_length.values()
        ):
            groups_by_ngram_size[group.gram_size].append(group)
        self._filters = [
            _NgramFilter(groups) for groups in groups_by_ngram_size.values()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match per text and item: longest, then fewest edits, then earliest."""
        words = Words.of(texts)
        codes = (lookup_indices(words.vocabulary, self._vocabulary) + 1).astype(
            np.uint32
        )
        codes = codes.take(words.codes)
        best_matches = [{} for _ in range(len(texts))]
        for group, hits in (
            pair for ngram_filter in self._filters for pair in ngram_filter.hits(codes)
        ):
            matches = group.matches(codes, words.offsets, group.possible_starts(hits))
            for text_id, pattern_id, distance, end in matches:
                match = (-group.length, distance, int(end))
                for item_id in group.item_ids[pattern_id]:
                    best_matches[text_id][item_id] = min(
                        match, best_matches[text_id].get(item_id, match)
                    )
        leaks = [
            [
                (item_id, -neg_length, distance, end)
                for item_id, (neg_length, distance, end) in text_matches.items()
            ]
            for text_matches in best_matches
        ]
        return pa.array(leaks, pa.list_(_LEAK_TYPE))


def _iter_leak_columns(benchmark: DataFrame, rule: LeakRule) -> Iterator[Column]:
    """Yield one column expression per benchmark block, listing its items' matches in `text`."""
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    items = materialize(items.distinct())
    n_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / rule.block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = BenchmarkIndex(
            sorted(block.collect(), key=lambda item: item.text), rule
        )
        broadcast_index = share(benchmark.sparkSession, index)
        yield make_text_udf(
            BenchmarkIndex.search, broadcast_index, pa.list_(_LEAK_TYPE)
        )("text")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row for each document row and benchmark item found in it.

    The output columns are `(doc_id, item_id, matched_words, edit_distance, end_word)`.
    `matched_words` is the length of the item, or of its matching line or passage, and `end_word` is
    the match's exclusive end offset in the text, in words. If an item matches more than once, the
    longest match is returned, with ties broken by lowest edit distance and then earliest position.

    Null and empty texts match nothing, and null ids are preserved. Duplicate documents are reported
    separately, while benchmark items are deduplicated. Other columns are ignored. The result is
    empty if either input is empty.
    """
    block_dfs = (
        documents.select("doc_id", F.inline(leaks))
        for leaks in _iter_leak_columns(benchmark, rule)
    )
    return reduce(DataFrame.union, block_dfs)


def drop_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents in which `find_leaks` finds a match, leaving other rows unchanged."""
    checkpoint = RollingTable()
    for block_id, leaks in enumerate(_iter_leak_columns(benchmark, rule)):
        # Materialize the remaining rows between blocks so a task never holds all indexes at once.
        documents = (checkpoint.advance(documents) if block_id else documents).filter(
            F.size(leaks) == 0
        )
    return documents
