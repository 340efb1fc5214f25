"""Edit distance search over word sequences, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a hash of the step and word decides whether to advance. Two walks
misaligned by an edit quickly resynchronize and stay aligned, so a small edit distance maps to a
small Hamming distance. Each hash table is keyed on a few sampled steps of one walk (Zhang and
Zhang, 2017). Words are encoded as positive integers; 0 means out-of-vocabulary or padding.
"""

from collections.abc import Iterator

import numpy as np

from starsift.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLED_STEPS = 3
_TABLES_PER_WALK = 8
_TRIALS = 400
_MAX_WALKS = 512
_SYMBOLS_PER_BATCH = 2**22


class EmbeddingTables:
    """LSH tables for equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray, n_walks: int):
        self.length = patterns.shape[1]
        rng = np.random.default_rng([self.length, n_walks])
        # A walk advances every other step on average, so further steps would mostly be padding.
        n_steps = 2 * self.length
        self._coins = rng.integers(
            2**32, size=(n_steps, 2, n_walks, 1), dtype=np.uint32
        )
        self._walks = np.repeat(np.arange(n_walks), _TABLES_PER_WALK)
        self._steps = rng.integers(n_steps, size=(_SAMPLED_STEPS, len(self._walks)))
        keys = np.concatenate(
            [self._keys(patterns[batch]) for batch in self.batches(len(patterns))]
        )
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._owners = order // keys.shape[1]

    @classmethod
    def for_recall(
        cls, patterns: np.ndarray, max_edits: int, recall: float
    ) -> "EmbeddingTables":
        """Build tables, doubling the number of walks until `recall` or `_MAX_WALKS` is reached.

        Recall is estimated on sampled patterns with `max_edits` random edits applied.
        """
        rng = np.random.default_rng(patterns.shape)
        originals = patterns[rng.integers(len(patterns), size=_TRIALS)]
        edited = np.array(
            [_apply_random_edits(original, max_edits, rng) for original in originals]
        )
        n_walks = 1
        while n_walks < _MAX_WALKS:
            if cls(patterns[:1], n_walks)._recall(originals, edited) >= recall:
                break
            n_walks *= 2
        return cls(patterns, n_walks)

    def _recall(self, originals: np.ndarray, edited: np.ndarray) -> float:
        batches = self.batches(len(edited))
        collision_masks = (
            self._keys(originals[batch]) == self._keys(edited[batch])
            for batch in batches
        )
        return sum(mask.any(axis=1).sum() for mask in collision_masks) / len(edited)

    def batches(self, n_windows: int) -> Iterator[slice]:
        """Return slices that split the windows into batches whose embeddings fit in memory."""
        batch_size = max(1, 2 * _SYMBOLS_PER_BATCH // self._coins.size)
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as word codes with shape `(n_steps, n_walks, n_windows)`."""
        n_steps, _, n_walks, _ = self._coins.shape
        padded = np.zeros((len(windows), n_steps), np.uint32)
        padded[:, : self.length] = windows
        positions = np.tile(np.arange(len(windows)) * n_steps, (n_walks, 1))
        embedding = np.empty((n_steps, n_walks, len(windows)), np.uint32)
        for words, (multiplier, increment) in zip(embedding, self._coins):
            words[:] = padded.take(positions)
            positions += (words * multiplier + increment) >> 31
        return embedding

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        embedding = self.embed(windows)
        keys = np.arange(len(self._walks), dtype=np.uint64)[:, None]
        for steps in self._steps:
            keys = keys * _HASH_MULTIPLIER + embedding[steps, self._walks]
        return keys.T

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct `(pattern, window)` index pairs that collide in any table."""
        keys = self._keys(windows).ravel()
        bucket_starts = np.searchsorted(self._sorted_keys, keys)
        hits = np.flatnonzero(
            self._sorted_keys.take(bucket_starts, mode="clip") == keys
        )
        counts = (
            np.searchsorted(self._sorted_keys, keys[hits], side="right")
            - bucket_starts[hits]
        )
        pattern_ids = self._owners[concat_ranges(bucket_starts[hits], counts)]
        pairs = pattern_ids * len(windows) + np.repeat(hits // len(self._walks), counts)
        return np.divmod(np.unique(pairs), len(windows))


def _apply_random_edits(
    pattern: np.ndarray, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of `pattern` with random insertions, substitutions and deletions.

    The result is padded or truncated to the original length.
    """
    words = pattern.tolist()
    for relative_position, edit_type in zip(
        rng.random(n_edits).tolist(), rng.integers(3, size=n_edits).tolist()
    ):
        start = int(relative_position * len(words))
        words[start : start + (edit_type > 0)] = [0] * (edit_type < 2)
    return (words + [0] * n_edits)[: len(pattern)]


def find_best_alignment(pattern: list[int], words: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first closest match of `pattern` in `words`.

    Uses the bit-parallel algorithm of Myers (1999), with bit vectors as wide as the pattern.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best
