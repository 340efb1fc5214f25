"""Linear-time byte-pair encoding (BPE) by backtracking over longest token matches.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenated text yields the same two tokens. The encoder therefore
never performs a merge. It takes the longest token compatible with the previous one and backtracks
at dead ends. Each dead end is visited at most once, which bounds the running time.
"""

import math
from collections.abc import Iterable

import ahocorasick

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 200_000


class BacktrackingEncoder:
    """BPE encoder for a piece of text in which each character is a base vocabulary symbol."""

    def __init__(self, ids: dict[str, int], merges: Iterable[tuple[str, str]]):
        self._size = max(ids.values()) + 1
        self._ranks = [-1] * self._size
        self._parts: dict[int, tuple[int, int]] = {}
        self._pair_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        vocab = {text: token for text, token in ids.items() if len(text) == 1}
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocab.get(left_text)
            right = vocab.get(right_text)
            # Skip unreachable merges, whose parts can never be adjacent.
            if left is not None and right is not None and self._stay_apart(left, right):
                token = vocab[left_text + right_text] = ids[left_text + right_text]
                self._ranks[token], self._parts[token] = rank, (left, right)
                self._pair_ranks[left * self._size + right] = rank

        self._lengths = [0] * self._size
        self._next_shorter = [_NO_TOKEN] * self._size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocab.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._lengths[token] = len(text)
            self._next_shorter[token] = next(
                (vocab[p] for p in prefixes if p in vocab), _NO_TOKEN
            )
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary in reverse order, checking that no merge across the
        boundary would have applied first.
        """
        ranks, rank_limit = self._ranks, math.inf
        while self._pair_ranks.get(left * self._size + right, rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the token ids that applying the merges in rank order would produce."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        # Matches are ordered by end offset, so the last match for each start offset is the longest.
        longest = {
            last + 1 - lengths[token]: token
            for last, token in self._automaton.iter(piece)
        }
        tokens: list[int] = []
        dead_ends: set[int] = set()
        start, token = 0, longest.get(0, _NO_TOKEN)
        while start < len(piece):
            if token == _NO_TOKEN:
                if not tokens:
                    raise ValueError(f"the vocabulary lacks a symbol of {piece[:80]!r}")
                dead_ends.add(start)
                start -= lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
                continue
            end = start + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * self._size + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                start, token = end, longest.get(end, _NO_TOKEN)
            else:
                token = next_shorter[token]
        return tokens
