"""Linear-chain conditional random field (CRF) for word tagging (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import (
    Words,
    array_to_buffers,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
)

_HASH_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_NGRAM_SIZE = 3
_MAX_AFFIX_LENGTH = 3
_LEXICON_WORDS_PER_LABEL = 2000

_TRAINING_STEPS = 60
_CHAINS_PER_LABEL = 40
_CHAIN_WORDS = 32
_LABEL_SWITCH_FRACTION = 0.5
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.5
_ADAGRAD_FLOOR = 1.0


def forward_backward(
    scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts for a batch of chains.

    The chains are concatenated in `codes`, and a word's label scores are `scores[code]`. Words are
    packed in time-major order, longest chain first, so each step is vectorized across chains.
    """
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    edge_potentials = np.exp(transitions - transitions.max()).astype(scores.dtype)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_starts = lengths_to_offsets(n_active)
    chain_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_starts[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(chain_ranks, lengths)
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes

    # Step t links the words at `prev` (position t - 1) to those at `curr` (position t).
    steps = [
        (slice(prev, prev + n), slice(curr, curr + n))
        for prev, curr, n in zip(
            step_starts[:-2].tolist(), step_starts[1:-1].tolist(), n_active[1:].tolist()
        )
    ]
    ones = np.ones_like(edge_potentials)
    forward = potentials.take(packed_codes, axis=0)
    backward = forward.copy()
    for prev, curr in steps:
        unnormalized = forward[prev].dot(edge_potentials) * forward[curr]
        forward[curr] = unnormalized / unnormalized.dot(ones)
    for prev, curr in reversed(steps):
        unnormalized = backward[curr].dot(edge_potentials.T) * backward[prev]
        backward[prev] = unnormalized / unnormalized.dot(ones)

    forward = forward.take(packed_indices, axis=0)
    next_backward = backward.take(np.roll(packed_indices, -1), axis=0)
    last_positions = np.cumsum(lengths[lengths > 0]) - 1
    beta = next_backward.dot(edge_potentials.T)
    beta[last_positions], next_backward[last_positions] = 1, 0
    forward /= (forward * beta).dot(ones)
    return forward * beta, edge_potentials * forward.T.dot(next_backward)


def _extract_word_features(
    vocabulary: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(word, feature)` index pairs for hashed n-grams, affixes and lexicon entries."""
    padded = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    code_points = np.frombuffer(
        array_to_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_to_word = np.repeat(np.arange(len(padded)), pc.utf8_length(padded).to_numpy())
    is_boundary = code_points == ord(" ")

    lexicon_ids = lookup_indices(vocabulary, lexicon)
    word_ids = [np.flatnonzero(lexicon_ids >= 0)]
    features = [lexicon_ids[lexicon_ids >= 0] + 2**_HASH_BITS]
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(max(_MAX_NGRAM_SIZE, _MAX_AFFIX_LENGTH + 1)):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        starts = slice(len(hashes))
        is_affix = is_boundary[starts] | is_boundary[offset:]
        is_valid_length = np.where(
            is_affix, 0 < offset <= _MAX_AFFIX_LENGTH, offset < _MAX_NGRAM_SIZE
        )
        positions = np.flatnonzero(
            is_valid_length & (char_to_word[starts] == char_to_word[offset:])
        )
        word_ids.append(char_to_word[positions])
        features.append(
            (hashes[positions] >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        )
    return np.concatenate(word_ids), np.concatenate(features)


def _sum_by_group(
    matrix: np.ndarray, indices: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """For each row of `matrix`, sum the entries at `indices` by group."""
    return np.array(
        [np.bincount(groups, row.take(indices), n_groups) for row in matrix]
    )


@dataclass(frozen=True)
class WordTagger:
    """CRF tagger with per-label feature weights and label-to-label transition weights."""

    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: Words, text_labels: np.ndarray, n_labels: int) -> "WordTagger":
        """Fit by maximum likelihood with AdaGrad, on texts that have one label each.

        Code-switched chains are synthesized by concatenating word spans with different labels.
        Every label must have at least one word.
        """
        word_labels = text_labels[words.text_numbers]
        codes_by_label = words.codes[np.argsort(word_labels, kind="stable")]
        label_offsets = lengths_to_offsets(np.bincount(word_labels, minlength=n_labels))
        frequent_codes = [
            np.argsort(-np.bincount(codes), kind="stable")[:_LEXICON_WORDS_PER_LABEL]
            for codes in np.split(codes_by_label, label_offsets[1:-1])
        ]
        lexicon = words.vocabulary.take(np.unique(np.concatenate(frequent_codes)))
        weights = np.zeros((n_labels, 2**_HASH_BITS + len(lexicon)))
        tagger = cls(lexicon, weights, np.zeros((n_labels, n_labels)))

        rng = np.random.default_rng(0)
        param_groups = [
            (weights, _LEARNING_RATE),
            (tagger.transitions, _TRANSITION_LEARNING_RATE),
        ]
        accumulators = [
            np.full_like(params, _ADAGRAD_FLOOR) for params, _ in param_groups
        ]
        for _ in range(_TRAINING_STEPS):
            positions, labels = _sample_training_chains(label_offsets, rng)
            gradients = tagger._gradients(
                words.vocabulary, codes_by_label[positions], labels
            )
            for (params, learning_rate), accumulator, gradient in zip(
                param_groups, accumulators, gradients
            ):
                accumulator += gradient**2
                params += learning_rate * gradient / np.sqrt(accumulator)
        return tagger

    def _gradients(
        self, vocabulary: pa.Array, chains: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts for equal-length chains."""
        unique_codes, codes = np.unique(chains.ravel(), return_inverse=True)
        word_ids, features = _extract_word_features(
            vocabulary.take(unique_codes), self.lexicon
        )
        scores = _sum_by_group(self.weights, features, word_ids, len(unique_codes)).T
        lengths = np.full(len(chains), chains.shape[1])
        marginals, expected_transitions = forward_backward(
            scores, codes, lengths, self.transitions
        )
        errors = np.eye(len(self.weights))[labels.ravel()] - marginals
        word_errors = _sum_by_group(
            errors.T, np.arange(len(codes)), codes, len(unique_codes)
        )
        transition_gradient = -expected_transitions
        np.add.at(transition_gradient, (labels[:, :-1], labels[:, 1:]), 1)
        return (
            _sum_by_group(word_errors, word_ids, features, self.weights.shape[1]),
            transition_gradient,
        )

    def probabilities(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole text."""
        word_ids, features = _extract_word_features(words.vocabulary, self.lexicon)
        scores = _sum_by_group(
            self.weights, features, word_ids, len(words.vocabulary)
        ).T
        scores = np.ascontiguousarray(scores, np.float32)
        return forward_backward(scores, words.codes, words.lengths, self.transitions)[0]


def _sample_training_chains(
    label_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample positions in the label-sorted word array and their labels, one row per chain."""
    n_labels = len(label_offsets) - 1
    n_chains = n_labels * _CHAINS_PER_LABEL
    positions = np.arange(_CHAIN_WORDS)
    switch_points = rng.integers(
        1, _CHAIN_WORDS / _LABEL_SWITCH_FRACTION, (n_chains, 1)
    )
    segment_ids = (positions >= switch_points).astype(int)
    labels = np.take_along_axis(
        rng.integers(n_labels, size=(n_chains, 2)), segment_ids, axis=1
    )
    starts = np.take_along_axis(
        rng.integers(2**40, size=(n_chains, 2)), segment_ids, axis=1
    )
    return (
        label_offsets[labels] + (starts + positions) % np.diff(label_offsets)[labels],
        labels,
    )
