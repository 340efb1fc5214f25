"""Utilities for vectorized text processing in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

T = TypeVar("T")

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 4 * 2**20

NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class _PortablePickle:
    """Wrapper that unpickles to its value, even on executors that cannot import its class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield `(row slice, texts)` batches of about `SLICE_BYTES` each.

    Texts are never split across batches. Nulls are replaced with empty strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end), texts[start:end].fill_null("").cast(pa.string())


def make_text_udf(
    method: Callable[[T, pa.Array], pa.Array],
    model: Broadcast[T],
    result_type: pa.DataType,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies a broadcast model's method to batches of texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_batches(batch):
                yield method(model.value, texts)

    apply.__name__ = method.__name__
    return F.arrow_udf(apply, from_arrow_type(result_type))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from data and offsets. Inverse of `array_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Lowercased words of a text batch, dictionary-encoded to process each distinct word once.

    The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator: str = NON_ALPHANUMERIC_PATTERN) -> "Words":
        """Split texts into words on the `separator` regex, which must also match whitespace.

        Tokens that consist only of combining marks are dropped.
        """
        split_texts = pc.ascii_split_whitespace(texts)
        chunks = split_texts.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(pc.utf8_lower(chunks.dictionary), separator)
        is_word = pc.match_substring_regex(parts.flatten(), r"\P{M}")
        words = parts.flatten().filter(is_word).dictionary_encode()
        chunk_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            parts.offsets.to_numpy()
        ]
        chunk_codes = pa.LargeListArray.from_arrays(chunk_offsets, words.indices).take(
            chunks.indices
        )
        offsets = chunk_codes.offsets.to_numpy()[split_texts.offsets.to_numpy()]
        return cls(words.dictionary, chunk_codes.flatten().to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the source text for each entry in `codes`."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()
