"""BPE encoding and decoding of a corpus, without a shuffle.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. `as_id_array` converts them to an array for use in SQL.
"""

import codecs
import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm.batches import (
    array_to_buffers,
    array_from_buffers,
    make_text_udf,
    share,
)
from starsift.llm.merges import BacktrackingEncoder

ID_TYPE = np.dtype("<u4")

# Pre-tokenizer pattern and normalizers of lowercase tokenizers with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(0x100)
)
# Code point offset that maps an end-of-word symbol to a single character outside the byte alphabet.
_WORD_END_SHIFT = 0x200

# Matches words that form a single pre-token in both supported configurations. They are already in
# NFC, and their case mapping is the same in all Unicode versions.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_REMEMBERED_CHUNKS = 650_000
_LONGEST_REMEMBERED = 32

_ROUND_TRIP_TYPE = pa.struct([("token_ids", pa.binary()), ("decoded", pa.string())])


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


def _is_supported(config: dict) -> bool:
    """Return whether this is one of the two configurations `_find_chunk_boundaries` is safe for."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = config["normalizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options += [
            token["normalized"] and normalizer,
            re.search(r"\s", token["content"]),
        ]
    is_byte_level = (
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        return False
    if byte_level.get("use_regex", True):
        return not splits and not normalizer
    patterns = [split.get("pattern") for split in splits]
    is_lowercasing = normalizer.get("normalizers") == _WORD_NORMALIZERS
    return is_lowercasing and patterns == [{"Regex": _WORD_PATTERN}]


def _find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return byte offsets in UTF-8 texts where a pre-token starts regardless of wider context.

    Besides text boundaries, these are a space before a visible character, punctuation after a
    letter, and a visible character after a single line feed. Missing other boundaries only makes
    some chunks longer.
    """
    # Outside ASCII, only two-byte characters from U+00C0 count as visible; none is whitespace.
    is_visible = ((data > ord(" ")) & (data < 0x7F)) | ((data >= 0xC3) & (data < 0xE0))
    is_letter = (data | 0x20) - ord("a") < 26
    # U+00C0 to U+00FF are also letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[data[1:]]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BpeTokenizer:
    """BPE tokenizer that loads a `tokenizers` JSON file and matches that library's output.

    No special tokens are added, but any that appear in the text are encoded to their ids. The file
    is read on the driver, so executors do not need access to it.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if not _is_supported(config):
            raise ValueError(
                "only byte-level BPE, plain or lowercase with word ends, is supported"
            )
        self._word_end = model.get("end_of_word_suffix") or ""
        self._lowercases = config["normalizer"] is not None
        self._decodes_bytes = config["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        punctuation = set(string.punctuation).difference(*special_tokens)
        self._is_mark = np.array([chr(byte) in punctuation for byte in range(0x100)])
        # The library is only needed for its Unicode tables, so load it with an empty vocabulary.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode_rules = Tokenizer.from_str(json.dumps(config | empty_model))

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {
                self._symbols(token): token_id
                for token, token_id in model["vocab"].items()
            },
            ((left, self._symbols(right)) for left, right in pairs),
        )
        self._remembered: dict[str, bytes] = {}

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special_ids).items()
        }
        self.n_ids = max(id_to_token) + 1
        # An Arrow binary array stores all token bytes in one buffer, indexed by an offset table.
        self._spellings = pa.array(
            [self._spelling(id_to_token.get(i, "")) for i in range(self.n_ids)]
        )

    def _symbols(self, token: str) -> str:
        if not (self._word_end and token.endswith(self._word_end)):
            return token
        word = token.removesuffix(self._word_end)
        return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)

    def _spelling(self, token: str) -> bytes:
        if not self._decodes_bytes or token in self.special_ids:
            return token.encode()
        return bytes(
            n if n < 0x100 else _UNPRINTABLE_BYTES[n - 0x100] for n in map(ord, token)
        )

    def _tokens(self, chunk: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(chunk) and not self._specials.search(chunk):
            word = chunk.lstrip().lower() if self._lowercases else chunk
            symbols, _ = codecs.charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)
            return self._encoder.encode(self._symbols(symbols + self._word_end))
        pipeline, token_ids = self._unicode_rules, []
        for part in self._specials.split(chunk):
            if part in self.special_ids:
                token_ids.append(self.special_ids[part])
                continue
            normalized = (
                pipeline.normalizer.normalize_str(part) if self._lowercases else part
            )
            for symbols, _ in pipeline.pre_tokenizer.pre_tokenize_str(normalized):
                token_ids += self._encoder.encode(
                    self._symbols(symbols + self._word_end)
                )
        return token_ids

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("I", self._tokens(chunk.decode())).tobytes()
        if (
            len(self._remembered) < _REMEMBERED_CHUNKS
            and len(chunk) <= _LONGEST_REMEMBERED
        ):
            self._remembered[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids, splitting them into words and encoding each unique one once."""
        data, text_offsets = array_to_buffers(texts)
        boundaries = _find_chunk_boundaries(data, text_offsets, self._is_mark)
        chunks = array_from_buffers(data, boundaries, pa.binary()).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._remembered.get
        encoded = [
            get_cached(chunk) or self._encode_chunk(chunk)
            for chunk in unique_chunks.tolist()
        ]
        ids, chunk_offsets = array_to_buffers(
            pa.array(encoded, pa.binary()).take(chunks.indices)
        )
        ids = ids.view(np.uint32).astype(ID_TYPE, copy=False)
        return array_from_buffers(
            ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)], pa.binary()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id sequence to text. Without a decoder, tokens are joined with spaces."""
        data, offsets = array_to_buffers(token_ids)
        token_bytes = self._spellings.take(data.view(ID_TYPE))
        row_tokens = pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, token_bytes)
        if not self._decodes_bytes:
            return pc.binary_join(row_tokens, b" ").view(pa.string())
        joined = pc.binary_join(row_tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning both the token ids and the decoded text."""
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], fields=_ROUND_TRIP_TYPE
        )


def encode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace the `token_ids` column by encoding `text` without truncation.

    All rows are preserved, including duplicates. Null and empty texts produce no ids.
    """
    broadcast_tokenizer = share(documents.sparkSession, tokenizer)
    return documents.withColumn(
        "token_ids",
        make_text_udf(BpeTokenizer.encode, broadcast_tokenizer, pa.binary())("text"),
    )


def decode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace the `decoded` column by decoding `token_ids`.

    Null ids decode to an empty string. An id outside the vocabulary range fails the job.
    """
    broadcast_tokenizer = share(documents.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(
            token_ids.fill_null(b"").cast(pa.binary())
        )

    return documents.withColumn("decoded", decode_batch("token_ids"))


def encode_and_decode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Apply `encode` and then `decode`, with one JVM-to-Python transfer instead of two."""
    broadcast_tokenizer = share(documents.sparkSession, tokenizer)
    result = make_text_udf(
        BpeTokenizer.round_trip, broadcast_tokenizer, _ROUND_TRIP_TYPE
    )("text")
    return documents.withColumns(
        {field.name: result[field.name] for field in _ROUND_TRIP_TYPE}
    )


def n_tokens(token_ids: Column | str = "token_ids") -> Column:
    """Return the number of token ids packed in a binary value."""
    return (F.octet_length(token_ids) / ID_TYPE.itemsize).cast("bigint")


def as_id_array(token_ids: Column | str = "token_ids") -> Column:
    """Convert packed token ids to `array<bigint>`. Nulls become empty arrays."""

    @F.arrow_udf("array<bigint>")
    def id_array(values: pa.Array) -> pa.Array:
        data, offsets = array_to_buffers(values.fill_null(b"").cast(pa.binary()))
        ids = data.view(ID_TYPE).astype(np.int64)
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, ids)

    return id_array(token_ids)


def checksum_columns() -> list[Column]:
    """Return token count and checksum columns for comparing `encode_and_decode` outputs."""
    return [
        n_tokens().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
