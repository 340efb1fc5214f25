"""Synthetic text data for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key lines numbers fingerprint score evidence spans lang_pred token_ids decoded host "
    "path rule verdict best wrapper shard block rank dimension item_id toxic draw count _salt"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` space-separated words of two to four random syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMN_NAMES` as string columns, plus a map column with a dotted name."""
    map_column = {"a.map": F.create_map(F.lit(1), F.lit(2))}
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")) | map_column
    )


# Covers null and duplicate IDs, duplicate rows, and null, empty, blank, unusual and very long text.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t "),
    (None, "no id here"),
    (None, None),
    (-4, "twice the same row"),
    (-4, "twice the same row"),
    (-4, "one id with another text"),
    (2**63 - 1, "12 + 34 = 46 😀"),
    (-(2**63), "İSTANBUL ΟΔΟΣ é 中文 <|endoftext|> it's\x00  done\r\n"),
    (-5, generate_text(random.Random(99), 30_000)),
    (-6, "x" * 20_000),
]
