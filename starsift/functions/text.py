"""Cleaning and tokenizing review text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Letter character class: ASCII letters plus all of U+00C0 to U+1EF9, to cover accented letters.
LETTERS = "a-zA-ZÀ-ỹ"

_COMBINING_MARKS = "[\u0300-\u036f]"


def replace_non_letters(text: Column, letters: str = LETTERS) -> Column:
    """Replace each character that is neither a letter nor whitespace with a space."""
    return F.regexp_replace(text, rf"[^{letters}\s]", " ")


def tokens(text: Column, letters: str = LETTERS) -> Column:
    """Tokenize text into lowercase runs of letters, in order. Null yields an empty array.

    Equivalent to splitting `replace_non_letters` on whitespace, but in a single pass. Unicode is
    not normalized.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(f"[{letters}]+"), 0)


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Normalize text to Unicode NFC. This is a Python UDF, so apply it to distinct values."""
    return texts.str.normalize("NFC")


@F.pandas_udf(StringType())
def without_accents(words: pd.Series) -> pd.Series:
    """Strip accents from lowercase words. This is a Python UDF, so apply it to a vocabulary."""
    stripped = words.str.normalize("NFD").str.replace(_COMBINING_MARKS, "", regex=True)
    return stripped.str.replace("đ", "d")
