"""Tests for the scalar column functions."""

import math
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from starsift.functions import arrays, audience, catalog, fields, numbers, text, times


@pytest.fixture
def check(cluster_like):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, sql_type: str, cases: dict) -> None:
        columns = (column_fn(F.lit(value).cast(sql_type)) for value in cases)
        assert list(cluster_like.range(1).select(*columns).first()) == list(
            cases.values()
        )

    return assert_cases


def test_trim_strips_control_characters_but_not_unicode_whitespace(check):
    check(
        fields.trimmed,
        "string",
        {"\t a b \x01": "a b", "\xa0a": "\xa0a", "a \x85": "a \x85"},
    )


def test_plain_decimal_accepts_only_sign_digits_and_fraction(check):
    invalid_cases = dict.fromkeys(
        ["", "4.", ".5", "1e3", "NaN", "4d", "4,5", " 4", "٤", "4\x85", None]
    )
    check(
        fields.plain_decimal,
        "string",
        {"4": 4.0, "-0.25": -0.25, "+04.50": 4.5, **invalid_cases},
    )


def test_parse_integer_returns_null_on_overflow_or_invalid_input(check):
    cases = {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "+007": 7,
        "25.5": None,
        "18-24": None,
    }
    check(lambda value: fields.parse_integer(value, "int"), "string", cases)


def test_format_decimal_rounds_half_away_from_zero(check):
    cases = {4.25: "4.3", -4.25: "-4.3", (3.3 + 3.4) / 2: "3.4", 4.0: "4.0", None: "NA"}
    check(lambda value: numbers.format_decimal(value, 1), "double", cases)
    check(lambda value: numbers.format_decimal(value, 2), "double", {1.005: "1.01"})


def test_is_finite_rejects_nan_and_infinity(check):
    cases = {
        0.0: True,
        -1e308: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
    }
    check(numbers.is_finite, "double", cases)


def test_utc_dates_ignore_session_time_zone(check):
    monday = 1_704_067_200
    check(
        times.utc_day,
        "long",
        {monday - 1: date(2023, 12, 31), monday: date(2024, 1, 1)},
    )
    check(
        times.utc_week, "long", {monday - 1: date(2023, 12, 25), 1: date(1969, 12, 29)}
    )
    check(times.utc_month, "long", {monday - 1: date(2023, 12, 1), 2**63 - 1: None})


def test_age_band_upper_bound_is_inclusive(check):
    cases = {
        -1: "0-18",
        18: "0-18",
        19: "18-35",
        35: "18-35",
        36: "35-50",
        50: "35-50",
        51: "50+",
    }
    check(audience.age_band, "int", {**cases, None: None})


def test_gender_code_matches_single_letter_case_insensitively(check):
    cases = {
        "m": "M",
        "F": "F",
        " M": "other",
        "Male": "other",
        "": "other",
        None: None,
    }
    check(audience.gender_code, "string", cases)


def test_listed_genres_drops_only_trailing_empty_items(check):
    cases = {"A|A|": ["A", "A"], "|A|| B ": ["", "A", "", "B"], "A| ": ["A", ""]}
    check(catalog.listed_genres, "string", {**cases, "": [""], "||": [], None: None})


def test_distinct_genres_removes_duplicates(check):
    check(catalog.distinct_genres, "string", {"|A|| A |a": ["A", "a"], "": []})


def test_release_year_is_parsed_from_title_suffix(check):
    cases = {"X (1999)": 1999, "X (1999) II": None, "X (99)": None, "X (١٩٩٩)": None}
    check(catalog.release_year, "string", cases)


def test_tokens_are_split_on_non_letters(check):
    cases = {"Wi-Fi 5* YẾU": ["wi", "fi", "yếu"], "ЖУК霧a\xa0b": ["жук", "a", "b"]}
    check(text.tokens, "string", {**cases, "1!": [], None: []})


def test_accents_are_removed_from_nfc_and_nfd_input(check):
    cases = {"đẹp": "dep", unicodedata.normalize("NFD", "rộng"): "rong", "ø": "ø"}
    check(text.without_accents, "string", cases)


def test_sliding_window_pads_with_nulls(check):
    cases = {"a b": [("a", "b", None), ("b", None, None)], "": []}
    check(
        lambda value: arrays.sliding_window_structs(text.tokens(value), *"xyz"),
        "string",
        cases,
    )
