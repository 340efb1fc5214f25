"""Test named queries on small synthetic datasets against hand-calculated results.

The test data covers ties, exact threshold boundaries, and null labels.
"""

from datetime import date
from math import log, sqrt

import pytest

from starsift.registry import discover_queries
from starsift.sources.tables import SCHEMAS
from tests.awkward_tables import write_table
from tests.comparing import assert_rows_equal

MONDAY_TS = 1_704_067_200
SECONDS_PER_DAY = 86_400
NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that fills in line numbers and omitted trailing input columns."""

    def pad_row(table: str, line_no: int, row: tuple) -> tuple:
        columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        row = (line_no, *row) if columns[0] == "line_no" else row
        return (
            *row,
            *(1 if column == "batch_no" else None for column in columns[len(row) :]),
        )

    def run_query(name: str, **tables: list[tuple]):
        for table, rows in ({"stopwords": [("the",)]} | tables).items():
            write_table(
                tmp_path, table, [pad_row(table, n, row) for n, row in enumerate(rows)]
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_top_movies_per_genre(run):
    movies = [(n, title, "G") for n, title in enumerate("fedcba")] + [
        (6, "z", " G|G"),
        (7, "y", "G"),
    ]
    ratings = (
        [(1, n, 3.0) for n in range(6)] * 5 + [(None, 6, 4.0)] * 5 + [(1, 7, 5.0)] * 4
    )
    tied = [("G", rank, title, 3.0, 5) for rank, title in enumerate("abcd", start=2)]
    result = run("top_movies_per_genre", movies=movies, ratings=[*ratings, (1, 7, NAN)])
    assert_rows_equal(result, [("G", 1, "z", 4.0, 5), *tied])


def test_top_movies_per_audience(run):
    result = run(
        "top_movies_per_audience",
        movies=[(1, "B"), (2, "A"), (3, "A")],
        users=[(1, "m", 18), (2, "M", 19), (3, "X", 18), (4, "F", None)],
        ratings=[(user, 1, 4.0) for user in (1, 3, 4)] * 5
        + [(1, 2, 4.0)] * 3
        + [(1, 3, 4.0)] * 2
        + [(2, 1, 5.0)] * 4,
    )
    assert_rows_equal(
        result, [("M", "0-18", 1, "A", 4.0, 5), ("M", "0-18", 2, "B", 4.0, 5)]
    )


def test_weighted_movie_ranking(run):
    ratings = [(1, 1, 5.0), (1, 2, 5.0), (1, 3, 1.0), (1, 3, 1.0), (1, 9, 0.5)]
    result = run(
        "weighted_movie_ranking", movies=[(1, "b"), (2, "a"), (3, "c")], ratings=ratings
    )
    assert_rows_equal(
        result,
        [("a", 1, 5.0, 20 / 6, 1), ("b", 1, 5.0, 20 / 6, 2), ("c", 2, 1.0, 17 / 7, 3)],
    )


def test_genre_audience_cube(run):
    tables = {"movies": [(1, None, "A|B")], "users": [(1, "f", 50)]}
    result = run(
        "genre_audience_cube",
        ratings=[(1, 1, 4.0), (1, 1, 4.0), (None, 1, 1.0)],
        **tables,
    )
    audiences = [
        *(
            (*cell, 2, 1, 4.0)
            for cell in (("F", "35-50"), ("F", None), (None, "35-50"))
        ),
        *(
            (*cell, 1, 0, 1.0)
            for cell in (("other", "unknown"), ("other", None), (None, "unknown"))
        ),
        (None, None, 3, 1, 3.0),
    ]
    assert_rows_equal(
        result, [(genre, *row) for genre in ("A", "B", None) for row in audiences]
    )


def test_occupation_genre_affinity(run):
    result = run(
        "occupation_genre_affinity",
        movies=[(1, None, "A"), (2, None, "A|B")],
        users=[(1, None, None, ""), (2, None, None, "7"), (3,)],
        ratings=[(1, 1, 2.0), (1, 1, 4.0), (2, 2, 5.0), (3, 2, 1.0)],
    )
    assert_rows_equal(
        result,
        [("", "A", 2, 3.0, 4 / 3), ("7", "A", 1, 5.0, 2 / 3), ("7", "B", 1, 5.0, 2.0)],
    )


def test_zip_area_rollup(run):
    zip_codes = [" 01234-5678", "01299", "1234", None]
    users = [(n, None, None, None, zip_code) for n, zip_code in enumerate(zip_codes)]
    result = run(
        "zip_area_rollup", users=users, ratings=[(0, 1, 2.0), (0, 1, 5.0), (9, 1, 1.0)]
    )
    rated_areas = [("0", 2, 1, 2, 3.5), ("012", 2, 1, 2, 3.5), ("01234", 1, 1, 2, 3.5)]
    assert_rows_equal(
        result, [*rated_areas, ("01299", 1, 0, 0, None), ("unknown", 2, 0, 0, None)]
    )


def test_catalog_coverage_by_decade(run):
    movies = [(n, "T (1999) ") for n in range(11)] + [(11, "(2000) T"), (12, None)]
    ratings = [(1, 0, 4.0)] * 5 + [(1, 1, 2.0)] * 4 + [(1, 2, 2.0)]
    result = run("catalog_coverage_by_decade", movies=movies, ratings=ratings)
    assert_rows_equal(
        result, [(1990, 11, 8, 2, 10, 3.0, 0.9), (None, 2, 2, 0, 0, None, None)]
    )


def test_rating_vs_running_mean(run):
    ratings = [
        (1, 1, 2.0, 1),
        (None, 1, 4.0, 5),
        (2, 1, 3.0, 5),
        (3, 1, 1.0, 4 * 10**9),
    ]
    prior_stats = [(0, None), (1, 2.0), (1, 2.0), (3, 3.0)]
    result = run("rating_vs_running_mean", ratings=[*ratings, (4, 1, 5.0, 0)])
    assert_rows_equal(
        result, [row + stats for row, stats in zip(ratings, prior_stats, strict=True)]
    )


def test_weekly_trending_movies(run):
    sunday = [(1, movie, 2.0, MONDAY_TS - 1) for movie in (1, 2)]
    monday = [(1, movie, 4.0, MONDAY_TS) for movie in (1, 2, 2)]
    after_gap = [(1, 2, 5.0, MONDAY_TS + 14 * SECONDS_PER_DAY)]
    result = run(
        "weekly_trending_movies",
        movies=[(1, "b"), (2, "a")],
        ratings=sunday + monday + after_gap,
    )
    tied = [
        (date(2023, 12, 25), 1, "a", 1, 0, 2.0),
        (date(2023, 12, 25), 2, "b", 1, 0, 2.0),
    ]
    trending = [
        (date(2024, 1, 1), 1, "a", 2, 1, 4.0),
        (date(2024, 1, 15), 1, "a", 1, 0, 5.0),
    ]
    assert_rows_equal(result, tied + trending)


def test_rating_burst_days(run):
    baseline = [
        (1, movie, 3.0, MONDAY_TS - n * SECONDS_PER_DAY)
        for movie in (1, 2)
        for n in range(1, 29)
    ] * 2
    bursts = [(None, movie, 5.0, MONDAY_TS) for movie in (1, 2, 3)] * 9 + [
        (7, 1, 5.0, MONDAY_TS)
    ]
    ratings = [
        *baseline[:-1],
        (1, 2, 1.0, MONDAY_TS - 29 * SECONDS_PER_DAY),
        *bursts,
        (7, 2, 5.0, MONDAY_TS),
    ]
    assert_rows_equal(
        run("rating_burst_days", ratings=ratings),
        [(2, date(2024, 1, 1), 10, 1, 5.0, 55, 3.0)],
    )


def test_burst_free_ratings(run):
    ratings = [(1, movie, 5.0, MONDAY_TS) for movie in (1, 2)] * 10 + [
        (1, 1, 2.0, MONDAY_TS + SECONDS_PER_DAY)
    ] * 2
    result = run("burst_free_ratings", ratings=[*ratings, (1, 3, 4.0, MONDAY_TS)])
    assert_rows_equal(result, [(1, 12, 4.5, 1, 10, 2.0), (2, 10, 5.0, 1, 10, None)])


def test_rater_profiles(run):
    ratings = [
        (1, 1, 5.0),
        (1, 2, 3.0),
        (2, 1, 2.0),
        (2, 1, 2.0),
        (3, 9, 1.0),
        (None, 1, 0.5),
    ]
    result = run(
        "rater_profiles", movies=[(1, None, "B"), (2, None, "A")], ratings=ratings
    )
    assert_rows_equal(
        result,
        [(1, 2, 2, 4.0, 3.0, "A"), (2, 2, 1, 2.0, 3.0, "B"), (3, 1, 1, 1.0, 1.0, None)],
    )


def test_rater_cohort_retention(run):
    events = [
        (1, MONDAY_TS - 1),
        (2, MONDAY_TS - 1),
        (1, MONDAY_TS + 31 * SECONDS_PER_DAY),
        (1, MONDAY_TS + 31 * SECONDS_PER_DAY),
    ]
    ratings = [(user, None, 3.0, ts) for user, ts in [*events, (3, MONDAY_TS), (3, 0)]]
    december_cohort = [
        (date(2023, 12, 1), 0, 2, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 2, 1, 2, 0.5),
    ]
    result = run("rater_cohort_retention", ratings=ratings)
    assert_rows_equal(result, [*december_cohort, (date(2024, 1, 1), 0, 1, 1, 1, 1.0)])


def test_similar_movies(run):
    ratings = [(user, movie, 2.0) for user in range(5) for movie in (1, 2, 3, 4)][:-1]
    result = run(
        "similar_movies", ratings=[*ratings, (4, 4, 0.0), (9, 1, 3.0), (9, 1, 5.0)]
    )
    low_cosine = 20 / (6 * sqrt(20))
    ranks = [
        (1, 1, 2, low_cosine),
        (1, 2, 3, low_cosine),
        (2, 1, 3, 1.0),
        (2, 2, 1, low_cosine),
        (3, 1, 2, 1.0),
    ]
    assert_rows_equal(
        result, [(*row, 5, cosine) for *row, cosine in [*ranks, (3, 2, 1, low_cosine)]]
    )


def test_also_liked_recommendations(run):
    likes = [(user, movie, 4.0) for user in range(5) for movie in (1, 2, 3)]
    target_ratings = [
        (7, 1, 3.0),
        (7, 1, 5.0),
        (7, 2, 4.0),
        (8, 1, 4.0),
        (8, 2, 1.0),
        (9, 3, 4.0),
    ]
    result = run(
        "also_liked_recommendations", ratings=[*likes, *target_ratings, (10, 1, 3.5)]
    )
    assert_rows_equal(
        result, [(7, 1, 3, 10, 1), (8, 1, 3, 5, 1), (9, 1, 1, 5, 3), (9, 2, 2, 5, 3)]
    )


def test_aspect_sentiment_scorecard(run):
    labels = [
        (1, "C", "positive"),
        (1, "C", "negative"),
        (2, "C", "positive"),
        (None, None, "x"),
    ]
    reviews = [
        (key, None, category, "A", sentiment) for key, category, sentiment in labels
    ]
    known_stats = (2, 2, 1, 1, 0.5)
    unknown_stats = (1, 0, 0, 0, 0, None)
    expected = [
        ("both", "C", "A", 3, *known_stats),
        ("both", None, "A", *unknown_stats),
        ("category", "C", None, 3, *known_stats),
        ("category", None, None, *unknown_stats),
        ("aspect", None, "A", 4, *known_stats),
        ("total", None, None, 4, *known_stats),
    ]
    assert_rows_equal(run("aspect_sentiment_scorecard", reviews=reviews), expected)


def test_aspect_co_mentions(run):
    mixed_labels = [
        (1, aspect, sentiment)
        for aspect in "AB"
        for sentiment in ("positive", "negative")
    ]
    labels = [
        *mixed_labels,
        (2, "B", None),
        (2, "A", "negative"),
        (3, "A", None),
        (4, "C", None),
    ]
    reviews = [
        (key, None, None, *rest) for key, *rest in [*labels, (5, None), (None, "B")]
    ]
    assert_rows_equal(
        run("aspect_co_mentions", reviews=reviews), [("A", "B", 2, 8 / 6, 1, 1)]
    )


def test_polar_words_per_category(run):
    texts = [
        ("b a " * 5 + "the", "C", "positive"),
        ("c " * 5 + "d " * 4, "C", "negative"),
    ]
    texts += [("e " * 5, None, "negative"), ("f " * 5, "C", "neutral")]
    result = run(
        "polar_words_per_category", reviews=[(1, t, c, None, s) for t, c, s in texts]
    )
    pos_score = log(6 * 10 / 6) / sqrt(7 / 6)
    neg_score = log(5 / (6 * 11)) / sqrt(7 / 6)
    tied = [
        ("C", "positive", 1, "a", 5, 0, pos_score),
        ("C", "positive", 2, "b", 5, 0, pos_score),
    ]
    assert_rows_equal(result, [*tied, ("C", "negative", 1, "c", 0, 5, neg_score)])


def test_relevant_words_per_category(run):
    reviews = [(1, "b b a a all", "C"), (2, "all", None), (3, "the 1", "C")]
    tied = [("C", 1, "a", 2, 1, 2 * log(2)), ("C", 2, "b", 2, 1, 2 * log(2))]
    assert_rows_equal(
        run("relevant_words_per_category", reviews=reviews),
        [*tied, ("C", 3, "all", 1, 2, 0.0)],
    )


def test_spelling_variants(run):
    result = run("spelling_variants", reviews=[(1, "Đá đá da da đá alone ́ ̀")])
    assert_rows_equal(
        result,
        [(word, "da", n, 5, "da") for word, n in (("đá", 2), ("da", 2), ("đá", 1))],
    )


def test_review_length_profile(run):
    reviews = [(1, text) for text in [None, "the"] * 5 + ["a b"] * 9 + ["a c c"]]
    assert_rows_equal(
        run("review_length_profile", reviews=reviews),
        [(None, None, 20, 10, 21, 3, 0, 2, 3)],
    )


def test_compound_word_candidates(run):
    texts = (
        ["a, b", "c d", "e the f"] * 5
        + ["a"] * 30
        + ["c"] * 31
        + ["g h"] * 4
        + ["x " * 6]
    )
    result = run("compound_word_candidates", reviews=[(1, text) for text in texts])
    assert_rows_equal(
        result, [("a", "b", 5, 35, 5, 0.25), ("x", "x", 5, 6, 6, 10 / 12)]
    )


def test_review_search(run):
    reviews = [
        (2, "mlek"),
        (1, "tlin"),
        (1, "Mlek!"),
        (1, None),
        (3, "a b c d"),
        (None, "mlek"),
    ]
    bm25_score = log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2))
    result = run("review_search", reviews=[*reviews, (4, "the")])
    assert_rows_equal(
        result,
        [
            (query, key, key, bm25_score)
            for query in ("mlek", "mlek tlin")
            for key in (1, 2)
        ],
    )


def test_rating_delivery_audit(run):
    batch_1 = [(1, 1, 0.5, 100, 1), (None, 1, NAN, 0, 1), (None, 1, NAN, 0, 1)]
    batch_2 = [(1, 1, 0.5, 100, 2), (2, 2, 4.25, 99, 2), (1, 1, None, 4 * 10**9 + 1, 2)]
    result = run(
        "rating_delivery_audit", movies=[(1,)], users=[(1,)], ratings=batch_1 + batch_2
    )
    assert_rows_equal(
        result, [(1, 3, 2, 2, 2, 0, 0, 1, 0), (2, 3, 1, 1, 1, 1, 1, 1, 1)]
    )


def test_lookup_conflicts(run):
    result = run(
        "lookup_conflicts",
        movies=[(1, "a", "G"), (1, "A", "G"), (1, "a"), (None, "x"), (None, "y")],
        users=[(1, "F", 9), (1, None, 10), (1,)],
        ratings=[(2, 1), (None, 1, NAN)],
    )
    assert_rows_equal(
        result,
        [("movies", 1, "title", 2, "a", "a", 2), ("users", 1, "age", 2, "9", "10", 0)],
    )


def test_review_label_conflicts(run):
    labels = [
        (1, "C", " Good", 1),
        (1, "C", "good", 1),
        (1, "C", "bad", 2),
        (2, "C", "good", 1),
    ]
    labels += [(2, "C", "BAD", 1), (2, "C", "bad", 1), (2, "C", None, 1)]
    labels += [(3, None, "good", 1), (3, None, "bad", 1)]
    reviews = [(key, None, category, "A", *rest) for key, category, *rest in labels]
    result = run("review_label_conflicts", reviews=reviews)
    assert_rows_equal(result, [(1, 2, "C", "A", ["bad", "good"], 3, 3)])


def test_title_variants(run):
    distinct = [
        "दिल (1990)",
        "दाल (1990)",
        "1.5 (2000)",
        "15 (2000)",
        "? (1980)",
        "! (1980)",
    ]
    distinct += ["★ (1980)", "♥ (1980)"]
    variants = [
        "Amélie (2001)",
        "Amélie (2001)",
        "up-front (1999)",
        " Up  Front! (1999)",
    ]
    result = run(
        "title_variants",
        movies=list(enumerate(variants + distinct)),
        ratings=[(1, 0, 3.0)],
    )
    canonical = [(1, variants[0]), (0, variants[0]), (0, variants[3]), (0, variants[3])]
    assert_rows_equal(
        result, [(title, *row) for title, row in zip(variants, canonical, strict=True)]
    )


def test_stopword_list_audit(run):
    stopwords = [(word,) for word in ("a", "a", "A", "a b", "", "z", None)]
    result = run(
        "stopword_list_audit",
        stopwords=stopwords,
        reviews=[(1, "A a b"), (1, "a"), (2,)],
    )
    unmatchable = [(word, 1, False, 0, 0) for word in ("A", "a b", "")]
    assert_rows_equal(
        result, [("a", 2, True, 3, 2), ("z", 1, True, 0, 0), *unmatchable]
    )


def test_stopword_candidates(run):
    reviews = [
        (1, "the so good", "C", None, "positive"),
        (2, "the so bad", "C", None, None),
    ]
    assert_rows_equal(run("stopword_candidates", reviews=reviews), [("so", 2, 0.0)])
