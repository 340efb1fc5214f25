"""Boundary-case tests for the analyses, with hand-computed expected results."""

from datetime import date
from itertools import combinations

from starsift.plans.quality.lines import repair_shifted_reviews
from starsift.plans.ratings import audiences, raters, spread, trends
from starsift.plans.reviews import phrases
from starsift.plans.similarity.raters import find_similar_raters
from starsift.plans.similarity.rules import mine_association_rules
from starsift.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal

NEW_YEAR_TS = 1_704_067_200
SECONDS_PER_DAY = 86_400


def make_reviews_df(table, *texts):
    return table(
        "reviews", [(n, n, text, "C", "A", "s", 1) for n, text in enumerate(texts)]
    )


def test_gap_equal_to_timeout_continues_session(table):
    ratings_df = table(
        "ratings", [(1, None, 3.0, ts, 1) for ts in (100, 1900, 1900, 3701)]
    )
    expected = [(1, 1, 100, 1900, 3, 0, 3.0), (1, 2, 3701, 3701, 1, 0, 3.0)]
    assert_rows_equal(raters.sessionize_ratings(ratings_df), expected)


def test_missing_months_are_filled_and_advance_trailing_mean_window(table):
    ratings_df = table(
        "ratings",
        [
            (1, 1, 2.0, NEW_YEAR_TS, 1),
            (1, 1, 5.0, NEW_YEAR_TS + 130 * SECONDS_PER_DAY, 1),
        ],
    )
    trend_df = trends.compute_monthly_genre_trend(
        ratings_df, table("movies", [(1, 1, None, "G")])
    )
    monthly_stats = [
        (1, 2.0, 2.0),
        (0, None, 2.0),
        (0, None, 2.0),
        (0, None, None),
        (1, 5.0, 5.0),
    ]
    assert_rows_equal(
        trend_df,
        [
            ("G", date(2024, month, 1), *row)
            for month, row in enumerate(monthly_stats, start=1)
        ],
    )


def test_t_score_is_null_for_constant_ratings_across_partitions(table):
    rows = [
        (user, n % 2, rating, 1, 1)
        for user, rating in ((1, 4.3), (2, 0.1))
        for n in range(49)
    ]
    movies_df = table("movies", [(0, 0, "T", None), (1, 1, "T", None)])
    users_df = table("users", [(1, 1, "m", 1, "", ""), (2, 2, "F", 1, "", "")])
    gaps_df = audiences.compute_gender_gaps(
        table("ratings", rows).repartition(5), movies_df, users_df
    )
    assert_rows_equal(gaps_df, [("T", 49, 49, 4.3, 0.1, None)])


def test_quartiles_are_exact_for_hot_key_with_all_distinct_ratings(cluster_like):
    rows = [(n, 1, n / 4096, 1, 1) for n in range(1002)]
    ratings_df = cluster_like.createDataFrame(rows, SCHEMAS["ratings"])
    movies_df = cluster_like.createDataFrame([(1, 1, "T", None)], SCHEMAS["movies"])
    result_df = spread.compute_rating_distributions(ratings_df, movies_df)
    quartiles = [quantile * 1001 / 4096 for quantile in (0.25, 0.5, 0.75)]
    assert_rows_equal(
        result_df.select("q1_rating", "median_rating", "q3_rating"), [quartiles]
    )


def test_rater_similarity_threshold_is_inclusive(table):
    movies_by_user = {1: range(10), 2: range(20), 3: range(21), 4: range(9)}
    rows = [
        (user, movie, 3.0, 1, 1)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    assert_rows_equal(
        find_similar_raters(table("ratings", rows)),
        [(1, 2, 10, 0.5), (2, 3, 20, 20 / 21)],
    )


def test_raters_with_identical_movie_sets_are_paired_with_all_similar_raters(table):
    movie_counts = {user: 10 if user % 3 else 12 for user in range(450)} | {999: 11}
    rows = [
        (user, movie, 3.0, 1, 1)
        for user, n_movies in movie_counts.items()
        for movie in range(n_movies)
    ]
    overlaps = (
        (a, b, *sorted([movie_counts[a], movie_counts[b]]))
        for a, b in combinations(movie_counts, 2)
    )
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
    ]
    assert_rows_equal(find_similar_raters(table("ratings", rows)), expected)


def test_five_identical_baskets_yield_all_association_rules(table):
    rows = [(user, movie, 4.0, 1, 1) for user in range(5) for movie in (1, 2, 3)]
    rules_df = mine_association_rules(
        table("ratings", [*rows, *((user, 9, 5.0, 1, 1) for user in range(5, 10))])
    )
    expected = [([1], 3, 5, 1.0, 2.0), ([2], 3, 5, 1.0, 2.0), ([1, 2], 3, 5, 1.0, 2.0)]
    assert rules_df.count() == 9
    assert_rows_equal(rules_df.filter("consequent = 3"), expected)


def test_stop_phrases_match_when_overlapping_but_not_across_removed_words(table):
    stopwords_df = table("stopwords", [("a b",), ("b c",), ("x",)])
    counts_df = phrases.count_words_phrase_aware(
        make_reviews_df(table, "A, b-c", "a x b"), stopwords_df
    )
    assert_rows_equal(counts_df, [("a", 2, 1), ("b", 2, 1), ("c", 1, 0)])


def test_negation_scope_skips_stopwords_but_does_not_cross_rows(table):
    reviews_df = make_reviews_df(table, "not, very clean not", "clean")
    negated_df = phrases.find_negated_words(
        reviews_df, table("stopwords", [("very",), ("not",)]), "not"
    )
    assert_rows_equal(negated_df, [("s", "clean", 1, 2, 0.5)])


def test_repairs_only_column_shifts_caused_by_semicolon_in_text(table):
    lines = [
        "1;fine;C;A;s",
        "2;first; second;C;A;s",
        "3;fine;C;A;s;checked",
        "4;x;;;",
        "5;x;y;;;",
    ]
    repaired_df = repair_shifted_reviews(table("review_lines", list(enumerate(lines))))
    assert_rows_equal(repaired_df, [(1, 2, "first; second", "C", "A", "s")])
