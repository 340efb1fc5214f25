"""Check backtest, sentence label, odds ratio, bootstrap and accent jobs against Python references."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pytest

from starsift.plans.estimates.confidence import bootstrap_title_ratings
from starsift.plans.estimates.queries import best_title_confidence
from starsift.plans.models import queries
from starsift.plans.reviews.queries import review_sentence_labels
from tests.comparing import assert_rows_equal, select

LATEST_REVIEWS_SQL = """SELECT id, arg_max(review, line_no) FROM reviews
    WHERE id IS NOT NULL AND review IS NOT NULL GROUP BY id"""
MEAN_RATINGS_SQL = """SELECT user_id, movie_id, avg(rating) FROM ratings WHERE batch_no {} AND isfinite(rating)
    AND user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL"""


def reference_tokenize(text: str) -> list[str]:
    return re.findall("[a-zÀ-ỹ]+", text.lower())


def rank_by_score(scores: dict) -> list:
    return sorted(scores, key=lambda key: (-scores[key], key))


def reference_replay_batch(data_dir: str, batch_no: int) -> list[tuple]:
    user_ratings = defaultdict(dict)
    movie_ratings = defaultdict(list)
    co_occurrences = defaultdict(Counter)
    for user, movie, rating in select(
        data_dir, MEAN_RATINGS_SQL.format(f"< {batch_no}")
    ):
        user_ratings[user][movie] = rating
        movie_ratings[movie].append(rating)
    likes = {
        user: [movie for movie in ratings if ratings[movie] >= 4]
        for user, ratings in user_ratings.items()
    }
    for a, b in (pair for liked in likes.values() for pair in permutations(liked, 2)):
        co_occurrences[a][b] += 1
    neighbours = {
        a: Counter({b: n[b] for b in rank_by_score(n)[:20] if n[b] >= 5})
        for a, n in co_occurrences.items()
    }
    most_rated = rank_by_score(
        {movie: len(ratings) for movie, ratings in movie_ratings.items()}
    )
    best_rated = rank_by_score(
        {
            m: round(np.mean(ratings), 9)
            for m, ratings in movie_ratings.items()
            if len(ratings) >= 5
        }
    )
    strategies = {
        "most_rated": lambda user: most_rated,
        "best_rated": lambda user: best_rated,
        "also_liked": lambda user: rank_by_score(
            sum(filter(None, map(neighbours.get, likes[user])), Counter())
        ),
    }
    batch_ratings = select(data_dir, MEAN_RATINGS_SQL.format(f"= {batch_no}"))
    targets = {
        (u, m)
        for u, m, mean in batch_ratings
        if mean >= 4 and u in likes and m not in user_ratings[u]
    }
    users, rows = {user for user, _ in targets}, []
    for name, strategy in strategies.items() if targets else ():
        top_k = {
            u: list(islice((m for m in strategy(u) if m not in user_ratings[u]), 5))
            for u in users
        }
        hit_ranks = [
            [n for n, m in enumerate(top_k[u], start=1) if (u, m) in targets]
            for u in users
        ]
        recommended = [movie for movies in top_k.values() for movie in movies]
        counts = map(
            len, (users, targets, recommended, set(recommended), sum(hit_ranks, []))
        )
        rows.append(
            (
                batch_no,
                name,
                *counts,
                sum(1 / ranks[0] for ranks in hit_ranks if ranks) / len(users),
            )
        )
    return rows


@pytest.mark.job(run=queries.recommendation_backtest)
def test_backtest(result, data_dir):
    batches = select(data_dir, "SELECT DISTINCT batch_no FROM ratings")
    assert_rows_equal(
        result,
        [
            row
            for (batch_no,) in batches
            for row in reference_replay_batch(data_dir, batch_no)
        ],
    )


@pytest.mark.job(run=queries.overall_sentiment_drivers)
def test_odds_ratios_match_newtons_method(result, data_dir):
    sql = """SELECT DISTINCT id, category, aspect, sentiment FROM reviews
        QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id)"""
    features = defaultdict(set)
    is_negative = defaultdict(bool)
    for review_id, *label in select(data_dir, sql):
        if None not in (review_id, *label) and label[2] in ("positive", "negative"):
            if label[0] == "OVERALL":
                is_negative[review_id] |= label[2] == "negative"
            else:
                features[review_id].add(tuple(label))
    feature_names = sorted(
        {name for review_id in is_negative for name in features[review_id]}
    )
    x = np.array(
        [
            [*(name in features[review_id] for name in feature_names), 1]
            for review_id in is_negative
        ],
        int,
    )
    x = x.reshape(-1, len(feature_names) + 1)
    y = np.array(list(is_negative.values()), int)
    weights = np.zeros(len(feature_names) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p - p * p) @ x + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + weights)
    feature_stats = zip(
        feature_names, x.sum(0).tolist(), (y @ x).tolist(), np.exp(weights).tolist()
    )
    assert_rows_equal(
        result, [(*name, *stats) for name, *stats in feature_stats], tolerance=1e-4
    )


@pytest.mark.job(run=review_sentence_labels)
def test_sentence_labels(result, data_dir):
    texts = dict(select(data_dir, LATEST_REVIEWS_SQL))
    labels = defaultdict(set)
    stopwords = {word for (word,) in select(data_dir, "FROM stopwords")}
    for _, review_id, text, *label, _ in select(data_dir, "FROM reviews"):
        if None not in (text, *label) and text == texts.get(review_id):
            labels[review_id].add(tuple(label))
    counts = defaultdict(Counter)
    sentences = defaultdict(list)
    expected = []
    for review_id, review_labels in labels.items():
        for sentence in re.split("[.!?\n]", texts[review_id]):
            if words := [
                word for word in reference_tokenize(sentence) if word not in stopwords
            ]:
                sentences[review_id].append((sentence, words))
                for value in {
                    value for label in review_labels for value in enumerate(label)
                }:
                    counts[value].update(words)
    vocab_size = len(set().union(*counts.values()))
    smoothed_totals = {
        value: word_counts.total() + vocab_size for value, word_counts in counts.items()
    }

    def log_likelihood(label: tuple, words: list[str]) -> float:
        probabilities = (
            (counts[v][word] + 1) / smoothed_totals[v]
            for v in enumerate(label)
            for word in words
        )
        return round(sum(map(math.log, probabilities)), 6)

    for review_id, review_sentences in sentences.items():
        for position, (sentence, words) in enumerate(review_sentences, start=1):
            scores = {
                label: log_likelihood(label, words) for label in labels[review_id]
            }
            expected.append((review_id, position, sentence, *rank_by_score(scores)[0]))
    assert_rows_equal(result, expected)


@pytest.mark.job(run=queries.review_accent_restoration)
def test_accent_restoration_beats_most_frequent_spelling_baseline(
    result, data_dir, kind
):
    def strip_accents(word: str) -> str:
        return re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", word)).replace("đ", "d")

    expected, spellings = [], defaultdict(Counter)
    for review_id, text in select(data_dir, LATEST_REVIEWS_SQL):
        words = [
            (w, strip_accents(w))
            for w in reference_tokenize(unicodedata.normalize("NFC", text.lower()))
        ]
        is_unaccented = all(word == form for word, form in words)
        for position, (word, form) in enumerate(words, start=1):
            if is_unaccented or review_id % 5 == 0:
                expected.append((review_id, position, is_unaccented, word, form))
            else:
                spellings[form][word] += 1
    assert_rows_equal(result.drop("restored_word"), expected)
    rows = result.collect()
    most_frequent = {
        form: rank_by_score(counts)[0] for form, counts in spellings.items()
    }
    assert all(strip_accents(row.restored_word) == row.plain_form for row in rows)
    held_out = [row for row in rows if not row.is_bare]
    baseline_errors = sum(
        most_frequent.get(row.plain_form, row.plain_form) != row.word
        for row in held_out
    )
    if kind == "ordinary":
        assert (
            sum(row.restored_word != row.word for row in held_out)
            <= 0.8 * baseline_errors
        )


@pytest.mark.job(run=best_title_confidence)
def test_eligible_titles_have_win_share_and_confidence_interval(result, data_dir):
    sql = """SELECT title, count(*), avg(rating) FROM ratings JOIN (
            SELECT movie_id, arg_max(title, line_no) AS title FROM movies GROUP BY 1
        ) USING (movie_id) WHERE isfinite(rating) GROUP BY 1 HAVING count(title) >= 5"""
    assert_rows_equal(
        result.select("title", "n_ratings", "avg_rating"), select(data_dir, sql)
    )
    means, win_shares, lower_bounds, upper_bounds = np.array(
        [row[2:] for row in result.collect()]
    ).T
    assert win_shares.sum() == pytest.approx(1)
    assert (lower_bounds <= means + 1e-9).all() and (means <= upper_bounds + 1e-9).all()


def test_bootstrap_win_shares_match_binomial_distribution(table):
    title_ratings = {
        "a": [3.0] * 5,
        "b": [5.0, 5.0, 0.0, 0.0, 0.0],
        "c": [3.0] * 9,
        "d": [5.0] * 4,
    }
    movies = table(
        "movies", [(ord(title), ord(title), title, None) for title in title_ratings]
    )
    ratings = table(
        "ratings",
        [(1, ord(t), value, 1, 1) for t in title_ratings for value in title_ratings[t]],
    )
    # "b" wins only if at least four of its five resampled ratings are 5.0; three ties with "a".
    b_win_probability = 5 * 0.4**4 * 0.6 + 0.4**5
    rows = sorted(bootstrap_title_ratings(ratings, movies).collect())
    assert [row.win_share for row in rows] == pytest.approx(
        [1 - b_win_probability, b_win_probability, 0], abs=0.02
    )
    assert [bound for row in rows for bound in row[-2:]] == pytest.approx(
        [3, 3, 0, 4, 3, 3]
    )
    assert_rows_equal(bootstrap_title_ratings(ratings.repartition(3), movies), rows)
