"""Test model accuracy on held-out data, and output completeness and validity on edge-case data."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.plans.models import (
    cold_start,
    factorization,
    queries,
    recommender,
    segments,
    sentiment,
    synonyms,
    tagger,
    topics,
)
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path
from tests import brute_force
from tests.awkward_tables import SYNONYMS
from tests.comparing import assert_rows_equal, select


@pytest.fixture
def is_learnable(kind):
    """Return whether to check accuracy. Edge-case data is random, so only structure is checked."""
    return kind == "ordinary"


def make_training_job(evaluate, *table_names, stored="metrics"):
    """Build a marker for a job that returns the result of `evaluate` and one table it wrote."""

    def run(session, data_dir):
        output_dir = scratch_path(session, "model")
        result_df = evaluate(*read_tables(session, data_dir, *table_names), output_dir)
        return result_df, session.read.parquet(f"{output_dir}/{stored}")

    return pytest.mark.job(run=run)


def compute_error_ratio(predictions, metrics, data_dir, is_held_out) -> float:
    mean_ratings = brute_force.load_mean_ratings(data_dir)
    held_out = [
        (*pair, rating) for pair, rating in mean_ratings.items() if is_held_out(*pair)
    ]
    assert_rows_equal(predictions.drop("predicted_rating"), held_out)
    actual, predicted = np.array([row[2:] for row in predictions.collect()]).T
    assert ((predicted >= 0.5) & (predicted <= 5)).all()
    train_mean = np.mean(
        [rating for pair, rating in mean_ratings.items() if not is_held_out(*pair)]
    )
    rmses = [
        math.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    ]
    assert_rows_equal(metrics, [(len(held_out), *rmses)])
    return rmses[0] / rmses[1]


@make_training_job(factorization.evaluate_factorization, "ratings")
def test_rating_prediction(result, data_dir, is_learnable):
    predictions, metrics = result
    ratio = compute_error_ratio(
        predictions, metrics, data_dir, lambda u, m: (u + m) % 10 == 0
    )
    if is_learnable:
        assert ratio <= 0.85


def test_latent_factors_capture_preferences_beyond_biases(spark, table, tmp_path):
    rows = [
        (u, m, 5.0 if u // 40 == m // 30 else 1.0, 1, 1)
        for u in range(80)
        for m in range(60)
    ]
    factorization.evaluate_factorization(table("ratings", rows), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/metrics").first().model_rmse < 0.5


def test_held_out_ratings_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    ratings = read_table(spark, small_dir, "ratings")
    shift = F.when((F.col("user_id") + F.col("movie_id")) % 10 == 0, 100).otherwise(0)
    variants = [ratings, ratings.withColumn("rating", F.col("rating") + shift)]
    original_predictions, shifted_predictions = (
        factorization.evaluate_factorization(variant_df, f"{tmp_path}/{i}").drop(
            "actual_rating"
        )
        for i, variant_df in enumerate(variants)
    )
    assert_rows_equal(shifted_predictions, original_predictions.collect())


@make_training_job(cold_start.evaluate_cold_start, "ratings", "movies", "users")
def test_cold_start_prediction(result, data_dir, is_learnable):
    predictions, metrics = result
    ratio = compute_error_ratio(
        predictions, metrics, data_dir, lambda user, _: user % 5 == 0
    )
    if is_learnable:
        assert ratio <= 0.9
    sql = "SELECT user_id, arg_max(COLUMNS('gender|age|occupation'), line_no) FROM users GROUP BY 1"
    demographics_by_user = {
        user: tuple(values) for user, *values in select(data_dir, sql)
    }
    prediction_by_features = {}
    for user, movie, _, predicted in predictions.collect():
        demographics = demographics_by_user.get(user, (None, None, None))
        assert (
            prediction_by_features.setdefault((demographics, movie), predicted)
            == predicted
        )


def test_rare_feature_affects_prediction_at_high_cardinality(table, tmp_path):
    users = table("users", [(n, n, "F", 30, f"job{n // 5}", "") for n in range(4000)])
    movies = table("movies", [(n, n, "T", "G") for n in range(30)])
    typical_ratings = [
        (user, (user + n) % 30, 3.0, 1, 1) for user in range(5, 4000) for n in range(2)
    ]
    high_ratings = [
        (user, movie, 5.0, 1, 1) for user in range(5) for movie in range(30)
    ]
    ratings = table("ratings", typical_ratings + high_ratings)
    predictions = cold_start.evaluate_cold_start(ratings, movies, users, str(tmp_path))
    assert ratings.sparkSession.read.parquet(f"{tmp_path}/model/effects").count() > 1600
    means = dict(
        predictions.groupBy(F.col("user_id") == 0).avg("predicted_rating").collect()
    )
    assert means[True] > 4 and means[False] == pytest.approx(3, abs=0.1)


@make_training_job(recommender.evaluate_recommender, "ratings")
def test_recommendations(result, data_dir, is_learnable):
    recommendations, metrics = result
    mean_ratings = brute_force.load_mean_ratings(data_dir)
    rated_by_user = defaultdict(set)
    for user, movie in mean_ratings:
        if (user + movie) % 10:
            rated_by_user[user].add(movie)
    rating_counts = Counter(
        movie for movies in rated_by_user.values() for movie in movies
    )
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations.collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= rated_by_user.keys()
    for user, rated_movies in rated_by_user.items():
        candidates, recs = rating_counts.keys() - rated_movies, recs_by_user[user]
        assert [row.rank_no for row in recs] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.movie_id for row in recs} & candidates) == len(recs)
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )

    popular_movies = sorted(
        rating_counts, key=lambda movie: (-rating_counts[movie], movie)
    )
    baseline_pairs = [
        (u, m)
        for u in rated_by_user
        for m in islice((m for m in popular_movies if m not in rated_by_user[u]), 5)
    ]
    model_pairs = [
        (row.user_id, row.movie_id) for recs in recs_by_user.values() for row in recs
    ]
    hits = [
        sum(mean_ratings.get(pair, 0) >= 4 for pair in pairs)
        for pairs in (model_pairs, baseline_pairs)
    ]
    assert_rows_equal(metrics.select("model_hits", "baseline_hits"), [hits])
    if is_learnable:
        assert hits[0] > hits[1]


@make_training_job(segments.taste_segments, "ratings", "movies", stored="segments")
def test_taste_segments(result, data_dir):
    rows = sorted(result[0].collect())
    genres_by_movie = brute_force.load_movie_genres(data_dir)
    rated_genres = defaultdict(list)
    for user, movie in brute_force.load_mean_ratings(data_dir):
        if genres_by_movie.get(movie):
            rated_genres[user].append(genres_by_movie[movie])
    movie_counts = [
        (user, len(movies)) for user, movies in rated_genres.items() if len(movies) >= 5
    ]
    assert sorted(row[:2] for row in rows) == sorted(movie_counts)

    genre_names = sorted(set().union(*genres_by_movie.values()))
    counts = np.array(
        [
            [sum(g in m for m in rated_genres[row.user_id]) for g in genre_names]
            for row in rows
        ]
    )
    profiles = counts / counts.sum(1, keepdims=True)
    labels = np.array([r.segment_no for r in rows])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [profiles[labels == segment_no].mean(0) for segment_no in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    reported_distances = np.array([row.squared_distance for row in rows])
    assert reported_distances == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert np.mean(distances.argmin(1) == labels) >= 0.95
    assert reported_distances.sum() <= 0.8 * ((profiles - profiles.mean(0)) ** 2).sum()
    expected = [
        (segment_no, int(size), genre, float(share))
        for segment_no, size in enumerate(np.bincount(labels))
        for genre, share in zip(genre_names, centroids[segment_no], strict=True)
        if share
    ]
    assert_rows_equal(result[1], expected)


def test_six_imbalanced_profiles_produce_six_segments(table, tmp_path):
    movies = table(
        "movies", [(movie, movie, "T", f"G{movie // 5}") for movie in range(30)]
    )
    rows = [
        (user, 5 * min(user, 5) + n, 3.0, 1, 1)
        for user in range(2000)
        for n in range(5)
    ]
    assignments = segments.taste_segments(
        table("ratings", rows), movies, str(tmp_path)
    ).collect()
    assert sorted(Counter(row.segment_no for row in assignments).values()) == [
        1,
        1,
        1,
        1,
        1,
        1995,
    ]


def test_all_users_are_segmented_with_high_cardinality_genres(table, tmp_path):
    genres = ("|".join(f"G{movie}-{n}" for n in range(20)) for movie in range(600))
    movies = table(
        "movies",
        [
            (movie, movie, "T", movie_genres)
            for movie, movie_genres in enumerate(genres)
        ],
    )
    ratings = table("ratings", [(movie // 5, movie, 3.0, 1, 1) for movie in range(600)])
    assignments = segments.taste_segments(ratings, movies, str(tmp_path))
    assert_rows_equal(
        assignments.select("user_id", "n_movies"), [(user, 5) for user in range(120)]
    )


@make_training_job(sentiment.evaluate_sentiment, "reviews", "stopwords")
def test_sentiment(result, data_dir, is_learnable):
    predictions, metrics = result
    expected_sql = """SELECT line_no, sentiment FROM reviews
        WHERE sentiment IS NULL OR id % 5 = 0 AND sentiment IN ('positive', 'negative')"""
    assert_rows_equal(
        predictions.select("line_no", "sentiment"), select(data_dir, expected_sql)
    )
    rows = predictions.collect()
    for _, _, predicted, score in rows:
        assert 0 <= score <= 1 and predicted == (
            "positive" if score >= 0.5 else "negative"
        )
    confusion_matrix = Counter(row[1:3] for row in rows if row.sentiment)
    assert_rows_equal(metrics, [(*cell, n) for cell, n in confusion_matrix.items()])
    class_counts = Counter(row.sentiment for row in rows if row.sentiment)
    if is_learnable:
        assert (
            np.mean([confusion_matrix[s, s] / n for s, n in class_counts.items()])
            >= 0.72
        )


@make_training_job(tagger.evaluate_tagger, "reviews", "stopwords")
def test_tagger(result, data_dir, is_learnable):
    predictions, metrics = result
    expected_sql = """
        WITH docs AS (SELECT DISTINCT id FROM reviews WHERE review IS NOT NULL),
        tags AS (SELECT id, 'aspect' AS kind, aspect AS tag FROM reviews
                 UNION SELECT id, 'category', category FROM reviews),
        learned AS (SELECT kind, tag FROM tags JOIN docs USING (id) WHERE id % 5 <> 0 GROUP BY ALL
                    HAVING 100 * count(tag) >= (SELECT count(*) FROM docs WHERE id % 5 <> 0))
        SELECT docs.id, learned.*, tags.id IS NOT NULL
        FROM docs JOIN learned ON docs.id % 5 = 0 LEFT JOIN tags USING (id, kind, tag)"""
    assert_rows_equal(predictions.drop("is_predicted"), select(data_dir, expected_sql))
    assert (
        metrics.count() == predictions.select("tag_kind", "tag_name").distinct().count()
    )
    counts = Counter(
        (row.tag_kind, row.is_labelled + row.is_predicted)
        for row in predictions.collect()
    )
    for kind in ("aspect", "category"):
        if is_learnable:
            assert 2 * counts[kind, 2] / (2 * counts[kind, 2] + counts[kind, 1]) >= 0.62


@pytest.fixture
def themed(table):
    """Return synthetic reviews, each sampled from one of two vocabularies, and their stopwords."""
    rng = random.Random(3)
    vocabularies = [
        [f"{topic}{letter}" for letter in "abcdefghij"] for topic in ("bed", "food")
    ]
    texts = (" ".join(rng.choices(vocabularies[n % 2], k=15)) for n in range(300))
    rows = [(n, n, text, "C", "A", "s", 1) for n, text in enumerate(texts)]
    edge_case_rows = [(-1, -1, None, *[None] * 3, 1), (-2, -2, "the 1", *[None] * 3, 1)]
    return table("reviews", [*rows, *edge_case_rows]), table("stopwords", [("the",)])


def test_topic_model_recovers_synthetic_topics(themed, tmp_path):
    doc_topics = topics.discover_topics(*themed, str(tmp_path))
    rows = (
        doc_topics.groupBy("id")
        .agg(F.sum("share"), F.max_by("top_words", "share"))
        .collect()
    )
    assert len(rows) == 300
    for review_id, total_share, top_words in rows:
        assert total_share == pytest.approx(1)
        assert all(
            word.startswith(("bed", "food")[review_id % 2]) for word in top_words
        )


def make_reviews_df(table, texts):
    return table(
        "reviews", [(n, n, text, "C", "A", "s", 1) for n, text in enumerate(texts)]
    )


def test_topic_model_finds_rare_topic_despite_filler_and_missing_accents(
    table, tmp_path
):
    # Synthetic reviews: 1 in 50 covers the rare topic, and 1 in 4 has its accents stripped.
    rng, texts = random.Random(4), []
    filler = [f"só{a}{b}" for a in "abcd" for b in "abcde"]
    for n in range(1500):
        topic = "spá" if n % 50 == 0 else rng.choice(["béd", "fóod", "stáff", "príce"])
        topic_words = rng.sample([topic + letter for letter in "abcdefgh"], 5)
        text = " ".join(["the", *topic_words, *rng.sample(filler, 8)])
        texts.append(
            text.translate(str.maketrans("áéíó", "aeio"))
            if n % 4 == 1 or n % 200 == 0
            else text
        )
    doc_topics = topics.discover_topics(
        make_reviews_df(table, texts), table("stopwords", [("the",)]), str(tmp_path)
    )
    rare_topic_df = (
        doc_topics.filter("id % 50 = 0")
        .groupBy("id")
        .agg(F.sort_array(F.max_by("top_words", "share")))
    )
    assert_rows_equal(
        rare_topic_df,
        [(n, [f"spá{letter}" for letter in "abcdefgh"]) for n in range(0, 1500, 50)],
    )
    assert (
        doc_topics.sparkSession.read.parquet(f"{tmp_path}/model").count()
        == len(filler) + 5 * 8
    )


def test_synonym_outranks_other_half_of_compound_word(table):
    # Synthetic two-syllable words. Words with the same first letter appear in the same contexts.
    rng, texts = random.Random(5), []
    synonym_pairs = {a: (f"{a}ka {a}lo", f"{a}mi {a}nu") for a in "bcdf"}
    for _ in range(600):
        prefix = rng.choice("bcdf")
        context = rng.sample([f"{prefix}{letter}" for letter in "abcdefghijklmnop"], 4)
        texts.append(
            " ".join([*context[:2], rng.choice(synonym_pairs[prefix]), *context[2:]])
        )
    related_df = synonyms.find_similar_words(
        make_reviews_df(table, texts), table("stopwords", [])
    )
    nearest_df = related_df.filter("rank_no = 1 and word like '% %'").select(
        "word", "related_word"
    )
    assert_rows_equal(
        nearest_df,
        [pair[::step] for pair in synonym_pairs.values() for step in (1, -1)],
    )
    assert related_df.count() == (8 + 4 * 16) * 5


def test_empty_vocabulary_produces_no_topics_or_related_words(table, tmp_path):
    inputs = make_reviews_df(table, [None, "1"]), table("stopwords", [])
    assert topics.discover_topics(*inputs, str(tmp_path), iterations=2).isEmpty()
    assert synonyms.find_similar_words(*inputs).isEmpty()


def test_related_words_belong_to_same_topic(themed):
    rows = synonyms.find_similar_words(*themed).collect()
    assert len(rows) == 20 * 5
    for word, _, related_word, _, similarity in rows:
        assert (
            word != related_word
            and word[:-1] == related_word[:-1]
            and 0 < similarity <= 1
        )


def test_topic_model_handles_edge_case_text(cluster_like, awkward_dir):
    rows = queries.review_topics(cluster_like, awkward_dir).collect()
    assert rows and all(None not in row for row in rows)


def test_finds_synonyms_in_edge_case_text(cluster_like, awkward_dir):
    related_df = queries.related_words(cluster_like, awkward_dir)
    assert all(None not in row for row in related_df.collect())
    nearest_df = related_df.filter(
        (F.col("rank_no") == 1) & F.col("word").isin(*SYNONYMS)
    )
    assert_rows_equal(
        nearest_df.select("word", "related_word"), [SYNONYMS, SYNONYMS[::-1]]
    )
