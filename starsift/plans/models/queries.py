"""Queries that train and evaluate models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.models import (
    accents,
    backtest,
    cold_start,
    factorization,
    recommender,
    satisfaction,
    segments,
    sentiment,
    synonyms,
    tagger,
    topics,
)
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for a 10% holdout of user-movie pairs.

    The model is a matrix factorization with a bias for every user and movie.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return factorization.evaluate_factorization(
        ratings, scratch_path(spark, "factorization")
    )


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five movies that each user is most likely to rate next.

    Unlike `also_liked_recommendations`, this covers every user and is evaluated against a
    popularity baseline.
    """
    ratings = read_table(spark, data_dir, "ratings")
    return recommender.evaluate_recommender(ratings, scratch_path(spark, "recommender"))


def cold_start_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for new users, who have attributes but no history.

    One user in five is held out of training to simulate new users.
    """
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return cold_start.evaluate_cold_start(*tables, scratch_path(spark, "cold-start"))


def rater_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by their genre distribution.

    `squared_distance` measures how far a user is from their segment's centroid. Users with fewer
    than five rated movies are excluded.
    """
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return segments.taste_segments(*tables, scratch_path(spark, "taste-segments"))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for unlabelled review rows and for a held-out test set.

    `positive_score` is the model's confidence in the positive class.
    """
    return sentiment.evaluate_sentiment(
        *_read_reviews_and_stopwords(spark, data_dir), scratch_path(spark, "sentiment")
    )


def aspect_category_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual labels for held-out reviews, as a step toward auto-labelling.

    There is one row per review and per aspect or category frequent enough to train on.
    """
    return tagger.evaluate_tagger(
        *_read_reviews_and_stopwords(spark, data_dir), scratch_path(spark, "tagger")
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover ten topics in the review text, which the predefined labels may not cover.

    Each row holds one topic's weight in one review, along with that topic's top words.
    """
    return topics.discover_topics(
        *_read_reviews_and_stopwords(spark, data_dir), scratch_path(spark, "topics")
    )


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely synonyms of each frequent word, for merging counts or query expansion.

    Words are similar if they occur in similar contexts. Compounds count as single words, and a
    word is merged with its unaccented spelling.
    """
    return synonyms.find_similar_words(*_read_reviews_and_stopwords(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well three recommendation strategies would have predicted each batch's likes.

    The most-rated, best-rated and also-liked recommendations use only earlier batches.
    """
    return backtest.backtest_strategies(read_table(spark, data_dir, "ratings"))


def overall_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each negative or positive label changes the odds of negative overall sentiment.

    The odds ratios control for a review's other labels, so the highest show what to fix first.
    """
    return satisfaction.compute_dissatisfaction_odds(
        read_table(spark, data_dir, "reviews")
    )


def review_accent_restoration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of unaccented reviews, each with the spelling predicted from its context.

    One accented review in five is held out of training and also restored, for evaluation.
    """
    reviews = read_table(spark, data_dir, "reviews")
    return accents.evaluate_restoration(reviews, scratch_path(spark, "accents"))


def _read_reviews_and_stopwords(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reviews", "stopwords")
