"""Commands that train a model and save it with its predictions and held-out metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.models.cold_start import evaluate_cold_start
from starsift.plans.models.factorization import evaluate_factorization
from starsift.plans.models.recommender import evaluate_recommender
from starsift.plans.models.segments import taste_segments
from starsift.plans.models.sentiment import evaluate_sentiment
from starsift.plans.models.tagger import evaluate_tagger
from starsift.plans.models.topics import discover_topics
from starsift.sources.folders import require_path_absent
from starsift.sources.tables import read_tables, write_table


def train_rating_model(spark: SparkSession, tables: str, output: str) -> None:
    """Train a matrix factorization model to predict a user's rating of a movie."""
    _train(spark, evaluate_factorization, tables, output, "ratings")


def train_cold_start(spark: SparkSession, tables: str, output: str) -> None:
    """Train a model to predict ratings for users with no rating history."""
    _train(spark, evaluate_cold_start, tables, output, "ratings", "movies", "users")


def train_recommender(spark: SparkSession, tables: str, output: str) -> None:
    """Train an implicit-feedback model and recommend five unrated movies per user."""
    _train(spark, evaluate_recommender, tables, output, "ratings")


def train_sentiment(spark: SparkSession, tables: str, output: str) -> None:
    """Train a binary sentiment classifier and predict the sentiment of unlabelled reviews."""
    _train(spark, evaluate_sentiment, tables, output, "reviews", "stopwords")


def train_tagger(spark: SparkSession, tables: str, output: str) -> None:
    """Train a model to predict a review's aspects and categories from its text."""
    _train(spark, evaluate_tagger, tables, output, "reviews", "stopwords")


def find_segments(spark: SparkSession, tables: str, output: str) -> None:
    """Cluster users into segments by the genres they rate."""
    require_path_absent(spark, output)
    assignments = taste_segments(
        *read_tables(spark, tables, "ratings", "movies"), output
    )
    write_table(assignments, f"{output}/members")


def find_topics(spark: SparkSession, tables: str, output: str) -> None:
    """Fit a topic model and write each review's topic distribution."""
    require_path_absent(spark, output)
    distributions = discover_topics(
        *read_tables(spark, tables, "reviews", "stopwords"), output
    )
    write_table(distributions, f"{output}/mixes")


def _train(
    spark: SparkSession,
    evaluate: Callable[..., DataFrame],
    tables: str,
    output: str,
    *names: str,
) -> None:
    require_path_absent(spark, output)
    evaluate(*read_tables(spark, tables, *names), output)
    spark.read.parquet(f"{output}/metrics").show()
