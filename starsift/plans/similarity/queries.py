"""Similarity queries over the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.similarity import movies, raters, rules
from starsift.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar movies for each movie.

    Uses the cosine similarity of two movies' ratings and requires at least five raters in common.
    """
    return movies.find_similar_movies(read_table(spark, data_dir, "ratings"))


def also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommendations per user, each attributed to a movie they liked.

    A like is a mean rating of four or more. Users with no candidate movies are omitted.
    """
    return movies.also_liked(read_table(spark, data_dir, "ratings"))


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over liked movies, with one or two movies as the antecedent.

    `confidence` is how often a rule holds, and `lift` is the confidence divided by the
    consequent's relative support.
    """
    return rules.mine_association_rules(read_table(spark, data_dir, "ratings"))


def approx_similar_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate accounts: users whose rated movies have a Jaccard index >= 0.5.

    Only users with at least ten movies are compared. The Jaccard index is exact.
    """
    return raters.find_similar_raters(read_table(spark, data_dir, "ratings"))
