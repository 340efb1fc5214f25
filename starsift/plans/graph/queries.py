"""Entry points that run the iterative graph jobs on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.graph import islands, polarity, scores
from starsift.sources.tables import read_table, read_tables

# "Good" and "bad" in the language of the stored reviews.
POSITIVE_SEED_WORD = "vlat"
BAD = "krun"


def bias_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating, adjusted for user bias.

    A raw mean penalizes movies rated by strict users; `adjusted_rating` corrects for this.
    """
    return scores.compute_bias_adjusted_means(read_table(spark, data_dir, "ratings"))


def movie_preference_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by PageRank over users' pairwise preferences.

    The ranking is unaffected by user bias. The scores sum to 1.
    """
    return scores.compute_preference_pagerank(read_table(spark, data_dir, "ratings"))


def rater_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the reliability of each user's ratings, from 0 to 1.

    Users who consistently deviate from the consensus get less weight in that consensus.
    """
    return scores.compute_user_reputations(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies into the connected components of the rating graph.

    Relative scores and recommendations are not meaningful across components.
    """
    return islands.find_movie_components(read_table(spark, data_dir, "ratings"))


def word_polarity_propagation(
    spark: SparkSession, data_dir: str, good: str = POSITIVE_SEED_WORD, bad: str = BAD
) -> DataFrame:
    """Compute a sentiment score for every word without labelled data.

    Polarity propagates from a positive and a negative seed word to their neighbours in the text.
    """
    reviews, stopwords = read_tables(spark, data_dir, "reviews", "stopwords")
    return polarity.propagate_polarity(reviews, stopwords, good, bad)
