"""Entry points that run the incremental jobs from empty state through all stored batches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.incremental.age_groups import AgeGroupStats
from starsift.plans.incremental.catalog import MovieCatalog
from starsift.plans.incremental.latest_ratings import LatestRatings
from starsift.plans.incremental.purge import RatingStore
from starsift.plans.incremental.title_stats import TitleStats
from starsift.plans.incremental.word_counts import WordCounts
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new movie export into the catalog and return the result.

    `outcome` marks each movie as inserted, updated, unchanged or absent from the export. Absent
    movies are retained.
    """
    movies, movie_lines = read_tables(spark, data_dir, "movies", "movie_lines")
    catalog = MovieCatalog(spark, scratch_path(spark, "catalog"))
    catalog.initialize(movies)
    catalog.merge(movie_lines)
    return catalog.read()


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie.

    Batches are upserted one at a time. The latest event is kept regardless of arrival order.
    """
    latest = LatestRatings(spark, scratch_path(spark, "latest-ratings"))
    latest.catch_up(read_table(spark, data_dir, "ratings"))
    return latest.current.read()


def title_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each title's rating statistics across batches.

    Running totals avoid rereading earlier batches. The result has one row per batch and title
    rated in that batch.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    stats = TitleStats(movies, scratch_path(spark, "title-stats"))
    stats.catch_up(ratings)
    return stats.history()


def word_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts over the latest version of each review.

    When a batch updates a review, the old text's counts are subtracted to avoid a full recompute.
    The result has one row per category, sentiment and word.
    """
    reviews, stopwords = read_tables(spark, data_dir, "reviews", "stopwords")
    word_counts = WordCounts(stopwords, scratch_path(spark, "word-counts"))
    word_counts.catch_up(reviews)
    return word_counts.counts()


def age_group_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics restated when a newer user file moves users between age bands.

    Only those users' ratings are reaggregated. Each row has the old and new count and mean.
    """
    ratings, movies, users, user_lines = read_tables(
        spark, data_dir, "ratings", "movies", "users", "user_lines"
    )
    stats = AgeGroupStats(ratings, movies, scratch_path(spark, "age-groups"))
    stats.initialize(users)
    return stats.apply(user_lines)


def departed_user_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the users missing from a newer user file and return the remaining ratings.

    Users, ratings and movie totals are stored and then purged atomically, with an audit record of
    the deletion counts.
    """
    users, ratings, user_lines = read_tables(
        spark, data_dir, "users", "ratings", "user_lines"
    )
    store = RatingStore(spark, scratch_path(spark, "rating-store"))
    store.initialize(users, ratings)
    store.purge(user_lines)
    return store.read("ratings")
