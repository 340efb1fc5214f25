"""Entry points that run the approximate queries on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.estimates import confidence, gaps, phrases, reach, sample
from starsift.sources.tables import read_tables, stored_row_id, write_table
from starsift.sources.workspace import scratch_path


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct users per genre.

    Distinct counts are not additive across months, but the stored sketches can be merged, with an
    error of about 1%.
    """
    sketch_path = scratch_path(spark, "reach-sketches")
    reach.store_reach_sketches(
        *read_tables(spark, data_dir, "ratings", "movies"), sketch_path
    )
    return reach.estimate_monthly_reach(spark, sketch_path)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trigrams in the reviews.

    Memory is bounded regardless of the number of phrases, but counts may be underestimated by up to
    1/10,000 of the total.
    """
    return phrases.find_frequent_phrases(
        *read_tables(spark, data_dir, "reviews", "stopwords")
    )


def approx_rating_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between a user's consecutive ratings, by age band.

    The median, 90th and 99th percentiles are in seconds, with a relative rank error of 0.001.
    """
    return gaps.estimate_gap_quantiles(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def sampled_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's mean rating from a stratified sample of 1,000 ratings per genre.

    The sample is stored with weights so that other queries can reuse it cheaply.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    sample_df = sample.sample_per_genre(ratings, movies, stored_row_id())
    return sample.estimate_genre_means(
        write_table(sample_df, scratch_path(spark, "genre-sample"))
    )


def best_title_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's probability of ranking first and a confidence interval for its mean.

    Both are bootstrapped from its ratings, so a high mean based on few ratings shows as uncertain.
    """
    return confidence.bootstrap_title_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
