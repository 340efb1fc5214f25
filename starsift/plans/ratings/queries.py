"""Rating analysis queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.ratings import audiences, rankings, raters, spread, trends
from starsift.sources.tables import read_table, read_tables


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles in each genre by mean rating.

    A title needs at least five ratings to qualify.
    """
    return rankings.rank_titles_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_movies_per_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles for men and for women in each age band.

    A title needs at least five ratings from that segment to qualify.
    """
    return rankings.rank_titles_per_audience(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated titles by Bayesian average, with no minimum rating count.

    Each title is treated as having five extra ratings at the global mean, so small samples do not
    produce extreme ranks.
    """
    return rankings.rank_by_bayesian_average(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience size and mean rating for every combination of genre, gender and age band.

    A null dimension means all values. Subtotals are not additive, because users and movies span
    multiple genres.
    """
    return audiences.build_audience_cube(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def gender_gap_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the significance of the gap between each title's male and female mean ratings.

    `t_score` is Welch's t-statistic, for titles with at least five ratings from each group.
    """
    return audiences.compute_gender_gaps(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def occupation_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each occupation's affinity for each genre.

    `lift` is the ratio of the observed rating count to the count expected if occupation and genre
    were independent.
    """
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return audiences.compute_occupation_affinity(*tables)


def zip_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, rater and rating counts and the mean rating for each ZIP area.

    Each user is counted under the one-, three- and five-digit prefixes of their ZIP code, or under
    `unknown`.
    """
    return audiences.aggregate_by_zip_area(
        *read_tables(spark, data_dir, "ratings", "users")
    )


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating distribution, to distinguish polarizing movies from average ones.

    Includes exact quartiles, the standard deviation and a histogram over the star scale.
    """
    return spread.compute_rating_distributions(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def catalog_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's rating coverage by release decade.

    `top_tenth_share` is the fraction of a decade's ratings that go to its most-rated 10% of movies.
    """
    return spread.compute_decade_coverage(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly time series per genre, ready to plot.

    Months without ratings are filled in, and `trailing_avg` is a three-month moving average.
    """
    return trends.compute_monthly_genre_trend(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def rating_vs_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the movie's running mean just before it was submitted.

    Comparing the two shows whether raters follow the consensus. Ratings from the same second are
    excluded from each other's running mean.
    """
    return trends.compute_running_means(read_table(spark, data_dir, "ratings"))


def weekly_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trending titles for each week.

    Titles are ranked by week-over-week increase in rating count, so popular titles with flat
    volume are excluded.
    """
    return trends.find_weekly_trending_titles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def rating_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating count, which may indicate a coordinated campaign.

    A day is flagged if it has at least ten ratings and more than five times the daily mean of the
    previous four weeks.
    """
    return trends.detect_burst_days(read_table(spark, data_dir, "ratings"))


def burst_free_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of burst days on each affected movie's mean rating.

    `calm_avg` is the mean excluding burst days.
    """
    return trends.compute_burst_effects(read_table(spark, data_dir, "ratings"))


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rater with their rating count, mean rating and most-rated genre.

    `crowd_avg` is the mean across all users for the same movies, which distinguishes a lenient
    rater from one who picks good movies.
    """
    return raters.build_user_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's ratings into sessions with a 30-minute inactivity timeout.

    Long sessions indicate users who bulk-rate movies they watched earlier.
    """
    return raters.sessionize_ratings(read_table(spark, data_dir, "ratings"))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new raters that is active in each later month.

    Months in which a cohort has no activity are omitted.
    """
    return raters.compute_cohort_retention(read_table(spark, data_dir, "ratings"))
