"""Queries that run the report jobs on archived raw files or compute the same stats from tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.words import count_words
from starsift.plans.reports import rating_jobs, ratings, review_jobs, reviews
from starsift.sources.archive import restore_files
from starsift.sources.records import parse_movies, parse_ratings
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import scratch_path


def movie_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie report: rating count and average rating per title.

    The report is built from the raw files and ends with a footer naming the top-rated movie.
    Returns one row per title, with the unrounded average and the formatted report line.
    """
    return _write_rating_report(spark, data_dir, ratings.MOVIE_REPORT)


def top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie, as named in the movie report's footer.

    A title needs at least five ratings, so a single high rating cannot decide the result. Returns
    one row, or none if no title qualifies.
    """
    rating_lines, movie_lines = read_tables(
        spark, data_dir, "rating_lines", "movie_lines"
    )
    totals = ratings.movie_totals(parse_ratings(rating_lines))
    return ratings.get_top_rated_title(
        ratings.title_figures(totals, parse_movies(movie_lines))
    )


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre report: rating count and average rating per genre.

    The average is over individual ratings, so popular movies carry more weight. Genres are used as
    listed in the movie file, including misspellings and duplicates.
    """
    return _write_rating_report(spark, data_dir, ratings.GENRE_REPORT)


def gender_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gender report: average rating per title for male and female users.

    Only ratings from users in the user file are included. A gender with no ratings shows 0.00.
    """
    return _write_rating_report(spark, data_dir, ratings.GENDER_REPORT)


def age_group_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the age group report: average rating per title, pivoted by age band.

    Only ratings from users with a parseable age are included. A band with no ratings is null and
    is formatted as NA.
    """
    return _write_rating_report(spark, data_dir, ratings.AGE_GROUP_REPORT)


def run_rating_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four rating reports in one resumable run.

    The reports share a single aggregation of the input files. Returns every line in the output
    folders, along with its position.
    """
    output_dir = scratch_path(spark, "rating-reports")
    files = _restore_rating_files(spark, data_dir, with_users=True)
    rating_jobs.write_all_rating_reports(spark, files, output_dir)
    return rating_jobs.read_rating_reports(spark, output_dir)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token folder that the word reports use as input.

    Text is lowercased and split into alphabetic tokens, and stopwords are removed. Returns the
    tokens read back from the folder: one row per word occurrence, with its review's labels.
    """
    output_dir = scratch_path(spark, "tokens")
    return review_jobs.store_tokens(
        spark, *_restore_review_files(spark, data_dir), output_dir
    )


def review_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summary statistics for a review file: frequent words and label counts.

    Returns the union of three reports: words with more than 500 occurrences, and counts of lines
    with a numeric id by category and by aspect.
    """
    review_file, stopword_file = _restore_review_files(spark, data_dir)
    tokens_path = _write_token_folder(spark, review_file, stopword_file)
    output_dir = scratch_path(spark, "statistics")
    report_dfs = review_jobs.write_statistics(
        spark, tokens_path, review_file, output_dir
    )
    return review_jobs.union_with_label(report_dfs, "report").toDF(
        "report", "item", "n"
    )


def top_aspects_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five aspects for negative reviews and for positive reviews.

    Aspects are ranked by token count rather than review count.
    """
    tokens_path = _write_token_folder(spark, *_restore_review_files(spark, data_dir))
    report_dfs = review_jobs.write_top_aspects(
        spark, tokens_path, scratch_path(spark, "top-aspects")
    )
    return _union_by_sentiment(report_dfs, review_jobs.ASPECT_FOLDERS)


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five words per category for positive reviews and for negative reviews.

    Words are ranked by raw frequency. For words that discriminate between the two sentiments, see
    `polar_words_per_category`.
    """
    tokens_path = _write_token_folder(spark, *_restore_review_files(spark, data_dir))
    report_dfs = review_jobs.write_top_words(
        spark, tokens_path, scratch_path(spark, "top-words")
    )
    return _union_by_sentiment(report_dfs, review_jobs.WORD_FOLDERS)


def top_category_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five most frequent words per category, across all sentiments.

    Tokenizes the review file directly, so it does not depend on an existing token folder.
    """
    output_dir = scratch_path(spark, "category-words")
    return review_jobs.write_top_category_words(
        spark, *_restore_review_files(spark, data_dir), output_dir
    )


def run_review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token folder and all eight review reports in one resumable run.

    Returns the contents of the eight report folders, one row per line.
    """
    output_dir = scratch_path(spark, "review-reports")
    review_jobs.write_all_review_reports(
        spark, *_restore_review_files(spark, data_dir), output_dir
    )
    return review_jobs.read_review_reports(spark, output_dir)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and rating count per title from the ratings table."""
    return _compute_report_stats(spark, data_dir, ratings.MOVIE_REPORT)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and rating count per genre from the ratings table."""
    return _compute_report_stats(spark, data_dir, ratings.GENRE_REPORT)


def rating_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's average rating for male and female users from the ratings table."""
    return _compute_report_stats(spark, data_dir, ratings.GENDER_REPORT)


def rating_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's average rating per age band from the ratings table."""
    return _compute_report_stats(spark, data_dir, ratings.AGE_GROUP_REPORT)


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur more than 500 times in the reviews table."""
    return reviews.get_words_above_threshold(_count_review_words(spark, data_dir))


def reviews_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a non-null id in the reviews table, by category."""
    label_counts = reviews.count_labels(read_table(spark, data_dir, "reviews"))
    return reviews.sum_and_sort_counts(label_counts, "category")


def reviews_per_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a non-null id in the reviews table, by aspect."""
    label_counts = reviews.count_labels(read_table(spark, data_dir, "reviews"))
    return reviews.sum_and_sort_counts(label_counts, "aspect")


def top_negative_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five aspects by token count in the stored negative reviews."""
    return reviews.top_aspects(
        _count_review_words(spark, data_dir, "aspect", sentiment="negative")
    )


def top_positive_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five aspects by token count in the stored positive reviews."""
    return reviews.top_aspects(
        _count_review_words(spark, data_dir, "aspect", sentiment="positive")
    )


def top_positive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category in the stored positive reviews."""
    return reviews.top_words(
        _count_review_words(spark, data_dir, "category", sentiment="positive")
    )


def top_negative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category in the stored negative reviews."""
    return reviews.top_words(
        _count_review_words(spark, data_dir, "category", sentiment="negative")
    )


def _restore_rating_files(
    spark: SparkSession, data_dir: str, with_users: bool
) -> rating_jobs.RatingFiles:
    table_names = [
        "rating_lines",
        "movie_lines",
        *(["user_lines"] if with_users else []),
    ]
    return rating_jobs.RatingFiles(*restore_files(spark, data_dir, *table_names))


def _write_rating_report(
    spark: SparkSession, data_dir: str, report: ratings.RatingReport
) -> DataFrame:
    files = _restore_rating_files(spark, data_dir, with_users=bool(report.segments))
    return rating_jobs.write_rating_report(
        spark, report, files, scratch_path(spark, report.name)
    )


def _restore_review_files(spark: SparkSession, data_dir: str) -> list[str]:
    return restore_files(spark, data_dir, "review_lines", "stopwords")


def _write_token_folder(
    spark: SparkSession, review_file: str, stopword_file: str
) -> str:
    tokens_path = scratch_path(spark, "tokens")
    review_jobs.store_tokens(spark, review_file, stopword_file, tokens_path)
    return tokens_path


def _union_by_sentiment(
    report_dfs: review_jobs.Reports, folders: dict[str, str]
) -> DataFrame:
    dfs_by_sentiment = {
        sentiment: report_dfs[folder] for sentiment, folder in folders.items()
    }
    return review_jobs.union_with_label(dfs_by_sentiment, "sentiment")


def _compute_report_stats(
    spark: SparkSession, data_dir: str, report: ratings.RatingReport
) -> DataFrame:
    ratings_df, movies_df, users_df = read_tables(
        spark, data_dir, "ratings", "movies", "users"
    )
    totals = ratings.movie_totals(ratings_df, users_df, *report.segments)
    return report.figures(totals, movies_df).orderBy(report.key)


def _count_review_words(
    spark: SparkSession, data_dir: str, *label_cols: str, sentiment: str | None = None
) -> DataFrame:
    reviews_df, stopwords_df = read_tables(spark, data_dir, "reviews", "stopwords")
    if sentiment:
        reviews_df = reviews.filter_by_sentiment(reviews_df, sentiment)
    return count_words(reviews_df, stopwords_df, *label_cols)
