"""Commands that generate reports from text files."""

from pyspark.sql import SparkSession

from starsift.operators.ranking import number_lines
from starsift.plans.quality.lines import SOURCES, quarantine_lines
from starsift.plans.reports import review_jobs
from starsift.plans.reports.rating_jobs import (
    RatingFiles,
    write_all_rating_reports,
    write_rating_report,
)
from starsift.plans.reports.ratings import (
    AGE_GROUP_REPORT,
    GENDER_REPORT,
    GENRE_REPORT,
    MIN_RATINGS,
    MOVIE_REPORT,
)
from starsift.plans.reports.reviews import TOP_N, WORD_THRESHOLD
from starsift.sources.text_files import read_lines


def write_movie_report(
    spark: SparkSession,
    ratings: list[str],
    movies: str,
    output: str,
    min_ratings: int = MIN_RATINGS,
    strict: bool = False,
) -> None:
    """Write the per-title report, ending with the top-rated title."""
    files = RatingFiles(ratings, movies)
    write_rating_report(
        spark, MOVIE_REPORT, files, output, min_ratings=min_ratings, strict=strict
    )


def write_genre_report(
    spark: SparkSession,
    ratings: list[str],
    movies: str,
    output: str,
    strict: bool = False,
) -> None:
    """Write mean rating and count per genre."""
    write_rating_report(
        spark, GENRE_REPORT, RatingFiles(ratings, movies), output, strict=strict
    )


def write_gender_report(
    spark: SparkSession,
    ratings: list[str],
    movies: str,
    users: str,
    output: str,
    strict: bool = False,
) -> None:
    """Write each title's mean rating for male and female users."""
    files = RatingFiles(ratings, movies, users)
    write_rating_report(spark, GENDER_REPORT, files, output, strict=strict)


def write_age_group_report(
    spark: SparkSession,
    ratings: list[str],
    movies: str,
    users: str,
    output: str,
    strict: bool = False,
) -> None:
    """Write each title's mean rating by age band."""
    files = RatingFiles(ratings, movies, users)
    write_rating_report(spark, AGE_GROUP_REPORT, files, output, strict=strict)


def rating_reports(
    spark: SparkSession,
    ratings: list[str],
    movies: str,
    users: str,
    output: str,
    min_ratings: int = MIN_RATINGS,
    strict: bool = False,
) -> None:
    """Write all four rating reports, skipping any completed by a previous run."""
    files = RatingFiles(ratings, movies, users)
    written = write_all_rating_reports(
        spark, files, output, min_ratings=min_ratings, strict=strict
    )
    _print_written_reports(written)


def review_tokens(
    spark: SparkSession, reviews: str, stopwords: str, output: str
) -> None:
    """Tokenize the review file and write the cleaned, labelled tokens."""
    review_jobs.store_tokens(spark, reviews, stopwords, output, show=True)


def review_statistics(
    spark: SparkSession,
    tokens: str,
    reviews: str,
    output: str,
    threshold: int = WORD_THRESHOLD,
) -> None:
    """Write the frequent words and the review row counts per category and per aspect."""
    review_jobs.write_statistics(
        spark, tokens, reviews, output, threshold=threshold, show=True
    )


def top_aspects(
    spark: SparkSession, tokens: str, output: str, top: int = TOP_N
) -> None:
    """Write the top aspects by volume of negative text and of positive text."""
    review_jobs.write_top_aspects(spark, tokens, output, top=top, show=True)


def top_words(spark: SparkSession, tokens: str, output: str, top: int = TOP_N) -> None:
    """Write each category's most frequent words in positive and in negative reviews."""
    review_jobs.write_top_words(spark, tokens, output, top=top, show=True)


def top_category_words(
    spark: SparkSession, reviews: str, stopwords: str, output: str, top: int = TOP_N
) -> None:
    """Write each category's most frequent words, computed directly from the review file."""
    review_jobs.write_top_category_words(
        spark, reviews, stopwords, output, top=top, show=True
    )


def review_reports(
    spark: SparkSession,
    reviews: str,
    stopwords: str,
    output: str,
    threshold: int = WORD_THRESHOLD,
    top: int = TOP_N,
) -> None:
    """Write the tokens and all eight review reports, skipping any completed by a previous run."""
    written = review_jobs.write_all_review_reports(
        spark, reviews, stopwords, output, threshold=threshold, top=top, show=True
    )
    _print_written_reports(written)


def check_lines(
    spark: SparkSession,
    output: str,
    ratings: list[str] | None = None,
    movies: str | None = None,
    users: str | None = None,
    reviews: str | None = None,
) -> None:
    """Quarantine malformed lines from the given input files, each with a rejection reason."""
    inputs = zip(SOURCES, (ratings, movies, users, reviews), strict=True)
    sources = {
        name: number_lines(read_lines(spark, paths)) for name, paths in inputs if paths
    }
    if not sources:
        raise ValueError("name at least one file to check")
    quarantine_lines(sources, output).counts.orderBy("source_table", "reason").show()


def _print_written_reports(names: list[str]) -> None:
    print(f"wrote {', '.join(names)}" if names else "all reports were finished already")
