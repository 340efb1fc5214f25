"""Data quality checks for conflicting records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import composed
from starsift.operators.catalog import get_movie_titles
from starsift.operators.lookup import lookup
from starsift.operators.totals import compute_rating_totals
from starsift.sources.records import LABEL_COLUMNS
from starsift.sources.workspace import materialize

# Punctuation, spaces and control characters.
_SEPARATORS = r"\p{P}\p{Z}\p{Cc}"


def find_attribute_conflicts(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row for each attribute of a movie or user that has multiple distinct values.

    Includes the earliest value, the latest (which reports use) and the number of affected ratings.
    """
    movie_conflicts = _find_source_conflicts(
        "movies", movies, "movie_id", ["title", "genres"], ratings
    )
    return movie_conflicts.union(
        _find_source_conflicts("users", users, "user_id", ["gender", "age"], ratings)
    )


def _find_source_conflicts(
    source_table: str,
    df: DataFrame,
    key: str,
    attributes: list[str],
    ratings: DataFrame,
) -> DataFrame:
    distinct_values = (
        df.withColumns({name: F.col(name).cast("string") for name in attributes})
        .unpivot([key, "line_no"], attributes, "column_name", "value")
        .dropna()
        .groupBy(key, "column_name", "value")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    )
    conflicts = (
        distinct_values.groupBy(key, "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min_by("value", "first_line").alias("earliest_value"),
            F.max_by("value", "last_line").alias("winning_value"),
        )
        .filter(F.col("n_values") > 1)
    )
    rating_counts = ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))
    return (
        conflicts.join(rating_counts, key, "left")
        .fillna({"n_ratings": 0})
        .withColumnRenamed(key, "entity_id")
        .select(F.lit(source_table).alias("source_table"), "*")
    )


def find_label_conflicts(reviews: DataFrame) -> DataFrame:
    """Find reviews with multiple sentiments for the same category and aspect within one batch.

    Ignores case and surrounding spaces. A different sentiment in a later batch counts as an update.
    """
    sentiment = F.lower(F.trim("sentiment"))
    return (
        reviews.dropna(subset=["id", *LABEL_COLUMNS])
        .groupBy("batch_no", "id", "category", "aspect")
        .agg(
            F.sort_array(F.collect_set(sentiment)).alias("sentiments"),
            F.count("*").alias("n_rows"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.size("sentiments") > 1)
    )


def find_title_variants(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles that differ only in case, Unicode form, spacing or the kind of punctuation.

    Reports treat these as distinct titles. Each row has its rating count and `main_title`, the
    most-rated variant. Titles that consist only of punctuation and a year are excluded.
    """
    title_without_year = F.regexp_replace("title", rf"\(\d{{4}}\)[{_SEPARATORS}]*$", "")
    normalized_title = F.regexp_replace(
        F.lower(composed("title")), f"[{_SEPARATORS}]+", " "
    )
    titles = materialize(
        get_movie_titles(movies)
        .join(compute_rating_totals(ratings, "movie_id"), "movie_id", "left")
        .groupBy("title")
        .agg(F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"))
        .filter(title_without_year.rlike(f"[^{_SEPARATORS}]"))
        .withColumn("bare", F.trim(normalized_title))
    )
    main_title = F.min_by("title", F.struct(-F.col("n_ratings"), "title")).alias(
        "main_title"
    )
    title_groups = titles.groupBy("bare").agg(
        F.count("*").alias("n_spellings"), main_title
    )
    variants = lookup(titles, title_groups.filter(F.col("n_spellings") > 1), "bare")
    return variants.select("title", "n_ratings", "main_title")
