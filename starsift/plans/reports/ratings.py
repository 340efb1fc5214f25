"""Aggregations and line formatting for the four rating reports.

All four derive from `movie_totals`, so they can share a single pass over the ratings. They accept
both parsed files and stored tables, with either string or numeric ids.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.audience import AGE_BANDS
from starsift.functions.catalog import listed_genres
from starsift.functions.fields import TAB
from starsift.functions.numbers import format_decimal
from starsift.operators.catalog import (
    get_movie_titles,
    totals_by_genre,
    totals_by_title,
)
from starsift.operators.lookup import get_latest_non_null, lookup
from starsift.operators.totals import avg_rating, mean_where, compute_rating_totals
from starsift.operators.users import get_user_segments

MIN_RATINGS = 5

# Format strings for the report lines.
_TITLE_FORMAT = "Average rating: %s (Total ratings: %d)"
_GENRE_FORMAT = "Avg: %s, Count: %d"
_GENDER_FORMAT = "Male: %s, Female: %s"
_BEST_TITLE_FORMAT = (
    "%s is the highest rated movie with an average rating of %s "
    "among movies with at least %d ratings.\t"
)

_BAND_COLUMNS = {
    band: f"avg_{band.replace('-', '_').replace('+', '_plus')}" for band in AGE_BANDS
}


def with_segments(
    ratings: DataFrame, users: DataFrame | None, *segments: str
) -> DataFrame:
    """Left join the given `get_user_segments` columns, which are null for unmatched users."""
    if not segments:
        return ratings
    return lookup(
        ratings,
        get_user_segments(users).select("user_id", *segments),
        "user_id",
        how="left",
    )


def movie_totals(
    ratings: DataFrame, users: DataFrame | None = None, *segments: str
) -> DataFrame:
    """Aggregate rating totals by `movie_id` and the given segments."""
    segmented = with_segments(
        ratings.select("user_id", "movie_id", "rating"), users, *segments
    )
    return compute_rating_totals(segmented, "movie_id", *segments)


def title_figures(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(title, avg_rating, n_ratings)` for every rated title."""
    return totals_by_title(totals, get_movie_titles(movies)).select(
        "title", avg_rating(), "n_ratings"
    )


def get_top_rated_title(
    title_stats: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the `title_figures` row with the highest average rating.

    A title qualifies with a positive average and at least `min_ratings` ratings. Ties are broken by
    title, ascending. The result is empty if no title qualifies or the top title is an empty string.
    `report_line` holds the footer of the movie report.
    """
    mean = F.col("avg_rating")
    footer_line = F.format_string(
        _BEST_TITLE_FORMAT, "title", format_decimal(mean, 1), F.lit(min_ratings)
    )
    return (
        title_stats.filter((F.col("n_ratings") >= min_ratings) & (mean > 0))
        .orderBy(mean.desc(), "title")
        .limit(1)
        .filter(F.col("title") != "")
        .withColumn("report_line", footer_line)
    )


def genre_figures(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(genre, avg_rating, n_ratings)`. A movie's repeated genres are not deduplicated."""
    genres = get_latest_non_null(movies, "movie_id", "genres").withColumn(
        "genres", listed_genres(F.col("genres"))
    )
    return totals_by_genre(totals, genres).select("genre", avg_rating(), "n_ratings")


def gender_mean_aggs() -> list[Column]:
    """Build `male_avg` and `female_avg` aggregates over totals, 0.0 where there are no ratings."""
    gender_codes = {"male_avg": "M", "female_avg": "F"}
    return [
        F.zeroifnull(mean_where(F.col("gender") == g)).alias(name)
        for name, g in gender_codes.items()
    ]


def age_band_mean_aggs() -> list[Column]:
    """Build a mean rating aggregate over totals per age band, null where there are no ratings."""
    return [
        mean_where(F.col("age_band") == b).alias(name)
        for b, name in _BAND_COLUMNS.items()
    ]


def gender_figures(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `gender_mean_aggs` per title.

    Ratings from other genders affect neither average, but still produce a row for the title.
    """
    gender_totals = totals.dropna(subset="gender").join(
        get_movie_titles(movies), "movie_id"
    )
    return gender_totals.groupBy("title").agg(*gender_mean_aggs())


def age_group_figures(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `age_band_mean_aggs` for each title rated by at least one user of known age."""
    age_band_totals = totals.dropna(subset="age_band").join(
        get_movie_titles(movies), "movie_id"
    )
    return age_band_totals.groupBy("title").agg(*age_band_mean_aggs())


def _format_title_stats() -> Column:
    return F.format_string(
        _TITLE_FORMAT, format_decimal(F.col("avg_rating"), 1), "n_ratings"
    )


def _format_genre_stats() -> Column:
    return F.format_string(
        _GENRE_FORMAT, format_decimal(F.col("avg_rating"), 2), "n_ratings"
    )


def _format_gender_stats() -> Column:
    means = (format_decimal(F.col(name), 2) for name in ("male_avg", "female_avg"))
    return F.format_string(_GENDER_FORMAT, *means)


def _format_age_group_stats() -> Column:
    fields = (
        F.concat(F.lit(f"{band}: "), format_decimal(F.col(name), 2))
        for band, name in _BAND_COLUMNS.items()
    )
    return F.concat_ws("  ", *fields)


@dataclass(frozen=True)
class RatingReport:
    """A report with one line per `key`: the key, a tab, and its `figures` formatted by `text`."""

    name: str
    key: str
    figures: Callable[[DataFrame, DataFrame], DataFrame]
    text: Callable[[], Column]
    segments: tuple[str, ...] = ()
    closes_with_best_title: bool = False

    def table(self, totals: DataFrame, movies: DataFrame) -> DataFrame:
        """Compute the report's stats and add a formatted `report_line` column."""
        line = F.concat_ws(TAB, self.key, self.text())
        return self.figures(totals, movies).withColumn("report_line", line)

    def lines(self, report_df: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
        """Return the output lines of `report_df`, sorted by key and followed by any footer."""
        lines = report_df.withColumn("is_closing", F.lit(False))
        if self.closes_with_best_title:
            footer = get_top_rated_title(report_df, min_ratings).withColumn(
                "is_closing", F.lit(True)
            )
            lines = lines.unionByName(footer)
        return lines.orderBy("is_closing", self.key).select("report_line")


MOVIE_REPORT = RatingReport(
    "movie_rating_report",
    "title",
    title_figures,
    _format_title_stats,
    closes_with_best_title=True,
)
GENRE_REPORT = RatingReport(
    "genre_rating_report", "genre", genre_figures, _format_genre_stats
)
GENDER_REPORT = RatingReport(
    "gender_rating_report",
    "title",
    gender_figures,
    _format_gender_stats,
    segments=("gender",),
)
AGE_GROUP_REPORT = RatingReport(
    "age_group_rating_report",
    "title",
    age_group_figures,
    _format_age_group_stats,
    segments=("age_band",),
)
RATING_REPORTS = (MOVIE_REPORT, GENRE_REPORT, GENDER_REPORT, AGE_GROUP_REPORT)
