"""Rating validity checks and mergeable rating totals.

Totals are a sum and a count. Unlike means they can be merged, so ratings are pre-aggregated per
movie before the catalog join, which keeps popular movies from skewing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import is_finite
from starsift.functions.times import is_valid_timestamp


def is_valid_rating(*required_cols: str) -> Column:
    """Check that the rating is finite and all `required_cols` are non-null. Never returns null."""
    condition = is_finite(F.col("rating"))
    for name in ("rating", *required_cols):
        condition &= F.col(name).isNotNull()
    return condition


def is_valid_timed_rating(*required_cols: str) -> Column:
    """Check `is_valid_rating` and also require a valid timestamp. Never returns null."""
    return is_valid_rating("ts", *required_cols) & is_valid_timestamp(F.col("ts"))


def average_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return one `(user_id, movie_id, rating)` row per pair, averaging its valid ratings."""
    valid_ratings = ratings.filter(is_valid_rating("user_id", "movie_id"))
    return valid_ratings.groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("rating")
    )


def rating_total_aggs() -> list[Column]:
    """Return aggregate expressions that compute `rating_sum` and `n_ratings` from ratings."""
    return [F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings")]


def merged_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial `rating_sum` and `n_ratings` totals."""
    return [
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_ratings").alias("n_ratings"),
    ]


def compute_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the sum and count of valid ratings, grouped by `keys`."""
    return ratings.filter(is_valid_rating()).groupBy(*keys).agg(*rating_total_aggs())


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate existing totals by `keys`."""
    return totals.groupBy(*keys).agg(*merged_total_aggs())


def avg_rating() -> Column:
    """Return the unrounded mean for a row of totals, or null if it has no ratings."""
    return F.try_divide("rating_sum", "n_ratings").alias("avg_rating")


def mean_where(condition: Column) -> Column:
    """Aggregate the totals matching `condition` into a mean rating, or null if none match."""
    return F.try_divide(
        F.sum(F.when(condition, F.col("rating_sum"))),
        F.sum(F.when(condition, F.col("n_ratings"))),
    )
