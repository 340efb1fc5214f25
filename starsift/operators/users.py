"""User attribute lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.audience import age_band, gender_code
from starsift.operators.lookup import get_latest_values, lookup


def get_user_segments(users: DataFrame) -> DataFrame:
    """Return one `(user_id, gender, age_band)` row per user. Attributes never provided are null."""
    return get_latest_values(users, "user_id", "gender", "age").select(
        "user_id",
        gender_code(F.col("gender")).alias("gender"),
        age_band(F.col("age")).alias("age_band"),
    )


def join_user_attributes(
    ratings: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each `(user_id, movie_id, rating)` row to its user's `attributes`."""
    return lookup(
        ratings.select("user_id", "movie_id", "rating"), attributes, "user_id", how=how
    )
