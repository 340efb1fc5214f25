"""Deterministic id-based holdout splits and evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalog import STAR_SCALE
from starsift.functions.numbers import clip


def is_held_out(modulus: int, *id_columns: str) -> Column:
    """Return whether the sum of the ids is divisible by `modulus`, avoiding overflow."""
    return (
        sum(F.pmod(F.col(name), F.lit(modulus)) for name in id_columns) % modulus == 0
    )


def split(df: DataFrame, modulus: int, *id_columns: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into training and held-out sets."""
    held_out = is_held_out(modulus, *id_columns)
    return df.filter(~held_out), df.filter(held_out)


def mean_rating(pairs: DataFrame) -> float:
    """Return the mean rating, or the midpoint of the star scale if there are no ratings."""
    midpoint = (STAR_SCALE[0] + STAR_SCALE[-1]) / 2
    return pairs.agg(F.coalesce(F.avg("rating"), F.lit(midpoint))).first()[0]


def build_predictions(pairs: DataFrame, prediction: Column) -> DataFrame:
    """Return each pair's `actual_rating` and its prediction, clipped to the star scale."""
    return pairs.select(
        "user_id",
        "movie_id",
        F.col("rating").alias("actual_rating"),
        clip(prediction, STAR_SCALE[0], STAR_SCALE[-1]).alias("predicted_rating"),
    )


def compute_prediction_rmse(predictions: DataFrame, training_mean: float) -> DataFrame:
    """Return one row with the RMSE of the model and of a baseline that always predicts the mean."""

    def rmse(prediction: Column | float) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual_rating") - prediction, 2)))

    return predictions.agg(
        F.count("*").alias("n_held_out"),
        rmse(F.col("predicted_rating")).alias("model_rmse"),
        rmse(training_mean).alias("baseline_rmse"),
    )
