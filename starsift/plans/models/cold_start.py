"""Predict ratings for cold-start users, who have no rating history.

A prediction is the movie's mean, shrunk toward the global mean, plus a ridge regression on the
user's gender, age band and occupation, both alone and crossed with the movie's genres. Coefficients
are stored in a table keyed by term, so any number of occupations and genres is supported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import append_null
from starsift.functions.audience import age_band, gender_code
from starsift.operators.catalog import get_movie_genres
from starsift.operators.fixed_point import fixed_point
from starsift.operators.lookup import RepeatedLookup, get_latest_values, lookup
from starsift.operators.totals import average_rating_pairs
from starsift.plans.models.holdout import (
    build_predictions,
    mean_rating,
    compute_prediction_rmse,
    split,
)
from starsift.sources.folders import publishing
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize

_CELL_KEYS = ("traits", "genres")
# Convergence threshold for the change in a coefficient per iteration, in stars.
_TOLERANCE = 1e-3


def add_pair_features(
    pairs: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the movie's `genres` and the user's `traits`. A missing trait is its own category."""
    attributes = {
        "gender": gender_code(F.col("gender")),
        "age": age_band(F.col("age")),
        "occupation": F.col("occupation"),
    }
    traits = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in attributes.items())
    )
    latest_users = get_latest_values(users, "user_id", *attributes)
    with_traits = lookup(pairs, latest_users, "user_id", how="left").select(
        *pairs.columns, traits.alias("traits")
    )
    features = lookup(
        with_traits, get_movie_genres(movies), "movie_id", how="left", skew_like=pairs
    )
    return features.withColumn("genres", F.coalesce(F.sort_array("genres"), F.array()))


def _feature_terms() -> Column:
    """Build the trait-genre interactions, the main effects, and the intercept (an empty term)."""
    genres = append_null(F.col("genres"))
    return F.flatten(
        F.transform(
            append_null(F.col("traits")),
            lambda trait: F.transform(
                genres, lambda genre: F.concat_ws("|", trait, genre)
            ),
        )
    )


def fit_cold_start(
    features: DataFrame, model_dir: str, shrinkage: float = 4.0, penalty: float = 100.0
) -> None:
    """Train on `add_pair_features` output and save to the new directory `model_dir`.

    `shrinkage` and `penalty` are the rating counts at which a movie's mean and a term's
    coefficient, respectively, get half weight.
    """
    spark = features.sparkSession
    global_mean = mean_rating(features)
    smoothed_mean = (F.sum("rating") + shrinkage * global_mean) / (
        F.count("*") + shrinkage
    )
    movie_means = materialize(
        features.groupBy("movie_id").agg(smoothed_mean.alias("movie_mean"))
    )
    cells = materialize(
        lookup(features, movie_means, "movie_id")
        .groupBy(*_CELL_KEYS)
        .agg(
            F.avg(F.col("rating") - F.col("movie_mean")).alias("label"),
            F.count("*").alias("n"),
        )
    )
    with publishing(spark, model_dir) as staging_dir:
        _fit_effects(cells, penalty).write.parquet(f"{staging_dir}/effects")
        movie_means.write.parquet(f"{staging_dir}/movies")
        spark.range(1).select(F.lit(global_mean).alias("mean")).write.parquet(
            f"{staging_dir}/mean"
        )


def _fit_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Fit ridge coefficients `(term, value)`. Each step splits a cell's residual among its terms."""
    indexed_cells = cells.select(
        F.monotonically_increasing_id().alias("cell"),
        "label",
        "n",
        _feature_terms().alias("terms"),
    )
    cell_terms = materialize(
        indexed_cells.select(
            "cell",
            "label",
            "n",
            F.size("terms").alias("n_terms"),
            F.explode("terms").alias("term"),
        )
    )
    residual = F.col("label") - F.sum("value").over(Window.partitionBy("cell"))
    coefficient, n = F.any_value("value"), F.col("n")
    negative_gradient = F.sum(n * F.col("error")) - penalty * coefficient
    updated_coefficient = coefficient + negative_gradient / (
        F.sum(n * F.col("n_terms")) + penalty
    )

    with RepeatedLookup(cell_terms, "term") as by_term:

        def update_coefficients(coefficients: DataFrame) -> DataFrame:
            residuals = by_term.join(coefficients).withColumn("error", residual)
            return residuals.groupBy("term").agg(updated_coefficient.alias("value"))

        initial_coefficients = (
            cell_terms.select("term").distinct().withColumn("value", F.lit(0.0))
        )
        return fixed_point(
            update_coefficients, initial_coefficients, "term", _TOLERANCE
        )


def predict_cold_start(features: DataFrame, model_dir: str) -> DataFrame:
    """Score `add_pair_features` output with a saved model. The user id is not a feature."""
    reader = features.sparkSession.read
    with_movie_means = lookup(
        features, reader.parquet(f"{model_dir}/movies"), "movie_id", how="left"
    )
    terms = (
        features.select(*_CELL_KEYS)
        .distinct()
        .withColumn("term", F.explode(_feature_terms()))
    )
    coefficients = lookup(terms, reader.parquet(f"{model_dir}/effects"), "term")
    adjustments = materialize(
        coefficients.groupBy(*_CELL_KEYS).agg(F.sum("value").alias("shift"))
    )
    scored = lookup(
        with_movie_means, adjustments, *_CELL_KEYS, how="left", skew_like=features
    )
    movie_mean = F.coalesce("movie_mean", reader.parquet(f"{model_dir}/mean").scalar())
    return build_predictions(scored, movie_mean + F.zeroifnull("shift"))


def evaluate_cold_start(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, folder: str
) -> DataFrame:
    """Train on 80% of users and write `model`, held-out `predictions` and `metrics`."""
    features = materialize(
        add_pair_features(materialize(average_rating_pairs(ratings)), movies, users)
    )
    training, held_out = split(features, 5, "user_id")
    model_dir = f"{folder}/model"
    fit_cold_start(training, model_dir)
    predictions = write_table(
        predict_cold_start(held_out, model_dir), f"{folder}/predictions"
    )
    write_table(
        compute_prediction_rmse(predictions, mean_rating(training)), f"{folder}/metrics"
    )
    return predictions
