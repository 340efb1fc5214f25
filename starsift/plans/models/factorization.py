"""Rating prediction by matrix factorization with biases (Koren, Bell and Volinsky, 2009).

MLlib's ALS supports only 32-bit ids and solves each movie in one task that holds all its ratings.
Here the ratings are partitioned by user once, and user factors are solved locally in each block. A
movie's normal equations are plain sums, which each block pre-aggregates before the shuffle. Only
the ratings of hot users, who do not fit in one block, are joined on each iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import dot, uniform_hash
from starsift.operators.cooccurrence import Values
from starsift.operators.lookup import RepeatedLookup, lookup
from starsift.operators.packed_blocks import Block, PackedBlocks, BlockChunk
from starsift.operators.skew import HotKeys
from starsift.operators.totals import average_rating_pairs
from starsift.plans.models.holdout import (
    build_predictions,
    mean_rating,
    compute_prediction_rmse,
    split,
)
from starsift.sources.folders import publishing
from starsift.sources.tables import write_table
from starsift.sources.workspace import RollingTable, materialize

_FACTORS_SCHEMA = "bias double, factors array<double>"


@dataclass(frozen=True)
class Factorization:
    """Ridge-regularized model: `rating = mean + user bias + movie bias + user factors . movie factors`.

    The factor penalty grows with the rating count to keep popular movies from overfitting.
    """

    rank: int = 4
    iterations: int = 6
    bias_penalty: float = 3.0
    factor_penalty: float = 10.0
    factor_penalty_per_rating: float = 0.02
    seed: int = 0

    def fit(self, pairs: DataFrame, model_dir: str) -> None:
        """Train on `(user_id, movie_id, rating)` and save to the new directory `model_dir`."""
        global_mean = mean_rating(pairs)
        hot_users = HotKeys(pairs, "user_id")
        regular_ratings, hot_ratings = hot_users.split(
            pairs.withColumn("rating", F.col("rating") - global_mean)
        )
        movie_factors, checkpoints, solver = (
            self._initial_movies(pairs),
            RollingTable(),
            self._solver(),
        )
        terms = F.array_prepend("factors", F.col("rating") - F.col("bias")).alias(
            "terms"
        )
        with (
            publishing(pairs.sparkSession, model_dir) as staging_dir,
            PackedBlocks(regular_ratings, "user_id", "movie_id", "rating") as blocks,
            RepeatedLookup(hot_ratings, "movie_id") as by_movie,
            RepeatedLookup(hot_ratings, "user_id") as by_user,
        ):

            def fit_hot_users(movie_factors: DataFrame) -> DataFrame:
                return self._best_fit(
                    by_movie.join(movie_factors).select("user_id", terms), "user_id"
                )

            for _ in range(self.iterations):
                movie_terms = blocks.apply(
                    movie_factors, solver.terms, "movie_id bigint, terms array<double>"
                )
                if hot_users:
                    movie_terms = movie_terms.union(
                        by_user.join(fit_hot_users(movie_factors)).select(
                            "movie_id", terms
                        )
                    )
                # Shuffle first: partial aggregation would expand single-rating rows into full sums.
                movie_factors = checkpoints.advance(
                    self._best_fit(movie_terms.repartition("movie_id"), "movie_id")
                )
            user_factors = blocks.apply(
                movie_factors, solver.users, f"user_id bigint, {_FACTORS_SCHEMA}"
            )
            if hot_users:
                user_factors = user_factors.union(fit_hot_users(movie_factors))
            user_factors.write.parquet(f"{staging_dir}/users")
            movie_factors.write.parquet(f"{staging_dir}/movies")
            mean_df = pairs.sparkSession.range(1).select(
                F.lit(global_mean).alias("mean")
            )
            mean_df.write.parquet(f"{staging_dir}/mean")

    def _initial_movies(self, pairs: DataFrame) -> DataFrame:
        noise = (
            (uniform_hash(F.lit(self.seed), F.lit(index), F.col("movie_id")) - 0.5) / 5
            for index in range(self.rank)
        )
        movies = pairs.select("movie_id").distinct()
        return movies.withColumns({"bias": F.lit(0.0), "factors": F.array(*noise)})

    def _best_fit(self, terms_df: DataFrame, key: str) -> DataFrame:
        """Solve each key's normal equations and return `(key, bias, factors)`.

        Each row's `terms` holds either pre-aggregated sums, or a single rating's target followed
        by the fixed side's factors.
        """
        target, *factors = (F.get("terms", index) for index in range(self.rank + 1))
        is_single_rating = F.size("terms") == self.rank + 1
        solver = self._solver()
        sums = (
            F.sum(F.when(is_single_rating, product).otherwise(F.get("terms", index)))
            for index, product in enumerate(_normal_equation_terms(target, *factors))
        )

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _to_factor_batch(
                    key, batch[key], solver.solved(_to_matrix(batch["sums"]))
                )

        equations = terms_df.groupBy(key).agg(F.array(*sums).alias("sums"))
        return equations.mapInArrow(solve, f"{key} bigint, {_FACTORS_SCHEMA}")

    def _solver(self) -> "_Solver":
        penalties = (
            self.bias_penalty,
            self.factor_penalty,
            self.factor_penalty_per_rating,
        )
        return _Solver(self.rank, *penalties)


class _Solver(NamedTuple):
    """Executor-side solver for `Factorization`."""

    rank: int
    bias_penalty: float
    factor_penalty: float
    factor_penalty_per_rating: float

    def solved(self, sums: np.ndarray) -> np.ndarray:
        """Solve each row's regularized normal equations for the bias and factors."""
        n_params = self.rank + 1
        rows, columns = np.triu_indices(n_params)
        gram = np.empty((len(sums), n_params, n_params))
        gram[:, rows, columns] = gram[:, columns, rows] = sums[:, :-n_params]
        n_ratings = sums[:, :1]
        diagonal = np.arange(1, n_params)
        penalty = self.factor_penalty + self.factor_penalty_per_rating * n_ratings
        gram[:, diagonal, diagonal] += penalty
        gram[:, 0, 0] += self.bias_penalty
        return np.linalg.solve(gram, sums[:, -n_params:, None])[..., 0]

    def _user_fits(self, block: Block) -> Iterator[tuple[BlockChunk, np.ndarray]]:
        biases = block.values["bias"].to_numpy()
        factors = _to_matrix(block.values["factors"])
        for chunk in block:
            products = _normal_equation_terms(
                chunk.measures - biases[chunk.keys], *factors[chunk.keys].T.copy()
            )
            sums = [np.bincount(chunk.groups, product) for product in products]
            yield chunk, self.solved(np.column_stack(sums))

    def users(self, block: Block) -> pa.Table:
        """Return `(user_id, bias, factors)` for a block, given its movies' biases and factors."""
        return pa.Table.from_batches(
            [
                _to_factor_batch("user_id", chunk.group_ids, user_params)
                for chunk, user_params in self._user_fits(block)
            ]
        )

    def terms(self, block: Block) -> pa.Table:
        """Return a block's normal-equation terms per movie, pre-aggregated where that is smaller."""
        movie_ids = block.values["movie_id"].to_numpy()
        n_params = self.rank + 1
        n_sums = n_params * (n_params + 3) // 2
        is_movie_aggregated = (
            block.sums(lambda chunk: np.full(len(chunk.keys), n_params)) >= n_sums
        )
        sum_indices = is_movie_aggregated.cumsum() - 1
        sums = np.zeros((is_movie_aggregated.sum(), n_sums))
        parts = [(movie_ids[is_movie_aggregated], sums)]
        for chunk, user_params in self._user_fits(block):
            terms = user_params[chunk.groups]
            is_rating_aggregated = is_movie_aggregated[chunk.keys]
            terms[:, 0] = chunk.measures - terms[:, 0]
            parts.append(
                (
                    movie_ids[chunk.keys[~is_rating_aggregated]],
                    terms[~is_rating_aggregated],
                )
            )
            unique_indices, inverse_indices = np.unique(
                sum_indices[chunk.keys[is_rating_aggregated]], return_inverse=True
            )
            products = _normal_equation_terms(*terms[is_rating_aggregated].T.copy())
            sums[unique_indices] += np.column_stack(
                [np.bincount(inverse_indices, product) for product in products]
            )
        return pa.concat_tables(
            pa.table({"movie_id": ids, "terms": _to_list_array(rows)})
            for ids, rows in parts
            if len(ids)
        )


def _normal_equation_terms(target: Values, *factors: Values) -> Iterator[Values]:
    """Yield per-rating terms: the Gram matrix's upper triangle, then the right-hand side."""
    inputs = [
        F.lit(1.0) if isinstance(target, Column) else np.ones(len(target)),
        *factors,
    ]
    yield from (a * b for a, b in combinations_with_replacement(inputs, 2))
    yield from (value * target for value in inputs)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_factor_batch(
    key: str, ids: pa.Array | np.ndarray, solution: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.asarray(ids, np.int64),
        solution[:, 0],
        _to_list_array(solution[:, 1:]),
    ]
    return pa.record_batch(columns, names=[key, "bias", "factors"])


def predict_ratings(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Score rated pairs with a saved model. Unseen users and movies get zero bias and factors."""
    reader = pairs.sparkSession.read
    user_factors = reader.parquet(f"{model_dir}/users").toDF(
        "user_id", "user_bias", "user_factors"
    )
    with_factors = lookup(pairs, user_factors, "user_id", how="left")
    with_factors = lookup(
        with_factors,
        reader.parquet(f"{model_dir}/movies"),
        "movie_id",
        how="left",
        skew_like=pairs,
    )
    effects = (
        F.col("user_bias"),
        F.col("bias"),
        dot(F.col("user_factors"), F.col("factors")),
    )
    global_mean = reader.parquet(f"{model_dir}/mean").scalar()
    return build_predictions(with_factors, sum(map(F.zeroifnull, effects), global_mean))


def evaluate_factorization(ratings: DataFrame, folder: str) -> DataFrame:
    """Train on 90% of user-movie pairs and write `model`, held-out `predictions` and `metrics`."""
    training, held_out = split(
        materialize(average_rating_pairs(ratings)), 10, "user_id", "movie_id"
    )
    Factorization().fit(training, f"{folder}/model")
    predictions = write_table(
        predict_ratings(held_out, f"{folder}/model"), f"{folder}/predictions"
    )
    write_table(
        compute_prediction_rmse(predictions, mean_rating(training)), f"{folder}/metrics"
    )
    return predictions
