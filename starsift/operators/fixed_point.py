"""Fixed-point iteration on a distributed vector, with Anderson acceleration to reduce passes."""

import logging
from collections.abc import Callable
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import dot
from starsift.sources.workspace import RollingTable, materialize

log = logging.getLogger(__name__)

_HISTORY_SIZE = 12
_CHECKPOINT_INTERVAL = 4


class NotConvergedError(RuntimeError):
    """The tolerance was not met in the allowed number of iterations."""


def fixed_point(
    step: Callable[[DataFrame], DataFrame],
    initial_df: DataFrame,
    key: str,
    tolerance: float,
    max_iterations: int = 300,
) -> DataFrame:
    """Solve `x = step(x)` for a contraction `step` on `(key, value)` DataFrames.

    Each iterate is the weighted combination of recent results that minimises their residual
    (Anderson, 1965), which needs far fewer passes than plain iteration. The history stays
    distributed; only its dot products are collected to the driver. Stops when no value changes by
    more than `tolerance`, which is relative for magnitudes above 1 and absolute otherwise.
    """
    empty_history = F.array().cast("array<double>")
    state = initial_df.select(
        key, "value", empty_history.alias("results"), empty_history.alias("residuals")
    )
    gram = np.zeros((0, 0))
    with _StateHistory(key) as states:
        for iteration in range(1, max_iterations + 1):
            state = states.advance(iteration, state, step(state.select(key, "value")))
            max_change, dot_products = _compute_residual_stats(
                state, min(iteration, _HISTORY_SIZE)
            )
            states.release(keep=state)
            log.debug("iteration %d moved values by up to %.2e", iteration, max_change)
            if max_change <= tolerance:
                return materialize(
                    state.select(key, F.col("results")[0].alias("value"))
                )
            if not np.isfinite(dot_products).all():
                raise NotConvergedError("the values have left the range of a double")
            gram = _extend_gram(gram, dot_products)
            state = state.withColumn(
                "value", dot(F.col("results"), F.lit(_solve_mixing_weights(gram)))
            )
    raise NotConvergedError(
        f"no fixed point within {tolerance} after {max_iterations} iterations"
    )


class _StateHistory:
    """Cache and checkpoint the iteration state.

    The history is much larger than a step's result, so most steps write only their result and join
    it to the cached history without shuffling the history. The full state is checkpointed every few
    steps to limit recomputation if the cache is lost.
    """

    def __init__(self, key: str):
        self._key = key
        self._tables = [RollingTable() for _ in range(_CHECKPOINT_INTERVAL)]
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def advance(
        self, iteration: int, state: DataFrame, step_output: DataFrame
    ) -> DataFrame:
        """Return the next state, with `step_output` added to its history."""
        table_index = iteration % _CHECKPOINT_INTERVAL
        results = step_output.select(self._key, F.col("value").alias("result"))
        if not table_index:
            return self._tables[table_index].advance(
                _prepend_to_history(state, results, self._key)
            )
        results = self._tables[table_index].advance(results)
        self._cached.append(_prepend_to_history(state, results, self._key).persist())
        return self._cached[-1]

    def release(self, keep: DataFrame | None = None) -> None:
        """Unpersist all cached states except `keep`."""
        for state in self._cached:
            if state is not keep:
                state.unpersist()
        self._cached = [state for state in self._cached if state is keep]


def _prepend_to_history(state: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Prepend a step's `result` and its residual against the current iterate to the history."""
    latest = {"results": F.col("result"), "residuals": F.col("result") - F.col("value")}
    histories = (
        F.slice(F.array_prepend(n, v), 1, _HISTORY_SIZE).alias(n)
        for n, v in latest.items()
    )
    return state.join(results, key).select(key, *histories)


def _compute_residual_stats(
    state: DataFrame, history_size: int
) -> tuple[float, list[float]]:
    """Return the latest step's maximum change and its residual's dot product with each residual."""
    max_change, *dot_products = state.selectExpr(
        "max(abs(residuals[0]) / greatest(abs(results[0]), 1))",
        *(f"sum(residuals[0] * get(residuals, {lag}))" for lag in range(_HISTORY_SIZE)),
    ).first()
    return max_change or 0.0, dot_products[:history_size]


def _extend_gram(gram: np.ndarray, dot_products: list[float]) -> np.ndarray:
    n_retained = len(dot_products) - 1
    extended = np.pad(gram[:n_retained, :n_retained], (1, 0))
    extended[0, :] = extended[:, 0] = dot_products
    return extended


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the combined residual."""
    scale = 1 / np.sqrt(np.diag(gram))
    conditioned = gram * np.outer(scale, scale) + 1e-12 * np.eye(len(gram))
    weights = scale * np.linalg.solve(conditioned, scale)
    return weights / weights.sum()
