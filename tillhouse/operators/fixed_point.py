"""Fixed-point solver for ``value = base + weights x value`` over a graph, as used for random walks."""

import logging
from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

from tillhouse.operators.joins import fits_broadcast
from tillhouse.session import cached, materialize

log = logging.getLogger(__name__)

STEPS_PER_PASS = 4
HISTORY_PASSES = 8
TERMS_PER_TASK = 250_000

Step = Callable[[DataFrame], DataFrame]


class NotConverged(RuntimeError):
    """Raised when the values do not converge within the maximum number of passes."""


def solve_linear(
    bases: DataFrame,
    weights: DataFrame,
    tolerance: float = 1e-11,
    max_passes: int = 500,
) -> DataFrame:
    """Solve for each `node`'s `value`, defined as its `base` plus the weighted sum of its `source` nodes' values.

    `bases` has one row (node, base) per node, and `weights` has rows (node, source, weight). The update must be
    a contraction. Values and weights stay distributed: each step is a join and a partial aggregation.

    Each pass runs a few steps and writes the result to scratch space. The next pass starts from the combination
    of recent results that minimizes the residual (Anderson acceleration; Anderson, 1965), for which only the
    residuals' inner products are collected to the driver. This takes far fewer steps than plain fixed-point
    iteration, especially when walks are slow to terminate.
    """
    # Encode each base as a zero-weight self-loop, so a step needs only one join and one aggregation.
    self_loops = bases.selectExpr("node", "node AS source", "0D AS weight", "base")
    terms = materialize(
        self_loops.union(weights.selectExpr("node", "source", "weight", "0D AS base")),
        "terms",
    )
    initial_df = terms.groupBy("node").agg(F.sum("base").alias("value"))
    if not fits_broadcast(terms.sparkSession, initial_df.count()):
        return _iterate(
            initial_df, lambda values: _step(values, terms), tolerance, max_passes
        )

    # Broadcast the values and keep the terms partitioned by node, so no step needs a shuffle.
    with cached(
        terms.repartition(terms.count() // TERMS_PER_TASK + 1, "node")
    ) as terms_by_node:
        return _iterate(
            initial_df,
            lambda values: _step(broadcast(values), terms_by_node),
            tolerance,
            max_passes,
        )


def _step(values: DataFrame, terms: DataFrame) -> DataFrame:
    term = expr("base + weight * value")
    return (
        terms.join(values.toDF("source", "value"), "source")
        .groupBy("node")
        .agg(F.sum(term).alias("value"))
    )


def _iterate(
    state: DataFrame, step: Step, tolerance: float, max_passes: int
) -> DataFrame:
    recent_passes: list[int] = []
    for pass_id in range(max_passes):
        recent_passes = [*recent_passes, pass_id][-HISTORY_PASSES:]
        state, max_residual, gram_matrix = _run_pass(state, step, recent_passes)
        if max_residual <= tolerance:
            log.info("converged after %d steps", (pass_id + 1) * STEPS_PER_PASS)
            return state.select("node", col(f"result_{pass_id}").alias("value"))
        state = state.withColumn(
            "value", _anderson_extrapolate(recent_passes, gram_matrix)
        )
    raise NotConverged(
        f"values still change by {max_residual:.3g} after {max_passes} passes"
    )


def _run_pass(
    state: DataFrame, step: Step, recent_passes: list[int]
) -> tuple[DataFrame, float, np.ndarray]:
    """Run one pass and add its result and residual to the state.

    Return the new state, the pass's maximum relative residual and the Gram matrix of the recent residuals.
    """
    values = state.select("node", "value")
    for _ in range(STEPS_PER_PASS):
        values = step(values)

    result = f"result_{recent_passes[-1]}"
    residual = f"change_{recent_passes[-1]}"
    next_state = state.join(values.toDF("node", result), "node").withColumn(
        residual, col(result) - col("value")
    )
    relative_residual = col(residual) / greatest(F.abs(result), lit(1.0))
    pairs = list(combinations_with_replacement(range(len(recent_passes)), 2))
    residuals = [col(f"change_{pass_id}") for pass_id in recent_passes]
    observation = Observation()
    next_state = next_state.observe(
        observation,
        F.max(F.abs(relative_residual)).alias("largest"),
        *(
            F.sum(residuals[i] * residuals[j]).alias(f"product_{i}_{j}")
            for i, j in pairs
        ),
    )
    history_cols = (
        f"{prefix}_{pass_id}"
        for pass_id in recent_passes
        for prefix in ("result", "change")
    )
    state = materialize(next_state.select("node", *history_cols), "values")

    metrics = observation.get
    gram_matrix = np.zeros((len(recent_passes), len(recent_passes)))
    for i, j in pairs:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"product_{i}_{j}"] or 0.0
    return state, metrics["largest"] or 0.0, gram_matrix


def _anderson_extrapolate(recent_passes: list[int], gram_matrix: np.ndarray) -> Column:
    """Combine recent results using the coefficients that sum to 1 and minimize the combined residual's norm."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    coeffs = np.linalg.solve(cosines, 1 / norms) / norms
    coeffs /= coeffs.sum()
    return reduce(
        add,
        (
            col(f"result_{pass_id}") * float(coeff)
            for pass_id, coeff in zip(recent_passes, coeffs)
        ),
    )
