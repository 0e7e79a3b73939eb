"""Entropy balancing: sampling rates that meet token targets with minimal distribution shift (Hainmueller, 2012).

Among all capped rates that meet the targets, those that minimise relative entropy have the form
``min(max_rate, exp(sum of the multipliers of the row's constraints))``. These Lagrange multipliers minimise a convex
dual function. Each Newton iteration runs one Spark aggregation to compute its value, gradient and sparse Hessian.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.models.linear_systems import solve_conjugate_gradient

_RELATIVE_TOLERANCE = 1e-9
_TOKEN_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
# The dual has zero curvature where a rate is capped. Adding a small amount keeps the Newton system solvable.
_CAPPED_CURVATURE = 1e-3
_MAX_STEP_SIZE = 20.0


@dataclass(frozen=True)
class _Dual:
    """The dual function evaluated at one point, with its Hessian in COO format (``rows``, ``columns``, ``curvature``)."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def balanced_rate(cells: DataFrame, targets: np.ndarray, max_rate: float) -> Column:
    """Return the per-cell sampling rate at which every constraint meets its target.

    Each cell has a ``size`` and an array of ``constraints``: the indexes of the ``targets`` it counts towards.
    Raises ``ValueError`` if the targets are infeasible.
    """
    # By weak duality, the dual cannot fall below this bound if the targets are feasible.
    lower_bound = min(0.0, 1 - math.log(max_rate)) * targets.sum() - 1
    multipliers = np.zeros(len(targets))
    dual = _evaluate_dual(cells, multipliers, targets, max_rate)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        if (
            np.abs(dual.gradient) <= _RELATIVE_TOLERANCE * targets + _TOKEN_TOLERANCE
        ).all():
            return _rate(_tilt(multipliers), max_rate)
        # Rates are exponential in the multipliers, so a step of log(1 + s) matches Newton's linear prediction for s.
        direction = _newton_direction(dual)
        direction *= step_size * min(1.0, _MAX_STEP_SIZE / np.abs(direction).max())
        direction *= min(
            1.0, (1 - 1 / _MAX_STEP_SIZE) / max(-direction.min(), _RELATIVE_TOLERANCE)
        )
        trial_multipliers = multipliers + np.log1p(direction)
        trial_dual = _evaluate_dual(cells, trial_multipliers, targets, max_rate)
        if trial_dual.value > dual.value + 1e-13 * abs(dual.value):
            step_size /= 4
            continue
        multipliers = trial_multipliers
        dual = trial_dual
        step_size = min(1.0, 2 * step_size)
        if dual.value < lower_bound:
            break
    raise ValueError(
        f"the targets cannot be met without taking documents more than {max_rate:g} times"
    )


def _tilt(multipliers: np.ndarray) -> Column:
    values = F.from_json(F.lit(json.dumps(multipliers.tolist())), "array<double>")
    return F.aggregate(
        "constraints",
        F.lit(0.0),
        lambda acc, constraint: acc + F.get(values, constraint),
    )


def _rate(tilt: Column, max_rate: float) -> Column:
    return F.least(F.exp(tilt), F.lit(float(max_rate)))


def _evaluate_dual(
    cells: DataFrame, multipliers: np.ndarray, targets: np.ndarray, max_rate: float
) -> _Dual:
    tilted_df = cells.withColumn("tilt", _tilt(multipliers))
    sampled_size = F.col("size") * _rate(F.col("tilt"), max_rate)
    excess_tilt = F.greatest(F.col("tilt") - math.log(max_rate), F.lit(0.0))
    entries_df = (
        tilted_df.withColumn("row", F.explode("constraints"))
        .withColumn("column", F.explode("constraints"))
        .groupBy("row", "column")
        .agg(
            F.sum(sampled_size * (1 + excess_tilt) / F.size("constraints")).alias(
                "value"
            ),
            F.sum(sampled_size).alias("taken"),
            F.sum(
                sampled_size * F.when(excess_tilt > 0, _CAPPED_CURVATURE).otherwise(1)
            ).alias("curvature"),
        )
    )
    table = entries_df.toArrow().sort_by(
        [("row", "ascending"), ("column", "ascending")]
    )
    rows, columns, value, sampled_size, curvature = (
        column.to_numpy() for column in table.columns
    )
    is_diagonal = rows == columns
    gradient = (
        np.bincount(rows[is_diagonal], sampled_size[is_diagonal], len(targets))
        - targets
    )
    return _Dual(
        value[is_diagonal].sum() - multipliers @ targets,
        gradient,
        rows,
        columns,
        curvature,
    )


def _newton_direction(dual: _Dual) -> np.ndarray:
    """Solve for the Newton direction. A small ridge term keeps the system solvable with redundant constraints."""
    size = len(dual.gradient)
    is_diagonal = dual.rows == dual.columns
    diagonal = (
        np.bincount(dual.rows[is_diagonal], dual.curvature[is_diagonal], size)
        + _RELATIVE_TOLERANCE
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(dual.rows, dual.curvature * vector[dual.columns], size)
            + 1e-8 * diagonal * vector
        )

    return solve_conjugate_gradient(matvec, diagonal, -dual.gradient, tolerance=1e-6)
