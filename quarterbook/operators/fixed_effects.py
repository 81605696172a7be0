"""Two-way fixed effects least squares for panels with many units and few periods.

Each unit's effect is its mean residual, so only the period effects need to be solved for, using
conjugate gradients. Each product with the normal matrix is one Spark pass over the units. The
matrix is never materialized, and only vectors with one value per period are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.execution import cached, create_small_dataframe

TOLERANCE = 1e-7


def fit_period_effects(observations: DataFrame) -> DataFrame:
    """Fit ``y`` as a ``unit`` effect plus a ``period`` effect, weighting all rows equally.

    ``period`` is an integer calendar index, such as a quarter index, which bounds both the rows
    per unit and the vector length. Effects are relative to the base period: the one with the most
    rows, or the earliest on a tie. Periods not connected to the base through shared units are not
    identifiable and are omitted. Returns ``period``, ``n_rows`` and ``effect``.
    """
    by_unit = (
        observations.groupBy("unit", "period")
        .agg(F.count("*").alias("n"), F.sum("y").alias("y"))
        .groupBy("unit")
        .agg(
            F.collect_list(F.struct("period", "n", "y")).alias("cells"),
            F.sum("n").alias("unit_rows"),
            (F.sum("y") / F.sum("n")).alias("unit_mean"),
        )
    )
    schema = "period int, n_rows bigint, effect double"
    with cached(by_unit.drop("unit")) as units:
        return create_small_dataframe(observations.sparkSession, _fit(units), schema)


def _fit(units: DataFrame) -> list[tuple[int, int, float]]:
    totals = (
        units.select("unit_mean", F.inline("cells"))
        .groupBy("period")
        .agg(F.sum("n"), F.sum(F.col("y") - F.col("n") * F.col("unit_mean")))
        .collect()
    )
    if not totals:
        return []
    periods, row_counts, residuals = map(np.array, zip(*sorted(totals)))
    base_index = row_counts.argmax()
    connected = np.isin(
        periods, _reachable_periods(units, int(periods[base_index]), len(periods))
    )

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        return _within_unit_sums(units, periods, effects)

    effects = _conjugate_gradients(
        apply_normal_matrix, residuals * connected, row_counts
    )
    relative_effects = effects - effects[base_index]
    return list(
        zip(
            periods[connected].tolist(),
            row_counts[connected].tolist(),
            relative_effects[connected].tolist(),
        )
    )


def _reachable_periods(units: DataFrame, base_period: int, n_periods: int) -> list[int]:
    """Find periods connected to ``base_period`` through shared units by breadth-first search."""
    reachable = [base_period]
    while len(reachable) < n_periods:
        connected_units = units.filter(
            F.arrays_overlap("cells.period", _array_literal(reachable, "int"))
        )
        expanded = (
            connected_units.select(F.explode("cells.period")).distinct().collect()
        )
        if len(expanded) == len(reachable):
            break
        reachable = [period for (period,) in expanded]
    return reachable


def _within_unit_sums(
    units: DataFrame, periods: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Demean each row's period effect within its unit, then sum by period."""
    first_period = int(periods[0])
    dense_effects = np.zeros(periods[-1] - first_period + 1)
    dense_effects[periods - first_period] = effects
    effects_array = _array_literal(dense_effects.tolist(), "double")

    def get_effect(period: Column) -> Column:
        return effects_array[period - first_period]

    total = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["n"] * get_effect(cell["period"]),
    )
    sums = (
        units.select("cells", (total / F.col("unit_rows")).alias("mean_effect"))
        .select("mean_effect", F.inline("cells"))
        .groupBy("period")
        .agg(F.sum(F.col("n") * (get_effect(F.col("period")) - F.col("mean_effect"))))
        .collect()
    )
    return np.array([value for _, value in sorted(sums)])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, iterating until each period's mean residual is within tolerance."""
    solution, residual = np.zeros_like(rhs), rhs
    direction, rho_prev = np.zeros_like(rhs), 1.0
    for _ in range(10 * len(rhs) + 10):
        mean_residual = residual / row_counts
        if np.abs(mean_residual).max() <= TOLERANCE:
            return solution
        rho = residual @ mean_residual
        direction = mean_residual + rho / rho_prev * direction
        product = matvec(direction)
        alpha = rho / (direction @ product)
        solution = solution + alpha * direction
        residual = residual - alpha * product
        rho_prev = rho
    raise ArithmeticError("the period effects did not converge")


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from one JSON string, much faster than one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
