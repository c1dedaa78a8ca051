"""Least absolute deviations (LAD) linear regression, which is robust to outliers.

The solver uses a cutting-plane method. The loss is convex in the intercept and slope, so a line's loss and subgradient,
both plain sums over the rows, rule out a half-plane of lines. Each iteration evaluates a few lines in one aggregation
and clips the polygon of lines that could still be significantly better. The search stops when the polygon is empty,
which proves that the best line is optimal within tolerance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

# Relative optimality gap: the fitted loss exceeds the minimum by at most this fraction.
_RELATIVE_GAP = 2e-4
_CORNERS_PER_STEP, _MAX_STEPS = 8, 100

# A loss this small relative to the magnitude of y is treated as an exact fit.
_FLOAT_TOLERANCE = 1e-14


class LineModel(NamedTuple):
    """A fitted line with its mean absolute training error."""

    slope: float
    intercept: float
    mae: float

    def at(self, x: Column) -> Column:
        """Return the predicted value at `x`."""
        return x * self.slope + self.intercept


def _compute_loss_and_subgradient(points: DataFrame, lines: np.ndarray) -> np.ndarray:
    """Compute the mean absolute error and its subgradient for each (intercept, slope) row in `lines`."""
    residuals = (
        f"({intercept!r}D + {slope!r}D * x - y)" for intercept, slope in lines.tolist()
    )
    agg_exprs = (
        f"avg({term})"
        for r in residuals
        for term in (f"abs{r}", f"signum{r}", f"signum{r} * x")
    )
    return np.reshape(points.selectExpr(*agg_exprs).first(), (-1, 3))


def _clip_polygon(polygon: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Clip a convex polygon to the region where a linear function is negative, given its `values` at the vertices."""
    vertices = []
    for start, end, start_value, end_value in zip(
        polygon, np.roll(polygon, -1, axis=0), values, np.roll(values, -1)
    ):
        if start_value < 0:
            vertices.append(start)
        if (start_value < 0) != (end_value < 0):
            vertices.append(
                start + (end - start) * start_value / (start_value - end_value)
            )
    return np.reshape(vertices, (-1, 2))


def fit_lad_regression(df: DataFrame, x: str, y: str) -> LineModel | None:
    """Fit the line that minimises mean absolute error over finite points.

    Return None if there are fewer than two distinct x values.
    """
    points = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y")
    x_min, x_max, x_mean, x_variance, y_scale, *least_squares = points.selectExpr(
        "min(x)",
        "max(x)",
        "avg(x)",
        "var_pop(x)",
        "avg(abs(y))",
        "avg(y)",
        "regr_slope(y, x)",
    ).first()
    if x_min == x_max:
        return None
    points = points.selectExpr(f"x - ({x_mean!r}D) AS x", "y")
    lines = np.array([least_squares])
    evaluations = _compute_loss_and_subgradient(points, lines)

    # On average over the points, any better line lies within twice the initial loss of the initial line. This bounds
    # the intercept, and also the slope, since the mean absolute deviation of x is at least variance / range.
    half_widths = (
        2 * evaluations[0, 0] * np.array([1, 2 * (x_max - x_min) / x_variance])
    )
    polygon = lines[0] + half_widths * np.array([[-1, -1], [1, -1], [1, 1], [-1, 1]])
    for _ in range(_MAX_STEPS):
        best_index = evaluations[:, 0].argmin()
        target_loss = (
            evaluations[best_index, 0] / (1 + _RELATIVE_GAP)
            - _FLOAT_TOLERANCE * y_scale
        )
        for line, (loss, *subgradient) in zip(lines, evaluations):
            polygon = _clip_polygon(
                polygon, loss + (polygon - line) @ subgradient - target_loss
            )
        if target_loss <= 0 or not len(polygon):
            intercept, slope = lines[best_index].tolist()
            return LineModel(
                slope, intercept - slope * x_mean, evaluations[best_index, 0].item()
            )
        centre = polygon.mean(axis=0)
        candidates = np.vstack(
            [centre, centre + (polygon[:_CORNERS_PER_STEP] - centre) / 3]
        )
        lines = np.vstack([lines, candidates])
        evaluations = np.vstack(
            [evaluations, _compute_loss_and_subgradient(points, candidates)]
        )
    raise ArithmeticError(f"no best line of {y} on {x} was found in {_MAX_STEPS} steps")
