"""Simple linear regression with a fixed-threshold Huber loss. MLlib only supports Huber loss with a fitted scale."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from grainsight.runtime import materialize

# Each iteration tries steps ranging from the Newton step (0), which is exact once the outliers are known,
# to the iteratively reweighted least squares step (1), which converges slowly but always reduces the loss.
_DAMPING_FACTORS = (0.0, 1e-6, 1e-4, 1e-3, 0.01, 0.1, 1.0)
_TOLERANCE = 1e-11
_MAX_PASSES = 200


class _LineEvaluation(NamedTuple):
    line: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return np.linalg.lstsq(
            self.inlier_curvature + damping * self.outlier_curvature, self.descent
        )[0]

    def is_minimum(self) -> bool:
        return np.abs(self.step(1.0)).max() <= _TOLERANCE * (
            1 + np.abs(self.line).max()
        )


def fit_huber_line(points: DataFrame, threshold: float) -> DataFrame:
    """Regress ``y`` on ``x`` and return one row with the ``points`` count, ``intercept``, ``slope`` and ``loss``.

    The loss is half the squared residual up to ``threshold`` and linear beyond it. With fewer than two
    distinct ``x`` values the fit is undefined, and the intercept, slope and loss are null.
    """
    points = materialize(points.select("x", "y"))
    intercept, slope = (
        lit(value).cast("double") for value in _minimize_loss(points, float(threshold))
    )
    residuals_df = points.select(
        (col("y") - intercept - slope * col("x")).alias("error")
    )
    return residuals_df.agg(
        expr("count(*) AS points"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        expr(f"sum({_huber_loss_sql(float(threshold))}) AS loss"),
    )


def _minimize_loss(
    points: DataFrame, threshold: float
) -> tuple[float | None, float | None]:
    has_variance, mean_x, std_x, mean_y, ols_slope = points.selectExpr(
        "min(x) < max(x)",
        "avg(x)",
        "stddev_pop(x)",
        "avg(y)",
        "try_divide(covar_pop(x, y), var_pop(x))",
    ).first()
    if not has_variance:
        return None, None
    scaled_df = points.selectExpr(f"(x - {mean_x!r}D) / {std_x!r}D AS x", "y")

    best, candidates = None, [np.array([mean_y, ols_slope * std_x])]
    for _ in range(_MAX_PASSES):
        trial = min(
            _evaluate_lines(scaled_df, candidates, threshold),
            key=lambda fit: (not fit.is_minimum(), fit.loss),
        )
        stalled = best is not None and trial.loss >= best.loss
        best = trial
        if stalled or best.is_minimum():
            scaled_intercept, scaled_slope = map(float, best.line)
            return (
                scaled_intercept - scaled_slope * mean_x / std_x,
                scaled_slope / std_x,
            )
        candidates = [best.line + best.step(damping) for damping in _DAMPING_FACTORS]
    raise ArithmeticError(f"The robust line did not settle in {_MAX_PASSES} passes.")


def _evaluate_lines(
    points: DataFrame, lines: list[np.ndarray], threshold: float
) -> list[_LineEvaluation]:
    """Compute the loss, negative gradient and curvature for each candidate line in a single pass over the data."""
    residuals_sql = ", ".join(
        f"y - {float(intercept)!r}D - {float(slope)!r}D * x"
        for intercept, slope in lines
    )
    moments_sql = "array(sum({0}), sum({0} * x), sum({0} * x), sum({0} * x * x))".format
    sums_df = (
        points.selectExpr("x", f"posexplode(array({residuals_sql})) AS (line, error)")
        .selectExpr(
            "*", f"{threshold!r}D / greatest(abs(error), {threshold!r}D) AS weight"
        )
        .groupBy("line")
        .agg(
            expr(f"sum({_huber_loss_sql(threshold)})"),
            expr("array(sum(weight * error), sum(weight * error * x))"),
            expr(moments_sql("if(weight = 1, 1D, 0D)")),
            expr(moments_sql("if(weight = 1, 0D, weight)")),
        )
    )
    return [
        _LineEvaluation(
            lines[i],
            loss,
            np.array(descent),
            np.reshape(inliers, (2, 2)),
            np.reshape(outliers, (2, 2)),
        )
        for i, loss, descent, inliers, outliers in sorted(sums_df.collect())
    ]


def _huber_loss_sql(threshold: float) -> str:
    return f"if(abs(error) <= {threshold!r}D, error * error / 2, {threshold!r}D * (abs(error) - {threshold / 2!r}D))"
