"""Two-way fixed effects: least-squares fit of ``value = area effect + year effect`` on an unbalanced panel.

Given the year effects, an area's effect is its mean residual. Substituting that leaves one equation
per year, regardless of the number of areas. A single aggregation builds these equations, so the fit
is exact and needs no iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.datasets.indicators import average_duplicates, year_values_sql
from grainsight.functions.arithmetic import snap_to_zero
from grainsight.operators.reshape import find_year_columns
from grainsight.runtime import materialize

_ROW_MEAN_SQL = "aggregate({}, 0D, (total, cell) -> total + coalesce(cell, 0D)) / observed_years".format


def fit_panel(series_df: DataFrame) -> DataFrame:
    """Fit one wide-format series and return ``iso_code``, ``year``, ``observed`` and ``fitted``.

    Each area gets rows only for the years in its connected component, where observed cells link areas to
    years. Fitted values for other years are not identifiable.
    """
    years = list(find_year_columns(series_df, "indicator_wide"))
    areas = materialize(
        average_duplicates(series_df, ["iso_code"])
        .selectExpr("iso_code", f"{year_values_sql(series_df)} AS cells")
        .selectExpr("*", "size(array_compact(cells)) AS observed_years")
    ).filter("observed_years > 0")
    effects, anchors = _solve_year_effects(*_build_normal_equations(areas, len(years)))

    effects_sql = f"array({', '.join(f'{float(effect)!r}D' for effect in effects)})"
    anchors_sql = f"array({', '.join(map(str, anchors))})"
    return (
        areas.selectExpr(
            "iso_code",
            "cells",
            f"{_ROW_MEAN_SQL(f'zip_with(cells, {effects_sql}, (cell, effect) -> cell - effect)')} AS area_effect",
            f"array_min(zip_with(cells, {anchors_sql}, (cell, anchor) -> if(cell IS NULL, NULL, anchor))) AS anchor",
        )
        .selectExpr("*", "posexplode(cells) AS (place, observed)")
        .filter(f"{anchors_sql}[place] = anchor")
        .selectExpr(
            "iso_code",
            f"array({', '.join(map(str, years))})[place] AS year",
            "observed",
            f"area_effect + {effects_sql}[place] AS fitted",
        )
        .withColumns({name: snap_to_zero(name) for name in ("observed", "fitted")})
    )


def _build_normal_equations(
    areas: DataFrame, num_years: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations for the year effects, with the area effects eliminated."""
    overlaps_sql = ", ".join(
        f"sum(if(cells[{year_idx}] IS NULL, 0D, 1 / observed_years))"
        for year_idx in range(num_years)
    )
    year_stats = (
        areas.selectExpr("*", f"{_ROW_MEAN_SQL('cells')} AS area_mean")
        .selectExpr("*", "posexplode(cells) AS (place, value)")
        .filter("value IS NOT NULL")
        .groupBy("place")
        .agg(
            expr("count(*)"),
            expr("sum(value - area_mean)"),
            expr(f"array({overlaps_sql})"),
        )
    )
    matrix = np.zeros((num_years, num_years))
    rhs = np.zeros(num_years)
    for year_idx, count, deviation, overlap in year_stats.collect():
        matrix[year_idx] -= overlap
        matrix[year_idx, year_idx] += count
        rhs[year_idx] = deviation
    return matrix, rhs


def _solve_year_effects(
    matrix: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each year's effect and anchor: the first year of its connected component, whose effect is fixed at 0."""
    num_years = len(rhs)
    reachable = np.linalg.matrix_power(
        (matrix != 0) | np.eye(num_years, dtype=bool), num_years
    )
    anchors = reachable.argmax(axis=1)
    is_free = anchors != np.arange(num_years)
    effects = np.zeros(num_years)
    effects[is_free] = np.linalg.solve(matrix[np.ix_(is_free, is_free)], rhs[is_free])
    return effects, anchors
