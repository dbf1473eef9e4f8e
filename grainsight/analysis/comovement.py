"""Cluster commodities whose prices are correlated within a market.

Commodity pairs are never materialized as rows. A market's series are hash-partitioned into tiles.
Each task correlates two tiles using matrix multiplication and returns only the connected
components, which a second step merges. A typical market fits in one tile; a market with many
commodities is distributed across many tasks.
"""

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.analysis.prices import SERIES_KEY, with_returns
from grainsight.datasets.commodities import (
    PRICES_HEADER_ROW,
    PRICES_SHEET,
    extract_monthly_prices,
)
from grainsight.operators.grids import filter_sheets
from grainsight.operators.joins import lookup
from grainsight.runtime import portable

MAX_SERIES_PER_TILE = 256

# Variance below this fraction of the mean square is floating-point error, so the series is treated as constant.
_VARIANCE_TOLERANCE = 1e-12


def find_comovement_groups(
    grid: DataFrame,
    min_correlation: float,
    min_months: int,
    series_per_tile: int = MAX_SERIES_PER_TILE,
) -> DataFrame:
    """Return each market's commodities with the name and size of their comovement group.

    Two commodities share an edge if their monthly log returns have a correlation of at least
    ``min_correlation`` over at least ``min_months`` overlapping months. Each group is a connected
    component of this graph, labelled with its lexicographically smallest commodity name.
    """

    @portable
    def find_partial_components(table: pa.Table) -> pa.Table:
        names = table["commodity"].to_pylist()
        src_indices, dst_indices = np.nonzero(
            np.triu(
                _build_adjacency_matrix(
                    _build_returns_matrix(table), min_correlation, min_months
                ),
                1,
            )
        )
        return _label_connected_components(
            table["path"][0],
            names,
            ((names[i], names[j]) for i, j in zip(src_indices, dst_indices)),
        )

    @portable
    def merge_components(table: pa.Table) -> pa.Table:
        names = table["commodity"].to_pylist()
        return _label_connected_components(
            table["path"][0], names, zip(names, table["group_name"].to_pylist())
        )

    series = (
        with_returns(extract_monthly_prices(grid))
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                "collect_list(if(log_return IS NULL, NULL, struct(month_no, log_return))) AS returns"
            )
        )
    )
    tile_counts = (
        filter_sheets(grid, PRICES_SHEET)
        .filter(f"row_idx = {PRICES_HEADER_ROW}")
        .selectExpr("path", f"ceil(size(cells) / {int(series_per_tile)}) AS tiles")
    )
    schema = "path string, commodity string, group_name string, group_size int"
    return (
        lookup(series, tile_counts, ["path"], "inner")
        .selectExpr(
            "*",
            "pmod(hash(commodity), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            *SERIES_KEY,
            "returns",
            "least(own, other) AS low_tile",
            "greatest(own, other) AS high_tile",
        )
        .groupBy("path", "low_tile", "high_tile")
        .applyInArrow(find_partial_components, schema)
        .groupBy("path")
        .applyInArrow(merge_components, schema)
    )


def _build_returns_matrix(table: pa.Table) -> np.ndarray:
    """Build a series-by-month matrix of log returns, with NaN for missing values."""
    returns = table["returns"].combine_chunks()
    month_numbers, values = (field.to_numpy() for field in returns.flatten().flatten())
    months, col_indices = np.unique(month_numbers, return_inverse=True)
    matrix = np.full((len(table), len(months)), np.nan)
    matrix[returns.value_parent_indices().to_numpy(), col_indices] = values
    return matrix


def _build_adjacency_matrix(
    returns: np.ndarray, min_correlation: float, min_months: int
) -> np.ndarray:
    """Build a boolean adjacency matrix of correlated series.

    Entry ``[i, j]`` of each intermediate sum covers only the months present in both series.
    """
    valid_mask = (~np.isnan(returns)).astype(float)
    values = np.nan_to_num(returns)
    month_counts = valid_mask @ valid_mask.T
    sums = values @ valid_mask.T
    sum_squares = values**2 @ valid_mask.T
    variance = month_counts * sum_squares - sums**2
    has_variance = variance > _VARIANCE_TOLERANCE * month_counts * sum_squares
    covariance = month_counts * (values @ values.T) - sums * sums.T
    is_correlated = covariance >= min_correlation * np.sqrt(
        np.abs(variance * variance.T)
    )
    return (month_counts >= min_months) & has_variance & has_variance.T & is_correlated


def _label_connected_components(
    path: pa.Scalar, names: Iterable[str], edges: Iterable[tuple[str, str]]
) -> pa.Table:
    """Label connected components using union-find, with each component's smallest name as its root."""
    parent = {name: name for name in names}

    def find_root(name: str) -> str:
        while parent[name] != name:
            parent[name] = parent[parent[name]]
            name = parent[name]
        return name

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    roots = [find_root(name) for name in parent]
    component_sizes = Counter(roots)
    return pa.table(
        {
            "path": pa.repeat(path, len(roots)),
            "commodity": list(parent),
            "group_name": roots,
            "group_size": pa.array(
                [component_sizes[name] for name in roots], pa.int32()
            ),
        }
    )
