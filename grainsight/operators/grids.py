"""Extract tables from spreadsheet grids.

A grid has one row per sheet row: ``path``, ``sheet``, ``row_idx`` (0-based, including blank rows) and
``cells``. Each sheet has its own header, so headers are joined to data rows by sheet.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    count_if,
    expr,
    get,
    lit,
    transform,
    when,
)

from grainsight.functions.names import quoted
from grainsight.functions.text import recode
from grainsight.operators.columns import with_column_no_pushdown, select_strict
from grainsight.operators.filters import filter_values
from grainsight.operators.joins import lookup

SHEET_KEYS = ("path", "sheet")
GRID_COLUMNS = (*SHEET_KEYS, "row_idx", "cells")


def filter_sheets(
    grid: DataFrame, sheet_names: Collection[str] | str | None
) -> DataFrame:
    """Keep rows from the named sheets across all workbooks."""
    return filter_values(
        select_strict(grid, GRID_COLUMNS, "sheet_rows"), "sheet", sheet_names
    )


def select_cells_by_position(
    grid: DataFrame, positions: Mapping[str, int], first_data_row: int
) -> DataFrame:
    """Return data rows with one string column per entry in ``positions``, where column A is position 0."""
    cell_exprs = (
        f"get(cells, {int(position)}) AS {quoted(name)}"
        for name, position in positions.items()
    )
    return _data_rows(grid, first_data_row).selectExpr(
        *SHEET_KEYS, "row_idx", *cell_exprs
    )


def promote_header(
    grid: DataFrame, headings: Mapping[str, str], header_row: int, first_data_row: int
) -> DataFrame:
    """Return data rows with the first cell as ``label`` and one string column per entry in ``headings``.

    Each value comes from the first column in the row's sheet whose heading matches exactly, and is
    null if there is no match.
    """
    positions = transform(
        _string_array_literal(headings.values()),
        lambda heading: array_position("cells", heading),
    )
    headers_df = _header_rows(grid, header_row).select(
        *SHEET_KEYS, positions.alias("_places")
    )
    cell_exprs = (
        f"get(cells, int(_places[{i}]) - 1) AS {quoted(name)}"
        for i, name in enumerate(headings)
    )
    joined_df = lookup(_data_rows(grid, first_data_row), headers_df, SHEET_KEYS)
    return joined_df.selectExpr(
        *SHEET_KEYS, "row_idx", "get(cells, 0) AS label", *cell_exprs
    )


def unpivot_by_header(
    grid: DataFrame,
    header_row: int,
    first_data_row: int,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot each data row's ``cells`` into one ``heading`` and ``cell`` row per column.

    Column A and columns without a heading are excluded. If headings are duplicated after applying
    ``renames``, the first column is used. Sheets without the header row produce no rows.
    """
    renamed_headings = transform(
        "cells", lambda cell, i: when(i > 0, recode(cell, renames or {}))
    )
    heading_positions = expr(
        """transform(array_distinct(filter(cells, heading -> heading != '')),
                     heading -> (heading, int(array_position(cells, heading)) - 1))"""
    )
    headers_df = _header_rows(grid, header_row).withColumn("cells", renamed_headings)
    headers_df = with_column_no_pushdown(
        headers_df, "_columns", heading_positions
    ).select(*SHEET_KEYS, "_columns")
    return (
        lookup(_data_rows(grid, first_data_row), headers_df, SHEET_KEYS, "inner")
        .selectExpr("* EXCEPT (_columns)", "inline(_columns) AS (heading, _place)")
        .selectExpr("* EXCEPT (cells, _place)", "get(cells, _place) AS cell")
    )


def find_sheets_missing_headers(
    grid: DataFrame, headings: Sequence[str], header_row: int
) -> DataFrame:
    """Return sheets whose header row lacks any of ``headings``, listing the absent ones in ``missing``."""
    required_headings = _string_array_literal(headings)
    is_header = expr(f"row_idx = {int(header_row)}")
    match_counts = array(
        *(
            count_if(is_header & array_contains("cells", heading))
            for heading in headings
        )
    )
    sheets_df = grid.groupBy(*SHEET_KEYS).agg(match_counts.alias("_found"))
    missing_headings = F.filter(required_headings, lambda _, i: get("_found", i) == 0)
    return sheets_df.select(*SHEET_KEYS, missing_headings.alias("missing")).filter(
        "size(missing) > 0"
    )


def find_sheets_with_wrong_width(grid: DataFrame, width: int) -> DataFrame:
    """Return sheets whose widest row doesn't have ``width`` cells, with the actual count in a ``width`` column."""
    return (
        grid.groupBy(*SHEET_KEYS)
        .agg(expr("max(size(cells)) AS width"))
        .filter(f"width != {int(width)}")
    )


def _header_rows(grid: DataFrame, header_row: int) -> DataFrame:
    return grid.filter(f"row_idx = {int(header_row)}")


def _data_rows(grid: DataFrame, first_data_row: int) -> DataFrame:
    return grid.filter(f"row_idx >= {int(first_data_row)}")


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")
