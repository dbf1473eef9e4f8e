"""Infer each sheet's table layout from its content and validate it against the layout its reader expects.

A *numeric row* has a label in the sheet's first non-empty column, followed mostly by numbers or
missing-value markers. A *text row* has mostly other text in those cells. The header is the first text row
above the numeric rows that fills more than half of the table's width. This skips title rows and selects the
header ahead of any unit or code rows. In a sheet with few numeric rows, the data rows are the multi-cell rows
below the header; if the header leaves the first column blank for row labels, only labelled rows count.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, expr, size, when

from grainsight.datasets import commodities, places, spending
from grainsight.functions.names import column
from grainsight.functions.numbers import PLAIN_DECIMAL_PATTERN
from grainsight.operators.grids import SHEET_KEYS
from grainsight.operators.joins import lookup
from grainsight.runtime import materialize

_MIN_NUMERIC_RATIO = 0.2


class ExpectedLayout(NamedTuple):
    """The layout a reader expects for one type of sheet."""

    sheet_pattern: str
    first_data_row: int
    header_row: int | None = None
    headings: tuple[str, ...] = ()
    width: int | None = None
    reads_column_a: bool = True


EXPECTED_LAYOUTS = (
    ExpectedLayout(
        commodities.PRICES_SHEET,
        commodities.PRICES_FIRST_DATA_ROW,
        commodities.PRICES_HEADER_ROW,
    ),
    ExpectedLayout(
        commodities.INDICES_SHEET,
        commodities.INDICES_FIRST_DATA_ROW,
        width=len(commodities.INDICES) + 1,
    ),
    ExpectedLayout(
        "[0-9]{4}",
        spending.HEADER_ROW + 1,
        spending.HEADER_ROW,
        tuple(spending.HEADINGS.values()),
    ),
    ExpectedLayout(
        places.ECONOMIES_SHEET,
        1,
        0,
        tuple(places.ECONOMY_HEADINGS.values()),
        reads_column_a=False,
    ),
)


def detect_layouts(grid: DataFrame) -> DataFrame:
    """Detect each sheet's ``header_row``, ``headings``, ``first_data_row``, ``last_data_row`` and ``data_rows``.

    ``width`` is the number of columns up to and including the last non-empty one. ``first_column`` is the
    zero-based index of the first non-empty column.
    """
    row_profiles = materialize(_profile_rows(grid))
    sheet_stats = row_profiles.groupBy(*SHEET_KEYS).agg(
        expr("min(first_filled) AS first_column"),
        expr("min(if(has_figures, struct(first_filled, row_idx), NULL)) AS leftmost"),
        expr("max(filled) AS most_filled"),
        expr(
            f"count_if(has_figures) >= {_MIN_NUMERIC_RATIO} * count_if(filled > 1) AS is_numeric"
        ),
    )
    classified_rows = (
        lookup(row_profiles, sheet_stats, SHEET_KEYS)
        .selectExpr(
            "*",
            "has_figures AND first_filled = first_column AS is_figures",
            "if(is_numeric AND leftmost.first_filled = first_column, leftmost.row_idx, NULL) AS first_figures",
            "2 * (filled - int(first_filled <=> first_column)) >= greatest(most_filled, 1) AS is_full",
        )
        .selectExpr(
            "*", "is_full AND coalesce(row_idx < first_figures, true) AS is_full_text"
        )
    )
    header_expr = expr("min(struct(row_idx, labels, first_filled)) AS header")
    headers = (
        classified_rows.filter("is_full_text").groupBy(*SHEET_KEYS).agg(header_expr)
    )
    is_text_data_row = "filled > 1 AND row_idx > header.row_idx AND first_column IN (first_filled, header.first_filled)"
    return (
        lookup(classified_rows, headers, SHEET_KEYS)
        .selectExpr(
            "*",
            f"if(if(first_figures IS NULL, {is_text_data_row}, is_figures), row_idx, NULL) AS data_row",
        )
        .groupBy(
            *SHEET_KEYS,
            expr("header.row_idx AS header_row"),
            expr("header.labels AS headings"),
        )
        .agg(
            expr("min(data_row) AS first_data_row"),
            expr("max(data_row) AS last_data_row"),
            expr("count(data_row) AS data_rows"),
            expr("max(width) AS width"),
            expr("min(first_column) AS first_column"),
        )
    )


def check_layouts(
    layouts: DataFrame, expected_layouts: tuple[ExpectedLayout, ...] = EXPECTED_LAYOUTS
) -> DataFrame:
    """Add a ``status`` column: ``ok``, the first failed layout check, or ``not_read`` if no reader uses the sheet.

    A sheet that has data but whose name only partially matches an expected pattern gets ``sheet_renamed``.
    """
    sheet_name = column("sheet")
    statuses = (
        when(
            sheet_name.rlike(rf"\A(?:{expected.sheet_pattern})\z"),
            _layout_status_expr(expected),
        )
        for expected in expected_layouts
    )
    is_partial_match = sheet_name.rlike(
        "(?i)" + "|".join(expected.sheet_pattern for expected in expected_layouts)
    )
    fallback_status = when(
        is_partial_match & expr("data_rows > 0"), "sheet_renamed"
    ).otherwise("not_read")
    return layouts.withColumn("status", coalesce(*statuses, fallback_status))


def _profile_rows(grid: DataFrame) -> DataFrame:
    numeric_cells = F.filter(
        "values",
        lambda cell, i: (i > 0) & (cell.rlike(PLAIN_DECIMAL_PATTERN) | (cell == "..")),
    )
    return (
        grid.selectExpr(
            "*",
            "array_compact(transform(cells, (cell, i) -> if(trim(cell) != '', i, NULL))) AS places",
        )
        .selectExpr(
            "*", "transform(places, i -> cells[i]) AS values", "size(places) AS filled"
        )
        .withColumn(
            "has_figures", 2 * size(numeric_cells) >= expr("greatest(filled - 1, 1)")
        )
        .selectExpr(
            *SHEET_KEYS,
            "row_idx",
            "filled",
            "has_figures",
            "array_min(places) AS first_filled",
            "coalesce(array_max(places) + 1, 0) AS width",
            "if(has_figures AND array_min(places) = 0, NULL, cells) AS labels",
        )
    )


def _layout_status_expr(expected: ExpectedLayout) -> Column:
    status = when(expr("data_rows = 0"), "no_data")
    if expected.reads_column_a:
        status = status.when(expr("first_column > 0"), "columns_shifted")
    if expected.header_row is not None:
        status = status.when(
            expr(f"header_row IS DISTINCT FROM {expected.header_row}"), "header_moved"
        )
    status = status.when(
        expr(f"first_data_row < {expected.first_data_row}"), "data_starts_early"
    )
    for heading in expected.headings:
        status = status.when(
            array_position("headings", heading) == 0, "heading_missing"
        )
    if expected.width is not None:
        status = status.when(expr(f"width != {expected.width}"), "width_changed")
    return status.otherwise("ok")
