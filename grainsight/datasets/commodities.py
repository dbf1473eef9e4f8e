"""Commodity market workbooks, each with a sheet of monthly prices and one of monthly indices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from grainsight.functions.dates import month_number, parse_period_code
from grainsight.functions.names import snake_case
from grainsight.functions.numbers import parse_decimal
from grainsight.operators.columns import with_column_no_pushdown
from grainsight.operators.filters import filter_positive
from grainsight.operators.grids import (
    select_cells_by_position,
    filter_sheets,
    promote_header,
    unpivot_by_header,
)

PRICES_SHEET = "Monthly Prices"
PRICES_HEADER_ROW = 4
PRICES_FIRST_DATA_ROW = 7

INDICES_SHEET = "Monthly Indices"
INDICES_FIRST_DATA_ROW = 10

# Maps each benchmark grade to the commodity it represents.
COMMODITY_RENAMES = {"Wheat, US HRW": "Wheat", "Rice, Thai 5%": "Rice"}

# Maps published index names to column names, in sheet order after the month code column.
INDICES = {
    "Energy": "energy",
    "Non-energy": "non_energy",
    "Agriculture": "agriculture",
    "Beverages": "beverages",
    "Food": "food",
    "Oils & Meals": "oils_meals",
    "Grains": "grains",
    "Other Food": "other_food",
    "Raw Materials": "raw_materials",
    "Timber": "timber",
    "Other Raw Mat.": "other_raw_mat",
    "Fertilizers": "fertilizers",
    "Metals & Minerals": "metals_minerals",
    "Base Metals (ex. iron ore)": "base_metals",
    "Precious Metals": "precious_metals",
}


def unpivot_price_sheets(
    grid: DataFrame,
    header_row: int = PRICES_HEADER_ROW,
    first_data_row: int = PRICES_FIRST_DATA_ROW,
    renames: Mapping[str, str] = COMMODITY_RENAMES,
) -> DataFrame:
    """Unpivot the price sheets to ``path``, ``row_idx``, ``commodity``, ``period`` and ``price``, one row per cell."""
    sheets = filter_sheets(grid, PRICES_SHEET).withColumn(
        "period", parse_period_code(get("cells", 0))
    )
    cells = unpivot_by_header(sheets, header_row, first_data_row, renames).filter(
        "period IS NOT NULL"
    )
    prices = with_column_no_pushdown(cells, "price", parse_decimal("cell"))
    return prices.selectExpr(
        "path", "row_idx", "heading AS commodity", "period", "price"
    )


def extract_monthly_prices(grid: DataFrame) -> DataFrame:
    """Return the last positive ``price`` per ``path``, ``commodity`` and ``period``.

    Commodities keep their source names and ``month_no`` is a sequential month index. Each series has at
    most one row per month regardless of sheet size, so it is safe to process a series in a single task.
    """
    positive_prices = filter_positive(unpivot_price_sheets(grid, renames={}), "price")
    prices = positive_prices.groupBy("path", "commodity", "period").agg(
        expr("max_by(price, row_idx) AS price")
    )
    return prices.withColumn("month_no", month_number("period"))


def get_price_columns(commodities: Sequence[str]) -> dict[str, str]:
    """Map each commodity's column name in :func:`build_price_table` to its trimmed label."""
    labels = list(dict.fromkeys(label.strip() for label in commodities))
    columns = {snake_case(label): label for label in labels}
    if len(columns) < len(labels):
        raise ValueError(
            f"These commodities don't give distinct column names: {labels}"
        )
    return columns


def build_price_table(grid: DataFrame, commodities: Sequence[str]) -> DataFrame:
    """Return ``path``, ``period`` and one price column per commodity, null for sheets that don't list it."""
    benchmark_grades = {
        commodity: grade for grade, commodity in COMMODITY_RENAMES.items()
    }
    headers = {
        name: benchmark_grades.get(label, label)
        for name, label in get_price_columns(commodities).items()
    }
    rows = promote_header(
        filter_sheets(grid, PRICES_SHEET),
        headers,
        PRICES_HEADER_ROW,
        PRICES_FIRST_DATA_ROW,
    )
    return _parse_monthly_rows(rows, list(headers)).drop("row_idx")


def build_index_table(
    grid: DataFrame, indices: Sequence[str] = tuple(INDICES)
) -> DataFrame:
    """Return ``path``, ``row_idx``, ``period`` and the requested indices. Unknown names raise ``ValueError``.

    The sheets have multi-row banners instead of a header row, so columns are selected by position.
    """
    unknown_indices = [label for label in indices if label not in INDICES]
    if unknown_indices:
        raise ValueError(
            f"Unknown price indices: {unknown_indices}. Choose from {list(INDICES)}."
        )
    positions = {INDICES[label]: list(INDICES).index(label) + 1 for label in indices}
    rows = select_cells_by_position(
        filter_sheets(grid, INDICES_SHEET),
        {"label": 0, **positions},
        INDICES_FIRST_DATA_ROW,
    )
    return _parse_monthly_rows(rows, list(positions))


def _parse_monthly_rows(rows: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    period = parse_period_code("label").alias("period")
    parsed_values = (parse_decimal(name).alias(name) for name in value_columns)
    return rows.select("path", "row_idx", period, *parsed_values).filter(
        "period IS NOT NULL"
    )
