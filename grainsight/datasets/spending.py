"""Parse household spending workbooks, which have one sheet per year and one row per country or region."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from grainsight.functions.dates import cast_year
from grainsight.functions.numbers import parse_decimal
from grainsight.operators.aggregates import pooled_share
from grainsight.operators.countries import resolve_distinct_names
from grainsight.operators.grids import (
    filter_sheets,
    promote_header,
    find_sheets_missing_headers,
)

YEARS = (2018, 2019, 2020)
HEADER_ROW = 2

# Column names mapped to their source headers, which end in a footnote number.
HEADINGS = {
    "food_exp": "Expenditure on food2",
    "total_cons_exp": "Consumer expenditures3",
}


def filter_year_sheets(
    grid: DataFrame, years: Collection[int] | None = YEARS
) -> DataFrame:
    """Return the sheets for ``years``, or every sheet named after a year if ``years`` is ``None``."""
    if years is None:
        return filter_sheets(grid, None).filter(cast_year("sheet").isNotNull())
    return filter_sheets(grid, [str(year) for year in years])


def find_invalid_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that are missing either spending column."""
    return find_sheets_missing_headers(sheets, list(HEADINGS.values()), HEADER_ROW)


def extract_spending_rows(sheets: DataFrame) -> DataFrame:
    """Return ``year``, the raw ``country`` name and both spending amounts, dropping incomplete rows."""
    raw_df = promote_header(
        sheets, HEADINGS, HEADER_ROW, HEADER_ROW + 1
    ).withColumnRenamed("label", "country")
    amount_cols = (parse_decimal(name).alias(name) for name in HEADINGS)
    typed_df = raw_df.select(cast_year("sheet").alias("year"), "country", *amount_cols)
    return typed_df.filter(
        "country != '' AND food_exp IS NOT NULL AND total_cons_exp IS NOT NULL"
    )


def aggregate_by_raw_country_name(sheets: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum spending across sheets by raw country name and compute food's share of the total as ``avg_share``."""
    totals = pooled_share(
        extract_spending_rows(sheets), ["country"], "food_exp", "total_cons_exp"
    )
    resolved_df = resolve_distinct_names(
        totals, countries, "country", {"iso_code": "iso3", "continent": "continent"}
    )
    return resolved_df.selectExpr(
        "country", "iso_code", "continent", *HEADINGS, "avg_share"
    )
