"""Country reference data: income groups, map shapes and publisher-specific name aliases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grainsight.functions.text import bucket_categories, recode
from grainsight.operators.columns import select_strict
from grainsight.operators.countries import resolve_distinct_names
from grainsight.operators.filters import drop_missing, filter_values
from grainsight.operators.grids import (
    SHEET_KEYS,
    promote_header,
    find_sheets_missing_headers,
)
from grainsight.operators.joins import lookup
from grainsight.operators.latest import first_per_key, latest_per_key
from grainsight.runtime import materialize

# Maps area labels in the agricultural statistics to country names.
AREA_RENAMES = {"China, mainland": "China", "China, Taiwan Province of": "Taiwan"}

# The two buckets shown on charts and the income groups in each.
INCOME_BUCKETS = {
    "Low/lower middle income": ("Low income", "Lower middle income"),
    "High/higher middle income": ("High income", "Upper middle income"),
}

ECONOMIES_SHEET = "List of economies"
ECONOMY_HEADINGS = {"code": "Code", "income_group": "Income group"}

INCOME_COLUMNS = ("pos", "code", "income_group")
SHAPE_COLUMNS = ("pos", "geom", "iso_code")


def with_area_country(
    areas: DataFrame,
    countries: DataFrame,
    targets: Mapping[str, str],
    renames: Mapping[str, str] = AREA_RENAMES,
) -> DataFrame:
    """Add the country attributes in ``targets`` to a table with unique ``area`` labels."""
    normalized_areas = areas.withColumn("_name", recode("area", renames))
    return resolve_distinct_names(normalized_areas, countries, "_name", targets).drop(
        "_name", "match_count"
    )


def resolve_areas(
    summary: DataFrame,
    countries: DataFrame,
    targets: Mapping[str, str],
    renames: Mapping[str, str] = AREA_RENAMES,
) -> DataFrame:
    """Apply :func:`with_area_country` to aggregated facts in which ``area`` is not unique.

    The input is materialized so that it is computed only once.
    """
    summary = materialize(summary)
    return lookup(
        summary,
        with_area_country(
            summary.select("area").distinct(), countries, targets, renames
        ),
        ["area"],
    )


def parse_income_groups(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the classification rows that have an income group, and the sheets missing required headers."""
    sheets = filter_values(grid, "sheet", ECONOMIES_SHEET)
    invalid_sheets = find_sheets_missing_headers(
        sheets, list(ECONOMY_HEADINGS.values()), header_row=0
    )
    rows = promote_header(
        sheets, ECONOMY_HEADINGS, header_row=0, first_data_row=1
    ).filter("income_group != ''")
    valid_rows = lookup(
        rows, invalid_sheets.select(*SHEET_KEYS), SHEET_KEYS, "left_anti"
    )
    return (
        valid_rows.selectExpr(
            "path", "row_idx", "nullif(code, '') AS code", "income_group"
        ),
        invalid_sheets,
    )


def add_income_level(
    df: DataFrame, income_groups: DataFrame, code: str = "iso_code"
) -> DataFrame:
    """Add ``income_level`` and its two-category rollup ``income_level_agg``, preserving the row count.

    Duplicate codes resolve to the last entry with a non-null income group.
    """
    valid_groups = drop_missing(
        select_strict(income_groups, INCOME_COLUMNS, "income_groups"),
        "code",
        "income_group",
    )
    levels = (
        latest_per_key(valid_groups, ["code"], ["pos"])
        .drop("pos")
        .toDF(code, "income_level")
    )
    levels = levels.withColumn(
        "income_level_agg", bucket_categories("income_level", INCOME_BUCKETS)
    )
    return lookup(df, levels, [code])


def extract_map_outlines(map_shapes: DataFrame) -> DataFrame:
    """Return ``geom`` and ``iso_code`` for the first shape of each code, skipping the file's header row."""
    shapes = select_strict(map_shapes, SHAPE_COLUMNS, "map_shapes")
    data_rows = shapes.filter(col("pos") > shapes.selectExpr("min(pos)").scalar())
    return first_per_key(data_rows, ["iso_code"], ["pos"]).drop("pos")
