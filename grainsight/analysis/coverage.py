"""Completeness metrics for indicator series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.datasets.indicators import AREA_SERIES_KEY, SERIES_KEY
from grainsight.functions.arithmetic import percent_of
from grainsight.functions.names import column, quoted, quote_identifiers
from grainsight.operators.filters import drop_missing
from grainsight.operators.joins import lookup
from grainsight.operators.reshape import find_year_columns


def compute_country_coverage(
    wide: DataFrame, countries: DataFrame, stale_before: int
) -> DataFrame:
    """Count the countries and country-years with data in each series, and report data freshness."""
    year_columns = find_year_columns(wide, "indicator_wide")
    non_null_years_sql = ", ".join(
        f"if(count({quoted(name)}) > 0, {year}, NULL)"
        for year, name in year_columns.items()
    )
    # Non-country areas are grouped under a null iso3, so series with no countries still appear in the result.
    per_country = (
        lookup(wide, countries.selectExpr("iso3 AS iso_code", "iso3"), ["iso_code"])
        .groupBy(*SERIES_KEY, "iso3")
        .agg(
            expr(
                f"filter(array({non_null_years_sql}), year -> year IS NOT NULL AND iso3 IS NOT NULL) AS years"
            )
        )
        .selectExpr(
            *SERIES_KEY,
            "size(years) AS filled_cells",
            "array_max(years) AS latest_year",
        )
    )
    per_series = per_country.groupBy(*SERIES_KEY).agg(
        expr("count(latest_year) AS countries"),
        expr("sum(filled_cells) AS filled_cells"),
        expr("max(latest_year) AS latest_year"),
        expr(f"count_if(latest_year < {int(stale_before)}) AS stale_countries"),
    )
    total_cells = countries.selectExpr(f"count(*) * {len(year_columns)}").scalar()
    fill_share = percent_of("filled_cells", total_cells).alias("fill_share")
    return per_series.select(
        *SERIES_KEY,
        "countries",
        "filled_cells",
        fill_share,
        "latest_year",
        "stale_countries",
    )


def compute_map_coverage(wide: DataFrame, shapes: DataFrame) -> DataFrame:
    """For each series, count map shapes with data, shapes without data, and areas with no matching shape."""
    shape_codes = drop_missing(shapes, "iso_code").selectExpr(
        "iso_code", "true AS has_shape"
    )
    first_non_null_sql = f"coalesce({quote_identifiers(find_year_columns(wide, 'indicator_wide').values())})"
    areas = wide.selectExpr(
        *SERIES_KEY, f"if({first_non_null_sql} IS NULL, NULL, iso_code) AS iso_code"
    ).dropDuplicates(AREA_SERIES_KEY)
    counts = (
        lookup(areas, shape_codes, ["iso_code"])
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(has_shape) AS mapped"),
            expr("count(iso_code) - count(has_shape) AS lost_areas"),
        )
    )
    blank_shapes = shape_codes.selectExpr("count(*)").scalar() - column("mapped")
    return counts.select(
        *SERIES_KEY, "mapped", blank_shapes.alias("blank_shapes"), "lost_areas"
    )
