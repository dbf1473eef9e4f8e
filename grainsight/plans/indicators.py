"""Jobs that process all development indicator series."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis import coverage, trends
from grainsight.analysis import indicators as analysis
from grainsight.datasets import indicators, outlook, places
from grainsight.datasets.indicators import (
    ID_COLUMNS,
    MAIN_DATABASE,
    SERIES_KEY,
    SUB_SAHARAN_AFRICA,
)
from grainsight.operators import countries
from grainsight.operators.columns import select_strict
from grainsight.runtime import folder_or_new, materialize
from grainsight.sources.inputs import read_input
from grainsight.sources.sinks import write_csv
from grainsight.sources.tables import read_table, write_table

RANKING_SIZE = 31
PANEL_TABLE = "indicator_panel"


def indicator_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Unpivot all wide extracts into the long-format ``indicator_panel`` table; see :func:`read_series`.

    Each file is sorted by series, so Parquet statistics allow data skipping when reading one series. Partitioning
    by series would either create thousands of small files or require a shuffle on a heavily skewed key.
    """
    wide = read_input(spark, data_dir, "indicator_wide", landed).sortWithinPartitions(
        *SERIES_KEY
    )
    return write_table(
        indicators.panel(wide), f"{folder_or_new(spark, output_dir)}/{PANEL_TABLE}"
    )


def read_series(
    spark: SparkSession, output_dir: str, series: str, db: int = MAIN_DATABASE
) -> DataFrame:
    """Read one series from the table written by :func:`indicator_panel`. Raises if the series is missing."""
    return indicators.require_series(
        spark.read.parquet(f"{output_dir}/{PANEL_TABLE}"), series, db
    )


def latest_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value per series and area, keeping ties from restated rows."""
    return indicators.get_latest_values(read_table(spark, data_dir, "indicator_wide"))


def top_k_per_series(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = RANKING_SIZE,
    benchmark: str = SUB_SAHARAN_AFRICA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the top countries per series and append the regional benchmark. Writes ``series_rankings``."""
    wide, country_dim = (
        read_table(spark, data_dir, name) for name in ("indicator_wide", "countries")
    )
    ranking = indicators.rank_countries(wide, country_dim, count, benchmark)
    columns = (
        *SERIES_KEY,
        "position",
        "iso_code",
        "country_name",
        "year",
        "value",
        "is_benchmark",
    )
    report = materialize(ranking.selectExpr(*columns))
    write_csv(
        report,
        f"{folder_or_new(spark, output_dir)}/series_rankings",
        order_by=[*SERIES_KEY, "position"],
    )
    return report


def filter_by_attribute(
    spark: SparkSession,
    data_dir: str,
    *,
    attribute: str = "continent",
    values: Collection[str] = ("Africa",),
) -> DataFrame:
    """Return the indicator values for countries whose ``attribute`` is in ``values``."""
    wide, country_dim = (
        read_table(spark, data_dir, name) for name in ("indicator_wide", "countries")
    )
    return indicators.unpivot_non_null_values(
        countries.filter_by_attribute(wide, country_dim, attribute, values)
    )


def add_gdp(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2022,
    min_year: int = outlook.MIN_YEAR,
    release: str = outlook.RELEASE,
) -> DataFrame:
    """Return each indicator row's value for ``year``, enriched with its area's latest GDP and GDP per capita.

    GDP is looked up between ``min_year`` and ``year``, so an earlier ``year`` needs an earlier ``min_year``.
    """
    if min_year > year:
        raise ValueError(
            f"min_year ({min_year}) lies after year ({year}), so no row could get a GDP."
        )
    year_values = _read_indicator_year(spark, data_dir, year)
    outlook_wide = read_table(spark, data_dir, "outlook_wide")
    measures = list(outlook.GDP_SUBJECTS)
    return outlook.add_gdp(
        year_values,
        outlook_wide,
        measures,
        release=release,
        target_year=year,
        min_year=min_year,
    )


def add_income_level(
    spark: SparkSession, data_dir: str, *, year: int = 2022
) -> DataFrame:
    """Return each indicator row's value for ``year``, enriched with its area's income group and bucket."""
    return places.add_income_level(
        _read_indicator_year(spark, data_dir, year),
        read_table(spark, data_dir, "income_groups"),
    )


def indicator_coverage(
    spark: SparkSession, data_dir: str, *, stale_before: int = 2018
) -> DataFrame:
    """Compute completeness and staleness metrics for each series across countries."""
    wide, country_dim = (
        read_table(spark, data_dir, name) for name in ("indicator_wide", "countries")
    )
    return coverage.compute_country_coverage(wide, country_dim, stale_before)


def map_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per series, the map shapes with no data and the areas with no matching shape."""
    geometries = places.extract_map_outlines(read_table(spark, data_dir, "map_shapes"))
    return coverage.compute_map_coverage(
        read_table(spark, data_dir, "indicator_wide"), geometries
    )


def indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per series and year, for chart axes and map colour breaks."""
    return analysis.compute_quantiles(
        read_table(spark, data_dir, "indicator_wide"),
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )


def indicator_by_income_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate indicator values by series, year and country income bucket."""
    wide, income_groups = (
        read_table(spark, data_dir, name)
        for name in ("indicator_wide", "income_groups")
    )
    return analysis.aggregate_by_income_bucket(wide, income_groups)


def indicator_gdp_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    release: str = outlook.RELEASE,
    max_age: int = 4,
) -> DataFrame:
    """Join each indicator value to its area's GDP per capita as of that value's year."""
    wide, outlook_wide = (
        read_table(spark, data_dir, name) for name in ("indicator_wide", "outlook_wide")
    )
    return analysis.join_gdp_as_of_year(wide, outlook_wide, release, max_age)


def indicator_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate or forward-fill the missing years of each series so areas can be compared in any year."""
    return analysis.fill_gaps(read_table(spark, data_dir, "indicator_wide"))


def indicator_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend slope per series and area."""
    return trends.compute_yearly_slopes(read_table(spark, data_dir, "indicator_wide"))


def _read_indicator_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    wide = read_table(spark, data_dir, "indicator_wide")
    return select_strict(
        wide, [*ID_COLUMNS, f"y{year}"], "indicator_wide"
    ).withColumnRenamed(f"y{year}", "value")
