"""Stunting and undernourishment jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from grainsight.analysis import indicators as analysis
from grainsight.datasets import indicators, outlook, places
from grainsight.datasets import undernourishment as hunger
from grainsight.datasets.indicators import (
    MAIN_DATABASE,
    POPULATION,
    SERIES_KEY,
    STUNTING,
    SUB_SAHARAN_AFRICA,
)
from grainsight.operators.countries import convert_code, filter_countries
from grainsight.operators.joins import attach_geometry, lookup
from grainsight.plans.indicators import RANKING_SIZE
from grainsight.runtime import folder_or_new, materialize, run_concurrently
from grainsight.sources.inputs import read_input
from grainsight.sources.schemas import UNDERNOURISHMENT_CSV
from grainsight.sources.sinks import (
    read_csv_output,
    report_rejects,
    write_csv,
    write_partitioned_csv,
)
from grainsight.sources.tables import read_table

RANKING_OUTPUT = "stunting_top_countries_bar"


def stunting_panel(
    spark: SparkSession, data_dir: str, *, landed: str | None = None
) -> DataFrame:
    """Return all non-null stunting rates by area and year."""
    wide = read_input(
        spark, data_dir, "indicator_wide", landed, db=MAIN_DATABASE, series=STUNTING
    )
    return indicators.unpivot_non_null_values(
        indicators.filter_series(wide), ["iso_code", "country_name"]
    )


def stunting_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    db: int = MAIN_DATABASE,
    series: str = STUNTING,
    count: int = RANKING_SIZE,
    benchmark: str = SUB_SAHARAN_AFRICA,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the top countries by latest stunting rate and append the regional benchmark.

    Writes ``stunting_top_countries_bar`` in rank order. An unknown series raises before any output is overwritten.
    """
    wide = read_input(spark, data_dir, "indicator_wide", landed, db=db, series=series)
    series_wide = indicators.require_series(wide, series, db)
    ranking = indicators.rank_countries(
        series_wide, read_table(spark, data_dir, "countries"), count, benchmark
    )
    report = materialize(
        ranking.selectExpr("position", "iso_code", "country_name", "year", "value")
    )
    write_csv(
        report.orderBy("position"),
        f"{folder_or_new(spark, output_dir)}/{RANKING_OUTPUT}",
    )
    return report


def stunting_map(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    landed_shapes: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each map shape to its latest stunting rate. Writes ``stunting_map``."""
    wide = read_input(
        spark, data_dir, "indicator_wide", landed, db=MAIN_DATABASE, series=STUNTING
    )
    geometries = materialize(
        places.extract_map_outlines(
            read_input(spark, data_dir, "map_shapes", landed_shapes)
        )
    )
    matched = lookup(
        indicators.filter_series(wide),
        geometries.select("iso_code"),
        ["iso_code"],
        "left_semi",
    )
    report = attach_geometry(
        indicators.get_latest_values(matched).drop(*SERIES_KEY), geometries
    )
    write_csv(report, f"{folder_or_new(spark, output_dir)}/stunting_map")
    return report


def stunting_vs_gdp(
    spark: SparkSession,
    data_dir: str,
    *,
    highlight: str = "Africa",
    output_dir: str | None = None,
) -> DataFrame:
    """Join each country's latest stunting rate to its GDP per capita. Writes ``stunting_vs_gdppc``.

    ``continent`` is null unless it equals ``highlight``, so the chart shows all other continents in grey.
    """
    countries = read_table(spark, data_dir, "countries")
    stunting_wide = filter_countries(
        indicators.filter_series(read_table(spark, data_dir, "indicator_wide")),
        countries,
    )
    outlook_wide = filter_countries(
        read_table(spark, data_dir, "outlook_wide"), countries, "iso"
    )
    with_gdp = outlook.add_gdp(
        indicators.get_latest_values(stunting_wide).drop(*SERIES_KEY), outlook_wide
    )
    with_continent = convert_code(
        with_gdp, countries, "iso_code", {"continent": "continent"}, match_on=["iso3"]
    )
    highlighted = with_continent.withColumn(
        "continent", when(col("continent") == highlight, highlight)
    )
    report = materialize(highlighted.filter("gdp_per_capita IS NOT NULL"))
    write_csv(report, f"{folder_or_new(spark, output_dir)}/stunting_vs_gdppc")
    return report


def stunting_correlates(
    spark: SparkSession,
    data_dir: str,
    *,
    db: int = MAIN_DATABASE,
    series: str = STUNTING,
) -> DataFrame:
    """Correlate stunting with every other series across areas and years. Raises if ``series`` is unknown."""
    wide = read_table(spark, data_dir, "indicator_wide")
    indicators.require_series(wide, series, db)
    return analysis.compute_series_correlations(wide, series, db)


def district_stunting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up district stunting rates to country, continent and world level, weighted by population."""
    wide, countries = (
        read_table(spark, data_dir, name) for name in ("indicator_wide", "countries")
    )
    rollup = analysis.roll_up_districts(
        wide, countries, STUNTING, POPULATION, MAIN_DATABASE
    )
    return rollup.withColumnRenamed("rate", "stunting")


def undernourishment(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return cleaned undernourishment facts with parsed and raw values. Invalid rows are reported as rejects."""
    facts = read_input(spark, data_dir, "undernourishment_facts", landed)
    report_rejects(
        hunger.get_invalid_facts(facts),
        folder_or_new(spark, output_dir),
        "undernourishment_facts",
    )
    return hunger.clean_facts(facts)


def pair_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the undernourishment rate and headcount on area and year."""
    return hunger.join_rate_and_headcount(
        hunger.clean_facts(read_table(spark, data_dir, "undernourishment_facts"))
    )


def undernourishment_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str = "World",
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the yearly undernourishment rate and headcount for ``area``. Writes ``undernourishment_world``."""
    output_dir = folder_or_new(spark, output_dir)
    facts = hunger.filter_area(
        read_input(spark, data_dir, "undernourishment_facts", landed), area
    )
    report, _ = run_concurrently(
        spark,
        lambda: hunger.join_rate_and_headcount(hunger.clean_facts(facts)),
        lambda: report_rejects(
            hunger.get_invalid_facts(facts), output_dir, "undernourishment_trend"
        ),
    )
    write_csv(report, f"{output_dir}/undernourishment_world", order_by=["year"])
    return report


def csv_fanout_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the facts to ``undernourishment_by_item`` as CSV partitioned by item, then read them back."""
    path = f"{folder_or_new(spark, output_dir)}/undernourishment_by_item"
    facts = read_table(spark, data_dir, "undernourishment_facts").select(
        *hunger.FACT_COLUMNS, "unit", "note"
    )
    write_partitioned_csv(facts, path, "item")
    return read_csv_output(spark, path, UNDERNOURISHMENT_CSV)
