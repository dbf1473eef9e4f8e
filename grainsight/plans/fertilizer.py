"""Jobs for fertilizer use, trade and import dependence."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis import revisions, trade
from grainsight.datasets import fertilizer, places
from grainsight.datasets.fertilizer import POTASH, YEARS
from grainsight.operators.batches import split_by_range
from grainsight.operators.countries import NOT_FOUND, convert_code
from grainsight.operators.filters import filter_not_equal
from grainsight.operators.joins import attach_geometry
from grainsight.runtime import folder_or_new
from grainsight.sources.inputs import read_input
from grainsight.sources.keyed_table import KeyedTable
from grainsight.sources.sinks import report_rejects, write_csv
from grainsight.sources.tables import read_table, write_table

MAP_OUTPUT = "potash_map"


def fertilizer_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Collection[int] = YEARS,
    landed: str | None = None,
) -> DataFrame:
    """Average use, trade and production over ``years`` for each area and fertilizer, and add country attributes."""
    facts_df = read_input(spark, data_dir, "fertilizer_facts", landed)
    return fertilizer.compute_balance(
        facts_df, read_table(spark, data_dir, "countries"), years
    )


def import_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Collection[int] = YEARS,
    fertilizers: Collection[str] | None = None,
    landed: str | None = None,
) -> DataFrame:
    """Compute each area's net imports as a percentage of agricultural use for ``fertilizers`` (default: all)."""
    return fertilizer.import_dependence(
        read_input(spark, data_dir, "fertilizer_facts", landed), years, fertilizers
    )


def dependence_map(
    spark: SparkSession,
    data_dir: str,
    *,
    item: str = POTASH,
    years: Collection[int] = YEARS,
    landed: str | None = None,
    landed_shapes: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each map geometry to its country's import dependence for ``item`` and write ``potash_map``."""
    countries_df = read_table(spark, data_dir, "countries")
    outlines_df = places.extract_map_outlines(
        read_input(spark, data_dir, "map_shapes", landed_shapes)
    )
    country_attributes = {"country": "name_short"}
    shapes_df = convert_code(
        outlines_df,
        countries_df,
        "iso_code",
        country_attributes,
        match_on=["iso3"],
        fallback=NOT_FOUND,
    )
    area_dependence_df = import_dependence(
        spark, data_dir, years=years, fertilizers=[item], landed=landed
    )
    country_dependence_df = places.with_area_country(
        area_dependence_df, countries_df, {"iso_code": "iso3"}
    ).select("iso_code", "dependence")
    report_df = attach_geometry(
        filter_not_equal(country_dependence_df, "iso_code", NOT_FOUND), shapes_df
    )
    write_csv(report_df, f"{folder_or_new(spark, output_dir)}/{MAP_OUTPUT}")
    return report_df


def dependence_trend(
    spark: SparkSession, data_dir: str, *, window_years: int = 3
) -> DataFrame:
    """Compute import dependence over a rolling window of ``window_years`` for each area and fertilizer."""
    return trade.compute_rolling_import_dependence(
        read_table(spark, data_dir, "fertilizer_facts"), window_years
    )


def continent_import_dependence(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = YEARS
) -> DataFrame:
    """Aggregate import dependence by continent and count the areas that are fully dependent on imports."""
    facts_df = read_table(spark, data_dir, "fertilizer_facts")
    return trade.compute_continent_import_dependence(
        facts_df, read_table(spark, data_dir, "countries"), years
    )


def exporter_concentration(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = YEARS
) -> DataFrame:
    """Compute each fertilizer's export concentration across countries (Herfindahl-Hirschman index)."""
    facts_df = read_table(spark, data_dir, "fertilizer_facts")
    return trade.compute_export_concentration(
        facts_df, read_table(spark, data_dir, "countries"), years
    )


def fertilizer_distinct_coverage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products each area reports, per year and across ``all`` years.

    The yearly HyperLogLog sketches are persisted as ``product_sketches``, so that
    :func:`grainsight.analysis.trade.estimate_distinct_products` can estimate any other range of
    years without rereading the facts.
    """
    sketches_df = trade.product_sketches(
        read_table(spark, data_dir, "fertilizer_facts")
    )
    persisted_df = write_table(
        sketches_df, f"{folder_or_new(spark, output_dir)}/product_sketches"
    )
    yearly_df = persisted_df.selectExpr(
        "area",
        "string(year) AS period",
        "row_count",
        "hll_sketch_estimate(sketch) AS products",
    )
    return yearly_df.unionByName(
        trade.estimate_distinct_products(persisted_df).selectExpr(
            "*", "'all' AS period"
        )
    )


def fertilizer_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert the facts into a persisted table in ``batches`` by fetch time and return the latest version per key.

    Facts with a null key column are reported as rejects.
    """
    state_dir = folder_or_new(spark, state_dir)
    facts_df = read_table(spark, data_dir, "fertilizer_facts")
    versions_df = revisions.to_fertilizer_versions(facts_df)
    report_rejects(
        revisions.get_null_key_fertilizer_facts(facts_df), state_dir, "fertilizer_facts"
    )
    path = f"{state_dir}/fertilizer_current"
    table = KeyedTable(
        spark,
        path,
        versions_df.schema,
        revisions.FERTILIZER_KEY,
        revisions.merge_fertilizer,
    )
    for batch_df in split_by_range(versions_df, "fetched_at", batches):
        table.upsert(batch_df)
    return table.read()
