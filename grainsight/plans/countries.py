"""Jobs for country name resolution, code conversion and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grainsight.datasets import indicators, outlook, phase_feed, places
from grainsight.operators import countries
from grainsight.operators.filters import drop_missing
from grainsight.operators.joins import lookup
from grainsight.operators.reshape import union_all
from grainsight.sources.tables import read_table

_ATTRIBUTES = {"iso_code": "iso3", "name_short": "name_short", "continent": "continent"}
_NAME_COLUMNS = {"undernourishment_facts": "area", "fertilizer_facts": "area"}
_CODE_COLUMNS = {"phase_records": "country", "indicator_wide": "iso_code"}


def resolve_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text area name to a country. ``match_count`` identifies unmatched and ambiguous names."""
    names_df = _count_distinct_values(spark, data_dir, _NAME_COLUMNS, "name")
    resolved_df = countries.resolve_distinct_names(
        names_df, read_table(spark, data_dir, "countries"), "name", _ATTRIBUTES
    )
    return resolved_df.selectExpr("name", *_ATTRIBUTES, "match_count", "row_count")


def name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest country name for each area name that matches no pattern, for manual review."""
    countries_df = read_table(spark, data_dir, "countries")
    names_df = _count_distinct_values(spark, data_dir, _NAME_COLUMNS, "name")
    unmatched_df = countries.match_names(names_df, countries_df, "name").filter(
        "size(matches) = 0"
    )
    suggestions_df = countries.suggest_country(unmatched_df, countries_df, "name")
    return suggestions_df.selectExpr(
        "name", "suggested_iso", "suggested_name", "distance"
    )


def convert_code(
    spark: SparkSession, data_dir: str, *, fallback: str | None = None
) -> DataFrame:
    """Map each code in use to its country. Unknown codes map to ``fallback`` if given, or else pass through."""
    codes_df = _count_distinct_values(spark, data_dir, _CODE_COLUMNS, "code")
    countries_df = read_table(spark, data_dir, "countries")
    converted_df = countries.convert_code(
        codes_df, countries_df, "code", _ATTRIBUTES, fallback=fallback
    )
    return converted_df.selectExpr("code", *_ATTRIBUTES, "row_count")


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest stunting rate, GDP per capita, income group and population in crisis."""
    countries_df = read_table(spark, data_dir, "countries")
    # Filter out districts and zones at the scan, so that every join input ends up with one row per country.
    indicator_wide_df = countries.filter_countries(
        indicators.filter_series(read_table(spark, data_dir, "indicator_wide")),
        countries_df,
    )
    outlook_wide_df = countries.filter_countries(
        read_table(spark, data_dir, "outlook_wide"), countries_df, "iso"
    )
    records_df = phase_feed.flatten(read_table(spark, data_dir, "phase_records"))
    records_df = lookup(
        records_df,
        countries_df.selectExpr("iso2 AS country", "iso3 AS iso_code"),
        ["country"],
        "inner",
    )

    stunting_df = indicators.compute_latest_means(indicator_wide_df, ["iso_code"]).toDF(
        "iso_code", "stunting_year", "stunting"
    )
    crisis_df = phase_feed.keep_latest(
        records_df.selectExpr("iso_code", "phase_3plus", *phase_feed.RECENCY_COLUMNS),
        "iso_code",
    )
    return (
        countries_df.selectExpr(
            "iso3 AS iso_code", "name_short AS country", "continent"
        )
        .transform(lookup, stunting_df, ["iso_code"])
        .transform(outlook.add_gdp, outlook_wide_df)
        .transform(
            places.add_income_level, read_table(spark, data_dir, "income_groups")
        )
        .transform(lookup, crisis_df.select("iso_code", "phase_3plus"), ["iso_code"])
        .drop("income_level_agg")
    )


def _count_distinct_values(
    spark: SparkSession, data_dir: str, columns: dict[str, str], name: str
) -> DataFrame:
    """Return each distinct non-null value and its ``row_count`` across ``columns``, a table-to-column mapping."""
    values_df = union_all(
        read_table(spark, data_dir, table_name).select(source_column).toDF(name)
        for table_name, source_column in columns.items()
    )
    return (
        drop_missing(values_df, name).groupBy(name).agg(expr("count(*) AS row_count"))
    )
