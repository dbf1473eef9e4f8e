"""Field-level diagnostics that show raw values alongside the parsed values used by the reports.

Use these jobs to find the cells that no longer parse after a publisher changes a format.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grainsight.datasets import (
    commodities,
    fertilizer,
    outlook,
    phase_feed,
    places,
    price_index,
)
from grainsight.datasets.downloads import select_dataset_files
from grainsight.functions import arithmetic, dates, numbers, text
from grainsight.functions.phases import (
    CRISIS_PHASES,
    PHASES,
    classify_source,
    flatten_phases,
)
from grainsight.operators.aggregates import pivot_elements
from grainsight.operators.columns import recode_values
from grainsight.operators.documents import parse_csv_lines
from grainsight.operators.filters import filter_values
from grainsight.operators.grids import filter_sheets, unpivot_by_header
from grainsight.operators.reshape import unpivot_years
from grainsight.runtime import folder_or_new
from grainsight.sources.sinks import report_rejects
from grainsight.sources.tables import read_table

# Numbers


def exact_hunger_values(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse hunger values strictly, keeping missing values as nulls and rejecting censored or non-numeric ones."""
    raw_values = _read_raw_hunger_values(spark, data_dir)
    is_invalid = numbers.is_invalid_number("value_text")
    report_rejects(
        raw_values.filter(is_invalid),
        folder_or_new(spark, output_dir),
        "inexact_hunger_values",
    )
    return raw_values.filter(~is_invalid).withColumn(
        "value", numbers.parse_number("value_text")
    )


def hunger_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hunger values as numbers, treating a censored value such as ``<2.5`` as 2.5."""
    return _read_raw_hunger_values(spark, data_dir).withColumn(
        "value", numbers.parse_censored("value_text")
    )


def outlook_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlook cell with its parsed value, which is null for non-numeric cells."""
    cells = unpivot_years(read_table(spark, data_dir, "outlook_wide"), ["row_id"])
    return cells.withColumnRenamed("value", "cell").withColumn(
        "value", numbers.parse_number_lenient("cell")
    )


def price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the price sheets, replacing the missing-quote sentinel ``..`` with null."""
    sheets = filter_sheets(
        read_table(spark, data_dir, "sheet_rows"), commodities.PRICES_SHEET
    )
    cells = unpivot_by_header(
        sheets, commodities.PRICES_HEADER_ROW, commodities.PRICES_FIRST_DATA_ROW
    )
    return cells.select(
        "path", "row_idx", "heading", text.sentinel_to_null("cell").alias("quote")
    )


def gdp_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's GDP values, both in billions as published and scaled to base units."""
    gdp_rows = filter_values(
        read_table(spark, data_dir, "outlook_wide"),
        "subject_code",
        outlook.GDP_SUBJECTS["gdp"],
    )
    return outlook.extract_observations(gdp_rows).withColumn(
        "gdp", arithmetic.scale_units("value", outlook.BILLION)
    )


# Labels


def hunger_facts_with_plain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hunger facts with the publisher's area labels normalized to common country names."""
    return recode_values(
        read_table(spark, data_dir, "undernourishment_facts"), places.AREA_RENAMES
    )


def area_income_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct area code in the indicator table with its income group and income bucket."""
    iso_codes = (
        read_table(spark, data_dir, "indicator_wide").select("iso_code").distinct()
    )
    return places.add_income_level(
        iso_codes, read_table(spark, data_dir, "income_groups")
    )


def analysis_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's title and the source inferred from it."""
    records = read_table(spark, data_dir, "phase_records")
    return records.select(
        "record_id", "title", classify_source("title").alias("source")
    )


# Dates


def sheet_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cell of each sheet row, with its parsed month if it is a period code such as ``2010M01``."""
    labels = read_table(spark, data_dir, "sheet_rows").selectExpr(
        "path", "sheet", "row_idx", "get(cells, 0) AS label"
    )
    return labels.withColumn("period", dates.parse_period_code("label"))


def price_index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first field of each data line in the index files, with its parsed date if valid."""
    files = select_dataset_files(
        read_table(spark, data_dir, "downloads"), price_index.FILES_DATASET
    )
    return parse_csv_lines(files, ["label"], price_index.TITLE_LINES + 1).withColumn(
        "date", dates.parse_iso_month("label")
    )


def analysis_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's end month as a raw string and as a parsed date."""
    records = read_table(spark, data_dir, "phase_records")
    return records.select(
        "record_id", "period_to", dates.parse_month_label("period_to").alias("to_date")
    )


def analysis_end_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's end month formatted as a chart label."""
    return analysis_ends(spark, data_dir).withColumn(
        "period_end", dates.format_month_label("to_date")
    )


def analysis_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last month in which each feed record is valid, including its grace period."""
    flat_records = phase_feed.flatten(read_table(spark, data_dir, "phase_records"))
    valid_until = dates.shift_month_start("to_date", phase_feed.grace_months())
    return flat_records.select(
        "record_id", "source", "to_date", valid_until.alias("valid_until")
    )


def hunger_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hunger fact's period, with an integer year if the period is a single year."""
    periods = read_table(spark, data_dir, "undernourishment_facts").selectExpr(
        "area", "item", "year AS period"
    )
    return periods.withColumn("year", dates.cast_year("period"))


# Phase counts


def phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population counts of the five phases for each feed record."""
    records = read_table(spark, data_dir, "phase_records")
    return records.withColumns(flatten_phases("phases")).select("record_id", *PHASES)


def people_in_crisis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's phase counts with the sum of phases 3 to 5."""
    return phase_counts(spark, data_dir).withColumn(
        "phase_3plus", arithmetic.sum_columns(*CRISIS_PHASES)
    )


# Intermediate steps of the import dependence calculation


def net_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean flows per area and fertilizer, with net imports (imports minus exports) floored at 0."""
    facts = fertilizer.filter_valid_facts(
        read_table(spark, data_dir, "fertilizer_facts")
    )
    flows = pivot_elements(facts, fertilizer.AREA_FERTILIZER_KEY, fertilizer.FLOWS)
    return flows.withColumn(
        "net_imports", arithmetic.net_floor_zero("import_quantity", "export_quantity")
    )


def import_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net imports as a percentage of agricultural use; null if a value is missing or use is zero."""
    return net_imports(spark, data_dir).withColumn(
        "share", arithmetic.percent_of("net_imports", "ag_use")
    )


def filled_import_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import shares with missing or non-finite values filled with zero."""
    return import_shares(spark, data_dir).withColumn(
        "filled_share", arithmetic.fill_non_finite("share")
    )


def capped_import_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled import shares with the published dependence value, which is capped at 100."""
    return filled_import_shares(spark, data_dir).withColumn(
        "dependence", arithmetic.cap_value("filled_share", 100.0)
    )


def _read_raw_hunger_values(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = read_table(spark, data_dir, "undernourishment_facts")
    return facts.select("area", "item", "year", col("value").alias("value_text"))
