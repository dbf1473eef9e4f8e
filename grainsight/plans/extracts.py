"""Jobs that apply a single report transformation to an entire source.

Use these to debug a published value by inspecting the intermediate data after one filter,
reshape or join.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from grainsight.datasets import (
    commodities,
    fertilizer,
    indicators,
    outlook,
    phase_exports,
    phase_feed,
    places,
    price_index,
    projections,
    spending,
    undernourishment,
)
from grainsight.functions.arithmetic import sum_columns
from grainsight.functions.phases import PHASES, RANKED_PHASES
from grainsight.operators.aggregates import (
    multi_year_mean,
    pivot_elements,
    pooled_share,
)
from grainsight.operators.columns import (
    drop_unnamed,
    lowercase_headers,
    rename_positional,
    select_existing,
    select_strict,
)
from grainsight.operators.countries import filter_countries
from grainsight.operators.documents import parse_csv_with_header
from grainsight.operators.filters import (
    drop_missing,
    filter_not_equal,
    filter_positive,
    filter_range,
    filter_values,
)
from grainsight.operators.grids import (
    select_cells_by_position,
    filter_sheets,
    promote_header,
)
from grainsight.operators.joins import attach_geometry
from grainsight.operators.latest import first_per_key
from grainsight.operators.ranking import (
    append_benchmark,
    sort_rows,
    top_k,
    top_k_per_group,
    top_k_per_measure,
)
from grainsight.operators.reshape import union_all, unpivot_years
from grainsight.runtime import folder_or_new
from grainsight.sources.sinks import read_csv_output, write_csv, write_partitioned_csv
from grainsight.sources.tables import read_table

# Column selection and parsing


def fertilizer_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five fertilizer fact columns that the reports require. Raise if any is missing."""
    return select_strict(
        read_table(spark, data_dir, "fertilizer_facts"),
        fertilizer.FACT_COLUMNS,
        "fertilizer_facts",
    )


def indicator_years(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = range(2020, 2025)
) -> DataFrame:
    """Select the indicator ID columns and the columns for ``years``, skipping any that do not exist yet."""
    requested_columns = [*indicators.ID_COLUMNS, *(f"y{year}" for year in years)]
    return select_existing(
        read_table(spark, data_dir, "indicator_wide"), requested_columns
    )


def outlook_with_panel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the outlook columns to match the long-format panel table."""
    return read_table(spark, data_dir, "outlook_wide").withColumnsRenamed(
        outlook.PANEL_COLUMN_RENAMES
    )


def outlook_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the outlook note and label columns that no report uses."""
    unused_columns = (
        "country_code",
        "country",
        "subject_notes",
        "series_notes",
        "estimates_start_after",
    )
    return read_table(spark, data_dir, "outlook_wide").drop(*unused_columns)


def index_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of the index sheets as strings, with column names assigned by position."""
    column_names = ["period", *commodities.INDICES.values()]
    sheets_df = filter_sheets(
        read_table(spark, data_dir, "sheet_rows"), commodities.INDICES_SHEET
    )
    cells_df = select_cells_by_position(
        sheets_df,
        {f"_c{i}": i for i in range(len(column_names))},
        commodities.INDICES_FIRST_DATA_ROW,
    )
    return rename_positional(cells_df, ["path", "sheet", "row_idx", *column_names])


def price_index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price index files into string columns using their own headers, dropping unnamed columns."""
    downloads_df = price_index.filter_successful_downloads(
        read_table(spark, data_dir, "downloads")
    ).select("download_id", "body")
    return drop_unnamed(parse_csv_with_header(downloads_df, price_index.TITLE_LINES))


def price_index_lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named columns of the price index files with the publisher's headers lowercased."""
    return lowercase_headers(price_index_columns(spark, data_dir))


def spending_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the two spending columns from each yearly sheet as strings, locating them by header name."""
    sheets_df = spending.filter_year_sheets(
        read_table(spark, data_dir, "sheet_rows"), years=None
    )
    return promote_header(
        sheets_df, spending.HEADINGS, spending.HEADER_ROW, spending.HEADER_ROW + 1
    )


def analysed_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population across all five phases for each feed record."""
    records_df = phase_feed.flatten(read_table(spark, data_dir, "phase_records"))
    return records_df.withColumn("analysed", sum_columns(*PHASES)).select(
        "record_id", "country", "analysed"
    )


def phase_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually downloaded phase files into string fields, skipping the title and header lines."""
    return phase_exports.parse_raw_lines(read_table(spark, data_dir, "downloads"))


# Filtering and deduplication


def complete_fertilizer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fertilizer reports whose key columns and value are all non-null."""
    return drop_missing(
        read_table(spark, data_dir, "fertilizer_facts"), *fertilizer.FACT_COLUMNS
    )


def fertilizer_flow_reports(
    spark: SparkSession, data_dir: str, *, item: str = fertilizer.POTASH
) -> DataFrame:
    """Return the import, export and agricultural use reports for one fertilizer."""
    reports_df = filter_values(
        read_table(spark, data_dir, "fertilizer_facts"), "item", item
    )
    return filter_values(reports_df, "element", fertilizer.FLOWS.values())


def fertilizer_reports_between(
    spark: SparkSession, data_dir: str, *, first_year: int = 2017, last_year: int = 2019
) -> DataFrame:
    """Return the fertilizer reports from ``first_year`` to ``last_year``, inclusive."""
    return filter_range(
        read_table(spark, data_dir, "fertilizer_facts"), "year", first_year, last_year
    )


def measured_fertilizer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fertilizer reports with a positive value that is not flagged as imputed."""
    positive_df = filter_positive(
        read_table(spark, data_dir, "fertilizer_facts"), "value"
    )
    return filter_not_equal(positive_df, "flag", "imputed")


def country_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-level indicator rows, excluding aggregates and districts."""
    return filter_countries(
        read_table(spark, data_dir, "indicator_wide"),
        read_table(spark, data_dir, "countries"),
    )


def latest_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed record for each country code."""
    records_df = phase_feed.flatten(
        drop_missing(read_table(spark, data_dir, "phase_records"), "country")
    )
    return phase_feed.keep_latest(
        records_df.select("country", *phase_feed.RECENCY_COLUMNS), "country"
    )


def first_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed record for each country code, ordered by ``record_id``."""
    records_df = read_table(spark, data_dir, "phase_records").select(
        "country", "record_id", "fetched_at"
    )
    return first_per_key(records_df, ["country"], ["record_id"])


# Reshaping, aggregation and joins


def all_area_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fertilizer and undernourishment facts into one long table."""
    fertilizer_df = fertilizer_figures(spark, data_dir).selectExpr(
        "area", "item", "string(year) AS year", "value", "element"
    )
    return union_all(
        [
            fertilizer_df,
            undernourishment.clean_facts(
                read_table(spark, data_dir, "undernourishment_facts")
            ),
        ]
    )


def outlook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year columns of all outlook releases, leaving the values as strings."""
    return unpivot_years(
        read_table(spark, data_dir, "outlook_wide"), outlook.KEY_COLUMNS
    )


def projection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the projection responses for all years into indicator and value rows."""
    return projections.unpivot_indicators(
        read_table(spark, data_dir, "population_responses")
    )


def fertilizer_means(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = fertilizer.YEARS
) -> DataFrame:
    """Average the fertilizer values over ``years`` for each area, element and item."""
    return multi_year_mean(
        read_table(spark, data_dir, "fertilizer_facts"),
        ["area", "element", "item"],
        years,
    )


def yearly_fertilizer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot use, trade and production into columns for each area, fertilizer and year."""
    facts_df = read_table(spark, data_dir, "fertilizer_facts")
    return pivot_elements(facts_df, ["area", "item", "year"], fertilizer.ELEMENTS)


def food_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute food's share of total spending for each year, pooled across all areas."""
    sheets_df = spending.filter_year_sheets(
        read_table(spark, data_dir, "sheet_rows"), years=None
    )
    return pooled_share(
        spending.extract_spending_rows(sheets_df),
        ["year"],
        "food_exp",
        "total_cons_exp",
    )


def crisis_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map geometry to the population in crisis from its country's latest analysis."""
    records_df = read_table(spark, data_dir, "phase_records")
    snapshot_df = phase_feed.snapshot(
        records_df, read_table(spark, data_dir, "countries")
    )
    outlines_df = places.extract_map_outlines(read_table(spark, data_dir, "map_shapes"))
    return attach_geometry(
        snapshot_df.select("iso_code", "to_date", "phase_3plus"), outlines_df
    )


# Sorting and ranking


def latest_values_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest indicator values, sorted in descending order."""
    latest_df = indicators.compute_latest_means(
        read_table(spark, data_dir, "indicator_wide")
    )
    return sort_rows(
        latest_df, descending=["value"], ascending=indicators.AREA_SERIES_KEY
    )


def largest_net_imports(
    spark: SparkSession, data_dir: str, *, count: int = 31
) -> DataFrame:
    """Return the top ``count`` area and fertilizer pairs by net imports."""
    dependence_df = fertilizer.import_dependence(
        read_table(spark, data_dir, "fertilizer_facts")
    )
    return top_k(
        dependence_df, "net_import_quantity", count, ties=fertilizer.AREA_FERTILIZER_KEY
    )


def leading_areas(spark: SparkSession, data_dir: str, *, count: int = 16) -> DataFrame:
    """Return each fertilizer's top ``count`` areas by imports, by exports and by agricultural use."""
    facts_df = fertilizer.filter_valid_facts(
        read_table(spark, data_dir, "fertilizer_facts")
    )
    flows_df = pivot_elements(
        facts_df, fertilizer.AREA_FERTILIZER_KEY, fertilizer.FLOWS
    )
    return top_k_per_measure(
        flows_df,
        list(fertilizer.FLOWS),
        count,
        ["area"],
        group=["fertiliser"],
        positive_only=True,
    )


def hungriest_areas(
    spark: SparkSession, data_dir: str, *, count: int = 31
) -> DataFrame:
    """Return each year's top ``count`` areas by undernourishment rate, followed by the world benchmark."""
    facts_df = undernourishment.clean_facts(
        read_table(spark, data_dir, "undernourishment_facts")
    )
    columns = ("year", "area", "value")
    rates_df = drop_missing(
        filter_values(facts_df, "item", undernourishment.RATE_ITEM), *columns
    ).select(*columns)
    top_areas_df = top_k_per_group(
        filter_not_equal(rates_df, "area", "World"), ["year"], "value", count, ["area"]
    )
    return append_benchmark(
        top_areas_df,
        filter_values(rates_df, "area", "World"),
        ["year"],
        "value",
        ["area"],
    )


# Exports


def export_import_dependence(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write import dependence for all fertilizers to ``import_dependence`` as CSV and read it back."""
    path = f"{folder_or_new(spark, output_dir)}/import_dependence"
    dependence_df = fertilizer.import_dependence(
        read_table(spark, data_dir, "fertilizer_facts")
    )
    write_csv(dependence_df, path)
    return read_csv_output(spark, path, dependence_df.schema)


def export_phase_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's population counts to ``phase_counts`` as CSV partitioned by phase and read them back."""
    path = f"{folder_or_new(spark, output_dir)}/phase_counts"
    records_df = phase_feed.flatten(read_table(spark, data_dir, "phase_records"))
    counts_df = records_df.unpivot(
        ["record_id", "to_date"], list(RANKED_PHASES), "phase", "people"
    )
    write_partitioned_csv(counts_df, path, "phase")
    return read_csv_output(spark, path, counts_df.schema)
