"""Jobs that parse and ingest raw workbook files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis.layouts import check_layouts, detect_layouts
from grainsight.datasets import commodities, places
from grainsight.operators.grids import filter_sheets
from grainsight.operators.joins import lookup
from grainsight.runtime import folder_or_new, materialize
from grainsight.sources.inputs import read_input
from grainsight.sources.listing import FileSource
from grainsight.sources.sinks import report_rejects
from grainsight.sources.tables import read_table, write_table
from grainsight.sources.workbooks import (
    parse_workbooks,
    get_parsed_rows,
    get_parse_errors,
)


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets: Collection[str] | None = None,
    landed: FileSource | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the given ``sheets`` (all by default) of each workbook into one grid.

    Unreadable files are reported as rejects by path.
    """
    return _parse_and_report_rejects(
        read_input(spark, data_dir, "workbooks", landed),
        sheets,
        folder_or_new(spark, output_dir),
    )


def workbook_price_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest monthly prices from raw market workbooks into the long-format table ``commodity_prices``."""
    output_dir = folder_or_new(spark, output_dir)
    grid = workbook_scan(
        spark,
        data_dir,
        sheets=[commodities.PRICES_SHEET],
        landed=landed,
        output_dir=output_dir,
    )
    return write_table(
        commodities.unpivot_price_sheets(grid).drop("row_idx"),
        f"{output_dir}/commodity_prices",
    )


def income_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract each economy's income group from the classification workbooks, reporting invalid sheets as rejects."""
    output_dir = folder_or_new(spark, output_dir)
    grid = workbook_scan(
        spark,
        data_dir,
        sheets=[places.ECONOMIES_SHEET],
        landed=landed,
        output_dir=output_dir,
    )
    economies, invalid_sheets = places.parse_income_groups(grid)
    report_rejects(invalid_sheets, output_dir, "economy_sheets")
    return economies


def sheet_layout_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "sheet_rows",
    output_dir: str | None = None,
) -> DataFrame:
    """Detect the header and data positions of each sheet without relying on fixed offsets.

    Covers the sheets in ``table`` and those of any workbooks not yet loaded into it. A ``status`` other than
    ``ok`` or ``not_read`` means that a job would misread the sheet. Those sheets are also reported as rejects.
    """
    output_dir = folder_or_new(spark, output_dir)
    parsed_rows = filter_sheets(read_table(spark, data_dir, table), None)
    unparsed_files = lookup(
        read_table(spark, data_dir, "workbooks"),
        parsed_rows.select("path").distinct(),
        ["path"],
        "left_anti",
    )
    grid = parsed_rows.unionByName(
        _parse_and_report_rejects(unparsed_files, None, output_dir)
    )
    layouts = materialize(check_layouts(detect_layouts(grid)))
    report_rejects(
        layouts.filter("status NOT IN ('ok', 'not_read')"), output_dir, "sheet_layouts"
    )
    return layouts


def _parse_and_report_rejects(
    workbooks: DataFrame, sheets: Collection[str] | None, output_dir: str
) -> DataFrame:
    parse_results = materialize(parse_workbooks(workbooks, sheets))
    report_rejects(get_parse_errors(parse_results), output_dir, "workbooks")
    return get_parsed_rows(parse_results)
