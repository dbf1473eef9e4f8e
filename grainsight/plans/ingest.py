"""Ingest raw source files from a landing directory into the input tables used by all other jobs."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from grainsight.datasets import places
from grainsight.operators.filters import filter_values
from grainsight.operators.joins import lookup
from grainsight.plans.workbooks import workbook_scan
from grainsight.sources import filesystem, landed
from grainsight.sources.inputs import LANDED_READERS
from grainsight.sources.listing import FileListing, list_files
from grainsight.sources.loads import load_new_files
from grainsight.sources.scans import FILE_ROW_ID_OFFSET
from grainsight.sources.sinks import report_rejects
from grainsight.sources.tables import FILE_NO, read_table, table_path


def ingest(spark: SparkSession, landing_dir: str, data_dir: str) -> dict[str, int]:
    """Load each ``landing_dir`` subdirectory named after an input table and return the new file count per table.

    The load is idempotent and safe to rerun after a failure; see :func:`load_new_files`. Workbooks are also parsed
    into ``sheet_rows``, and their lists of economies are appended to ``income_groups``.
    """
    table_names = [
        name
        for name in filesystem.list_child_names(spark, landing_dir)
        if name in LANDED_READERS
    ]
    if not table_names:
        raise FileNotFoundError(
            f"{landing_dir} has none of the folders {', '.join(LANDED_READERS)}."
        )
    listings = {
        name: list_files(
            spark,
            f"{landing_dir}/{name}",
            landed.WORKBOOK_GLOB if name == "workbooks" else "*",
        )
        for name in table_names
    }
    file_counts = {
        name: load_new_files(
            spark,
            table_path(data_dir, name),
            files,
            partial(LANDED_READERS[name], spark),
        )
        for name, files in listings.items()
    }
    if "workbooks" in listings and filesystem.exists(
        spark, table_path(data_dir, "workbooks")
    ):
        sheet_rows_path, income_groups_path = (
            table_path(data_dir, name) for name in ("sheet_rows", "income_groups")
        )
        file_counts["sheet_rows"] = load_new_files(
            spark,
            sheet_rows_path,
            listings["workbooks"],
            partial(_read_workbooks, spark, data_dir),
        )
        classifications = _find_classification_workbooks(
            spark, data_dir, listings["workbooks"]
        )
        if classifications.uris:
            num_added = load_new_files(
                spark,
                income_groups_path,
                classifications,
                partial(_read_income_groups, spark, data_dir),
            )
            file_counts["income_groups"] = (
                file_counts.get("income_groups", 0) + num_added
            )
    return file_counts


def _read_workbooks(
    spark: SparkSession, data_dir: str, workbooks: FileListing
) -> DataFrame:
    sheet_rows = workbook_scan(spark, data_dir, landed=workbooks, output_dir=data_dir)
    return _filter_to_workbooks(sheet_rows, workbooks)


def _find_classification_workbooks(
    spark: SparkSession, data_dir: str, workbooks: FileListing
) -> FileListing:
    """Return the parsed workbooks that contain a sheet listing economies."""
    economy_rows = filter_values(
        read_table(spark, data_dir, "sheet_rows"), "sheet", places.ECONOMIES_SHEET
    )
    paths = {path for (path,) in economy_rows.select("path").distinct().collect()}
    return FileListing(
        workbooks.root, [uri for uri in workbooks.uris if unquote(uri) in paths]
    )


def _read_income_groups(
    spark: SparkSession, data_dir: str, classifications: FileListing
) -> DataFrame:
    economies, invalid_sheets = places.parse_income_groups(
        read_table(spark, data_dir, "sheet_rows")
    )
    report_rejects(invalid_sheets, data_dir, "economy_sheets")
    return _filter_to_workbooks(economies, classifications).selectExpr(
        f"{FILE_ROW_ID_OFFSET} + row_idx AS pos", "code", "income_group", FILE_NO
    )


def _filter_to_workbooks(df: DataFrame, workbooks: FileListing) -> DataFrame:
    """Keep the rows whose ``path`` is in ``workbooks`` and add the workbook's file number."""
    return lookup(
        df,
        landed.workbooks(df.sparkSession, workbooks).select("path", FILE_NO),
        ["path"],
        "inner",
    )
