"""Readers that parse landed source files into the input table schemas.

Each reader also appends the source file number as the last column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, StringType, StructField

from grainsight.operators.columns import require_columns, select_strict
from grainsight.operators.documents import parse_csv_lines
from grainsight.operators.filters import filter_values
from grainsight.operators.reshape import find_year_columns, year_of
from grainsight.sources import schemas
from grainsight.sources.listing import FileSource, list_files
from grainsight.sources.scans import (
    FILE_ROW_ID_OFFSET,
    scan_csv,
    scan_csv_by_header,
    scan_files,
    scan_json_arrays,
    scan_text_files,
)
from grainsight.sources.tables import FILE_NO

WORKBOOK_GLOB = "*.xlsx"
_SERIES_PARTITION_SCHEMA = "db int, series string"


def countries(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read the country dimension from CSV."""
    return scan_csv(spark, files, schemas.COUNTRIES_CSV, optional=["un_region"]).drop(
        "modified_at"
    )


def income_groups(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read the list of economies from CSV files with a header row. The first two columns are code and income group."""
    parsed_df = parse_csv_lines(
        scan_text_files(spark, files), ["code", "income_group"], skip_lines=1
    )
    return parsed_df.selectExpr(
        f"{FILE_ROW_ID_OFFSET} + line_no AS pos", "code", "income_group", FILE_NO
    )


def map_shapes(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read the map file, a JSON array of ``[geometry, code]`` pairs. ``pos`` records the file order."""
    pairs_df = scan_json_arrays(spark, files, "array<string>")
    return pairs_df.selectExpr(
        "pos", "get(element, 0) AS geom", "get(element, 1) AS iso_code", FILE_NO
    )


def fertilizer_facts(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read fertilizer use and trade facts from CSV, using the file modification time as ``fetched_at``."""
    facts_df = scan_csv(spark, files, schemas.FERTILIZER_CSV, optional=["flag"])
    return facts_df.withColumnRenamed("modified_at", "fetched_at")


def undernourishment_facts(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read undernourishment facts from CSV. Values remain strings because some are bounds such as ``<2.5``."""
    facts_df = scan_csv(
        spark,
        files,
        schemas.UNDERNOURISHMENT_CSV,
        optional=["unit", "note"],
        multiline=True,
    )
    return facts_df.drop("modified_at")


def indicator_wide(
    spark: SparkSession,
    files: FileSource,
    db: int | None = None,
    series: str | None = None,
) -> DataFrame:
    """Read CSV extracts partitioned as ``db=<number>/series=<code>``, optionally filtered by ``db`` and ``series``.

    The first two columns are the area code and name, regardless of their headers. The year columns that
    follow may differ between extracts.
    """

    def map_header(header: list[str]) -> list[StructField | None]:
        id_fields = [
            StructField("iso_code", StringType()),
            StructField("country_name", StringType()),
        ]
        years = map(year_of, header[2:])
        return id_fields + [
            StructField(f"y{year}", DoubleType()) if year else None for year in years
        ]

    df = scan_csv_by_header(
        spark,
        list_files(spark, files, db=db, series=series),
        map_header,
        folders=_SERIES_PARTITION_SCHEMA,
    )
    return select_strict(
        df,
        [
            "db",
            "series",
            "iso_code",
            "country_name",
            *find_year_columns(df).values(),
            FILE_NO,
        ],
    )


def outlook_wide(
    spark: SparkSession,
    files: FileSource,
    release: str | None = None,
    *,
    sep: str = "\t",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read outlook release files, keeping all values as strings.

    Reads every ``release_code=<code>`` partition, or only that of ``release`` if given. Unpartitioned files
    are assigned to ``release``. ``row_id`` increases by file path, then by position within the file.
    """

    def map_header(header: list[str]) -> list[StructField | None]:
        names = [
            (
                f"y{year_of(name)}"
                if year_of(name)
                else schemas.OUTLOOK_HEADERS.get(name, name)
            )
            for name in header
        ]
        require_columns(names, ["iso", "subject_code"], f"The outlook file {files}")
        known_columns = schemas.OUTLOOK_HEADERS.values()
        return [
            (
                StructField(name, StringType())
                if name in known_columns or year_of(name)
                else None
            )
            for name in names
        ]

    listing = list_files(spark, files, release_code=release)
    partition_schema = (
        "release_code string"
        if listing.has_folders(spark, "release_code") or not release
        else None
    )
    df = scan_csv_by_header(
        spark,
        listing,
        map_header,
        folders=partition_schema,
        sep=sep,
        encoding=encoding,
        strict=False,
        row_id="row_id",
    )
    if not partition_schema:
        df = df.withColumn("release_code", lit(release))
    return df.selectExpr(
        "row_id", "release_code", "* EXCEPT (row_id, release_code, modified_at)"
    )


def phase_records(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read the analysis feed from JSON array files. ``record_id`` increases by file path, then by array index."""
    return scan_json_arrays(spark, files, schemas.FEED_RECORD_JSON).selectExpr(
        "pos + 1 AS record_id",
        "modified_at AS fetched_at",
        "element.country",
        "element.`from` AS period_from",
        "element.`to` AS period_to",
        "element.year",
        "element.title",
        "element.condition",
        "element.phases",
        FILE_NO,
    )


def population_responses(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read population projection service responses, one per file, partitioned as ``year=<year>``."""
    responses_df = scan_text_files(spark, files, partitioned=True)
    require_columns(responses_df.columns, ["year"], f"The folder layout of {files}")
    return responses_df.selectExpr(
        f"{FILE_NO} AS response_id", "int(year) AS year", "body", FILE_NO
    )


def downloads(
    spark: SparkSession, files: FileSource, dataset: str | None = None
) -> DataFrame:
    """Read downloaded text files. Each file name is the percent-encoded source ``url``.

    Reads every ``dataset=<name>`` partition, or only that of ``dataset`` if given. Unpartitioned files
    are assigned to ``dataset``.
    """
    listing = list_files(spark, files, dataset=dataset)
    partitioned = listing.has_folders(spark, "dataset") or not dataset
    df = scan_text_files(spark, listing, partitioned=partitioned)
    if not partitioned:
        df = df.withColumn("dataset", lit(dataset))
    require_columns(df.columns, ["dataset"], f"The folder layout of {files}")
    file_name_sql = "substring_index(path, '/', -1)"
    url_sql = f"coalesce(try_url_decode(replace({file_name_sql}, '+', '%2B')), {file_name_sql})"
    return filter_values(df, "dataset", dataset).selectExpr(
        f"{FILE_NO} AS download_id",
        "dataset",
        f"{url_sql} AS url",
        "modified_at AS fetched_at",
        "body",
        FILE_NO,
    )


def workbooks(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read ``.xlsx`` files as unparsed binary content."""
    return scan_files(spark, files, WORKBOOK_GLOB).select("path", "content", FILE_NO)
