"""File format readers. Each adds ``modified_at`` and ``_file_no``, which numbers the files in path order."""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StringType, StructField, StructType

from grainsight.functions.names import quoted
from grainsight.functions.records import parse_json_array
from grainsight.operators.columns import require_columns
from grainsight.operators.filters import filter_values
from grainsight.operators.reshape import union_all
from grainsight.sources import filesystem
from grainsight.sources.listing import (
    FileSource,
    FileListing,
    filter_to_files,
    list_files,
)
from grainsight.sources.tables import FILE_NO

# Maps a file's header names to one schema field per column, or None to drop that column.
HeaderMapper = Callable[[list[str]], list[StructField | None]]

# SQL for a per-file offset. Adding a row's position in its file gives an ID ordered by file, then by position.
FILE_ROW_ID_OFFSET = f"shiftleft({FILE_NO} - 1, 32)"

_HEADER_BYTES = 4096
_FIRST_LINE_PATTERN = re.compile(
    "\N{BYTE ORDER MARK}?(?:[ \t]*[\r\n])*([^\r\n]*)([\r\n]?)"
)


def scan_files(
    spark: SparkSession,
    files: FileSource,
    name_glob: str = "*",
    *,
    partitioned: bool = False,
) -> DataFrame:
    """Read each file as one row with its ``path`` and binary ``content``.

    If ``partitioned``, ``name=value`` directories become partition columns, and filters on those
    columns benefit from partition pruning.
    """
    listing = list_files(spark, files, name_glob)
    df = spark.read.load(
        listing.root, "binaryFile", recursiveFileLookup=not partitioned
    )
    return listing.numbered(filter_to_files(df, listing.uris)).drop(
        "modificationTime", "length"
    )


def scan_text_files(
    spark: SparkSession, files: FileSource, *, partitioned: bool = False
) -> DataFrame:
    """Like :func:`scan_files`, but with the content cast to a string column ``body``."""
    return scan_files(spark, files, partitioned=partitioned).selectExpr(
        "* EXCEPT (content)", "string(content) AS body"
    )


def scan_json_arrays(
    spark: SparkSession, files: FileSource, element_type: str
) -> DataFrame:
    """Explode JSON array files into one row per ``element``. A file that isn't such an array fails the job.

    ``pos`` is unique and orders the rows by file path, then by array index.
    """
    elements = coalesce(
        parse_json_array("body", element_type),
        expr("raise_error('Not the expected JSON array: ' || path)"),
    )
    return (
        scan_text_files(spark, files)
        .select(FILE_NO, "modified_at", posexplode(elements).alias("place", "element"))
        .selectExpr(
            f"{FILE_ROW_ID_OFFSET} + place AS pos", "element", "modified_at", FILE_NO
        )
    )


def scan_csv(
    spark: SparkSession,
    files: FileSource,
    schema: str,
    *,
    optional: Collection[str] = (),
    **options,
) -> DataFrame:
    """Read the ``schema`` columns from CSV files, matching by header name regardless of case and order.

    Extra columns are dropped. A missing column raises an error unless it is listed in ``optional``.
    See :func:`scan_csv_by_header` for the ``options``.
    """
    fields_by_name = {field.name.lower(): field for field in StructType.fromDDL(schema)}

    def map_header(header: list[str]) -> list[StructField | None]:
        names = [name.strip().lower() for name in header]
        required_columns = [
            name for name, field in fields_by_name.items() if field.name not in optional
        ]
        require_columns(names, required_columns, f"A CSV file in {files}")
        return [
            fields_by_name.get(name) if name not in names[:i] else None
            for i, name in enumerate(names)
        ]

    df = scan_csv_by_header(spark, files, map_header, **options)
    columns = (
        (
            quoted(field.name)
            if field.name in df.columns
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in fields_by_name.values()
    )
    return df.select(*columns, "modified_at", FILE_NO)


def scan_csv_by_header(
    spark: SparkSession,
    files: FileSource,
    header_mapper: HeaderMapper,
    *,
    folders: str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    null_value: str = "",
    multiline: bool = False,
    strict: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """Read CSV files whose headers may differ, and union them by column name.

    Spark applies one schema to all files by position, so files are grouped by header and ``header_mapper``
    provides each group's schema. ``folders`` is the DDL schema of the ``name=value`` partition columns.

    ``null_value`` is read as null in every column. So is ``NA``, except in string columns, where it may be a code.
    If ``strict``, a malformed record fails the job; otherwise its malformed values become null.
    ``multiline`` allows line breaks inside fields, at the cost of making files non-splittable.
    ``row_id`` names an ID column to add, ordered by file path and then by row position. It implies ``multiline``.
    """
    listing = list_files(spark, files)
    partition_fields = list(StructType.fromDDL(folders)) if folders else []
    uris_by_header = (
        _group_files_by_header(spark, listing, encoding) if listing.uris else {}
    )
    if not uris_by_header:
        raise FileNotFoundError(
            f"There is no CSV file with a header among those asked for in {files}."
        )

    def read_group(header_line: str, uris: list[str]) -> DataFrame:
        fields = header_mapper(next(csv.reader([header_line], delimiter=sep)))
        string_fields = [
            StructField(field.name if field else f"_c{i}", StringType())
            for i, field in enumerate(fields)
        ]
        df = spark.read.csv(
            listing.root,
            StructType(string_fields + partition_fields),
            sep=sep,
            encoding=encoding,
            header=True,
            escape='"',
            nullValue=null_value,
            multiLine=multiline or row_id is not None,
            mode="FAILFAST" if strict else "PERMISSIVE",
            recursiveFileLookup=not folders,
        )
        for field in partition_fields:
            df = filter_values(df, field.name, listing.folders.get(field.name))
        columns = [
            *(_cast_field_sql(field, strict) for field in fields if field),
            *(field.name for field in partition_fields),
        ]
        return filter_to_files(df, uris).selectExpr(*columns, "modified_at", "_uri")

    unioned_df = union_all(
        read_group(header_line, uris)
        for header_line, uris in sorted(uris_by_header.items())
    )
    if row_id is None:
        return listing.numbered(unioned_df)
    # Each file is read in full by a single task, so monotonically_increasing_id() follows its row order.
    indexed_df = listing.numbered(
        unioned_df.withColumn(row_id, monotonically_increasing_id())
    )
    row_number = F.row_number().over(Window.partitionBy(FILE_NO).orderBy(row_id))
    return indexed_df.withColumn(row_id, expr(FILE_ROW_ID_OFFSET) + row_number)


def _cast_field_sql(field: StructField, strict: bool) -> str:
    """Return a SQL expression that casts a string column to its declared type."""
    name = quoted(field.name)
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return name
    on_error = (
        f"raise_error('MALFORMED {data_type} in ' || _uri || ': ' || {name})"
        if strict
        else "NULL"
    )
    return f"if(trim({name}) NOT IN ('', 'NA'), coalesce(try_cast({name} AS {data_type}), {on_error}), NULL) AS {name}"


def _group_files_by_header(
    spark: SparkSession, listing: FileListing, encoding: str
) -> dict[str, list[str]]:
    """Group file URIs by header line, reading only the first bytes of each file."""
    uris_by_header = defaultdict(list)
    pending_uris = listing.uris
    num_bytes = _HEADER_BYTES
    while pending_uris:
        truncated_uris = []
        for uri, prefix in zip(
            pending_uris,
            filesystem.first_bytes(spark, list(map(unquote, pending_uris)), num_bytes),
        ):
            header_line, line_end = _FIRST_LINE_PATTERN.match(
                prefix.decode(encoding, "replace")
            ).groups()
            if len(prefix) == num_bytes and not line_end:
                truncated_uris.append(uri)
            elif header_line.strip():
                uris_by_header[header_line].append(uri)
        pending_uris = truncated_uris
        num_bytes = 16 * num_bytes
    return uris_by_header
