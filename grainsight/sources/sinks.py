"""Sinks for CSV outputs and rejected records. Each output is a directory of Spark part files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, regexp_extract, substring, when, xxhash64
from pyspark.sql.types import StructType

from grainsight.functions.names import column, quoted
from grainsight.sources.tables import write_table

logger = logging.getLogger(__name__)

# Override Spark's defaults to get standard CSV: embedded quotes are doubled and whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files aren't splittable on read, so cap the number of records per file.
_CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "maxRecordsPerFile": "1000000",
    "partitionOverwriteMode": "static",
}
_PARTITION_COLUMN = "folder"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    headers: Mapping[str, str] | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Overwrite the CSV output at ``path``. Every file has a header, and nulls are written as empty fields.

    ``headers`` selects the columns to write and maps each to its output name. ``order_by`` sorts
    rows within each partition, which avoids a shuffle.
    """
    if order_by:
        df = df.sortWithinPartitions(*map(quoted, order_by))
    if headers:
        df = df.selectExpr(
            *(f"{quoted(name)} AS {quoted(header)}" for name, header in headers.items())
        )
    df.write.options(**_CSV_DIALECT, **_CSV_WRITE_OPTIONS).csv(path, mode="overwrite")
    logger.info("Wrote %s", path)


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite ``path`` with one CSV directory per value of ``partition_col``, in one pass without a shuffle.

    File systems restrict names and may be case-insensitive, so directories are named ``folder=<first word>-<hash>``
    and the exact value is kept in the files. Null and empty values both go to ``folder=none``.
    """
    value = column(partition_col).cast("string")
    first_word = regexp_extract(substring(value, 1, 40), r"\w*", 0)
    partition_value = when(
        value != "", concat_ws("-", first_word, F.hex(xxhash64(value)))
    ).otherwise("none")
    writer = df.withColumn(_PARTITION_COLUMN, partition_value).write.partitionBy(
        _PARTITION_COLUMN
    )
    writer.options(**_CSV_DIALECT, **_CSV_WRITE_OPTIONS).csv(path, mode="overwrite")
    logger.info("Wrote %s", path)


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of either CSV writer. Columns are matched by position, and empty strings become null."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema, multiLine=True, recursiveFileLookup=True
    )


def report_rejects(rejected_df: DataFrame, output_dir: str, name: str) -> int:
    """Write rejected records to the table ``rejected/<name>``, warn if there are any, and return their count."""
    path = f"{output_dir}/rejected/{name}"
    rejected_count = write_table(rejected_df, path).count()
    if rejected_count:
        logger.warning("%s: %d set aside in %s", name, rejected_count, path)
    return rejected_count


def append_timestamp(spark: SparkSession, path: str) -> None:
    """Append the current timestamp to the headerless CSV log at ``path``."""
    spark.range(0, 1, 1, 1).selectExpr("string(localtimestamp())").write.csv(
        path, mode="append"
    )
