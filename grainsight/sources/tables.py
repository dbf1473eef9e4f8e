"""Parquet table I/O. An input directory stores each table as a file or directory named ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grainsight.operators.joins import lookup
from grainsight.sources import filesystem

# For tables loaded from landed files: the source file number column, and the directory of replaced file numbers.
FILE_NO = "_file_no"
REPLACED_FILES_PATH = "_loads/replaced"

# Always write the _SUCCESS marker: some clusters disable it, but the state tables depend on it.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without imposing a schema, so that jobs can validate its actual columns.

    For tables loaded from landed files, rows from files that have since been replaced are excluded.
    """
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"The input table {name} is missing: there is no {path}."
            ) from None
        raise
    if FILE_NO not in df.columns:
        return df
    if filesystem.exists(spark, f"{path}/{REPLACED_FILES_PATH}"):
        replaced_files_df = spark.read.schema(f"{FILE_NO} bigint").parquet(
            f"{path}/{REPLACED_FILES_PATH}"
        )
        df = lookup(df, replaced_files_df, [FILE_NO], "left_anti")
    return df.drop(FILE_NO)


def store_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    **options,
) -> None:
    """Write ``df`` to ``path`` as Parquet with a ``_SUCCESS`` marker, overwriting by default."""
    df.write.options(**_WRITE_OPTIONS, **options).parquet(
        path, mode=mode, partitionBy=partition_by
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with :func:`store_table` and return it read back from storage."""
    store_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
