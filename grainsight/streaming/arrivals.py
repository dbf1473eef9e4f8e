"""Read an input table as a file stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grainsight.sources import filesystem
from grainsight.sources.tables import store_table, table_path

DEFAULT_NUM_BATCHES = 2

# Prevents the backlog from a long outage from being processed as one huge micro-batch.
_MAX_FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    job_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Read a table as a stream, splitting its existing files into about ``num_batches`` micro-batches.

    A table stored as a directory is monitored in place for new files.
    """
    path = table_path(data_dir, table_name)
    if filesystem.is_file(spark, path):
        path = _split_into_files(
            spark, path, schema, f"{job_dir}/arrivals", num_batches
        )
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = min(
        max(math.ceil(num_files / num_batches), 1), _MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def process_available(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], job_dir: str
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its ID, blocking until all are processed.

    After a failure, the uncommitted batch is replayed with the same rows and ID.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _split_into_files(
    spark: SparkSession, source_path: str, schema: str, staging_dir: str, num_files: int
) -> str:
    """Stage a split copy of a single file, since micro-batches consume whole files. Restarts reuse the copy."""
    version = f"{filesystem.get_size_bytes(spark, source_path)}-bytes-at-{filesystem.get_mtime_millis(spark, source_path)}"
    if set(filesystem.list_child_names(spark, staging_dir)) - {version}:
        raise ValueError(
            f"{source_path} has changed since this stream began. A table that grows must be a folder."
        )
    staged_path = f"{staging_dir}/{version}"
    if not filesystem.is_write_complete(spark, staged_path):
        source_df = spark.read.schema(schema).parquet(source_path)
        store_table(
            source_df,
            staged_path,
            maxRecordsPerFile=math.ceil(source_df.count() / num_files),
        )
    return staged_path
