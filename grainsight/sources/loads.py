"""Incremental, exactly-once loading of landed files into an input table.

Each table keeps a ledger of its loads in ``_loads``, which Spark readers ignore because of the leading
underscore. A load stages its rows there, records its files in the ledger, then moves the rows into the table.
If it is interrupted before the ledger write, it is retried; if after, the next run completes the commit.
Concurrent loads into the same table are not supported.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainsight.operators.joins import lookup
from grainsight.operators.latest import latest_per_key
from grainsight.runtime import materialize
from grainsight.sources import filesystem
from grainsight.sources.keyed_table import create_empty_df
from grainsight.sources.listing import FileListing, filter_to_files
from grainsight.sources.tables import FILE_NO, REPLACED_FILES_PATH, store_table

_LOADS = "_loads"
_LEDGER = f"_uri string, size bigint, modified timestamp, {FILE_NO} bigint"


def load_new_files(
    spark: SparkSession,
    table: str,
    offered: FileListing,
    read: Callable[[FileListing], DataFrame],
) -> int:
    """Load the new or modified files in ``offered`` into the directory ``table``, and return the file count.

    New files are numbered after all previously loaded ones, so existing rows and IDs are stable. A file whose
    size or modification time has changed is reloaded and replaces its earlier rows. Rows of deleted files are kept.
    """
    if filesystem.exists(spark, table) and not filesystem.exists(
        spark, f"{table}/{_LOADS}"
    ):
        raise FileExistsError(
            f"{table} was not loaded from landed files, so it is unknown which of them it holds."
        )
    ledger_dir = f"{table}/{_LOADS}/files"
    started_loads = filesystem.list_child_names(spark, ledger_dir)
    recorded_loads = [
        name
        for name in started_loads
        if filesystem.is_write_complete(spark, f"{ledger_dir}/{name}")
    ]
    if recorded_loads:
        _commit_staged_files(spark, table, recorded_loads[-1])
        ledger = spark.read.schema(_LEDGER).parquet(
            *(f"{ledger_dir}/{name}" for name in recorded_loads)
        )
    else:
        ledger = create_empty_df(spark, StructType.fromDDL(_LEDGER))

    changed_df = materialize(_find_changed_files(spark, offered, ledger))
    changed_uris = {uri for (uri,) in changed_df.select("_uri").collect()}
    if not changed_uris:
        return 0
    max_file_no = ledger.selectExpr(f"coalesce(max({FILE_NO}), 0)").first()[0]
    listing = FileListing(
        offered.root,
        [uri for uri in offered.uris if uri in changed_uris],
        max_file_no + 1,
    )

    load = f"{len(recorded_loads) + 1:09d}"
    staging_dir = f"{table}/{_LOADS}/staged/{load}"
    store_table(read(listing), f"{staging_dir}/rows")
    store_table(
        changed_df.filter("replaces IS NOT NULL").selectExpr(f"replaces AS {FILE_NO}"),
        f"{staging_dir}/replaced",
    )
    store_table(
        lookup(changed_df.drop("replaces"), listing.numbers(spark), ["_uri"]),
        f"{ledger_dir}/{load}",
    )
    _commit_staged_files(spark, table, load)
    return len(listing.uris)


def _find_changed_files(
    spark: SparkSession, offered: FileListing, ledger: DataFrame
) -> DataFrame:
    """Return the new or modified files in ``offered``, with any previous file number in ``replaces``."""
    files_df = filter_to_files(
        spark.read.load(offered.root, "binaryFile", recursiveFileLookup=True),
        offered.uris,
    )
    loaded_df = latest_per_key(ledger, ["_uri"], [FILE_NO]).selectExpr(
        "_uri", "struct(size, modified) AS known", f"{FILE_NO} AS replaces"
    )
    joined_df = lookup(
        files_df.selectExpr("_uri", "length AS size", "modificationTime AS modified"),
        loaded_df,
        ["_uri"],
    )
    return joined_df.filter("NOT known <=> struct(size, modified)").drop("known")


def _commit_staged_files(spark: SparkSession, table: str, load: str) -> None:
    """Move the remaining staged part files of a recorded load to their final location."""
    for subdir, destination in (
        ("rows", table),
        ("replaced", f"{table}/{REPLACED_FILES_PATH}"),
    ):
        staging_dir = f"{table}/{_LOADS}/staged/{load}/{subdir}"
        for file_name in filesystem.list_child_names(spark, staging_dir):
            if file_name.startswith("part-"):
                filesystem.move(
                    spark,
                    f"{staging_dir}/{file_name}",
                    f"{destination}/{load}-{file_name}",
                )
