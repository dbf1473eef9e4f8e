"""Incrementally updated tables stored as plain Parquet.

A keyed table writes each batch to a new directory, which becomes visible only once it has a ``_SUCCESS`` marker.
An interrupted job therefore leaves the table unchanged, and files that a reader may be using are never deleted.
Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from grainsight.functions.names import quoted
from grainsight.operators.joins import lookup
from grainsight.runtime import range_partition
from grainsight.sources import filesystem
from grainsight.sources.tables import store_table

_FULL, _CHANGES = "full", "changes"
_MAX_PENDING_BATCHES = 32

# Thresholds for the size of the pending deltas, as a fraction of the latest snapshot's size.
_FEW_CHANGES = 0.05
_TOO_MANY_CHANGES = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per combination of ``keys``.

    ``merge`` reduces rows matching ``schema`` to one row per key. It must return the same result
    whether or not some of its input rows have already been merged.

    To avoid rewriting a large table for every small batch, each batch is stored as a delta next to
    the latest full snapshot and merged at read time. Once the deltas reach half the size of that
    snapshot, the next batch compacts the table into a new one.

    By default, each delta is also merged by key before it is written. If batches rarely contain
    duplicate keys, set ``merge_changes=False`` to skip that shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    merge_changes: bool = True

    def read(self) -> DataFrame:
        """Return the current rows, if any. While the deltas are small, only rows with changed keys are shuffled."""
        folders = self._live_folders()
        if len(folders) < 2:
            return self._scan(folders)
        if self._pending_share(folders) > _FEW_CHANGES:
            return self.merge(self._scan(folders))
        snapshot_df = self._scan(folders[:1])
        delta_df = self._scan(folders[1:])
        changed_keys_df = (
            delta_df.select(*map(quoted, self.keys))
            .distinct()
            .selectExpr("*", "true AS _changed")
        )
        flagged_df = lookup(snapshot_df, changed_keys_df, self.keys, null_safe=True)
        changed_df, unchanged_df = (
            flagged_df.filter(cond).drop("_changed")
            for cond in ("_changed", "_changed IS NULL")
        )
        return unchanged_df.unionByName(self.merge(changed_df.unionByName(delta_df)))

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, *, unique: bool = False
    ) -> None:
        """Upsert ``df`` into the table. Set ``unique`` to skip merging within a batch that has no duplicate keys.

        Given a stream's increasing ``batch_id``, already committed batches are skipped. This makes
        replays idempotent even when the merge itself is not, as with sums.
        """
        folders = self._live_folders()
        next_id = _next_folder_id(folders)
        if batch_id is not None and batch_id < next_id:
            return
        write_type = _FULL if self._needs_full_version(folders) else _CHANGES
        if folders and write_type == _FULL:
            df = self.merge(self._scan(folders).unionByName(df))
        elif not unique and (write_type == _FULL or self.merge_changes):
            df = self.merge(df)
        store_table(df, f"{self.path}/{batch_id or next_id:012d}-{write_type}")

    def next_batch_id(self) -> int:
        """Return an ID greater than that of every committed batch."""
        return _next_folder_id(self._live_folders())

    def superseded(self) -> list[str]:
        """Return the directories older than the latest snapshot, which a retention policy can delete."""
        live_folders = self._live_folders()
        all_folders = filesystem.list_child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in all_folders
            if live_folders and name < live_folders[0]
        ]

    def _live_folders(self) -> list[str]:
        """Return the directory names of the latest committed snapshot and the committed deltas after it."""
        live_folders = []
        for name in reversed(filesystem.list_child_names(self.spark, self.path)):
            if filesystem.is_write_complete(self.spark, f"{self.path}/{name}"):
                live_folders.insert(0, name)
                if name.endswith(_FULL):
                    break
        return live_folders

    def _needs_full_version(self, folders: list[str]) -> bool:
        if len(folders) < 2:
            return not folders
        return (
            len(folders) > _MAX_PENDING_BATCHES
            or self._pending_share(folders) >= _TOO_MANY_CHANGES
        )

    def _pending_share(self, folders: list[str]) -> float:
        snapshot_size, *delta_sizes = (
            filesystem.get_size_bytes(self.spark, f"{self.path}/{name}")
            for name in folders
        )
        return sum(delta_sizes) / max(snapshot_size, 1)

    def _scan(self, folders: list[str]) -> DataFrame:
        return _scan_folders(self.spark, self.schema, self.path, folders)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per micro-batch. A replayed batch overwrites its own directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch."""
        store_table(df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class DailyPartitionedLog:
    """An append-only Parquet table partitioned by day, so reads scan only the requested partitions.

    ``day`` is a SQL expression for a row's day number. Each distinct row of a batch is stored with the batch ID
    and its occurrence count. Replaying a batch, even a partially written one, therefore adds only exact
    duplicates, which are dropped on read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str

    def days_of(self, df: DataFrame) -> list[int]:
        """Return the distinct day numbers in ``df``."""
        return df.selectExpr(f"collect_set({self.day})").first()[0]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. ``df`` is evaluated more than once, so materialize it if it is expensive to compute."""
        columns = list(map(quoted, df.columns))
        keyed_df = df.withColumns({"day": expr(self.day), "_hash": xxhash64(*columns)})
        # Range partitioning keeps a low-volume day in one file while spreading a high-volume day across tasks.
        grouped = range_partition(keyed_df, "day", "_hash").groupBy(
            "day", "_hash", *columns
        )
        counts_df = grouped.agg(
            expr(f"{batch_id}L AS _batch"), expr("count(*) AS _copies")
        )
        store_table(counts_df.drop("_hash"), self.path, ["day"], "append")

    def append_distinct(
        self, df: DataFrame, days: Collection[int], batch_id: int
    ) -> DataFrame:
        """Write a deduplicated batch whose rows fall on ``days``, and return it read back from storage.

        ``df`` is evaluated once and not shuffled, so each day's rows should already be in few partitions.
        """
        # Distinguishes these rows from any left by an interrupted attempt at the same batch.
        attempt_id = uuid.uuid4().hex
        metadata_exprs = (
            f"{self.day} AS day",
            f"{batch_id}L AS _batch",
            "1L AS _copies",
            f"'{attempt_id}' AS _attempt",
        )
        store_table(df.selectExpr("*", *metadata_exprs), self.path, ["day"], "append")
        return (
            self._scan(days, "_attempt string")
            .filter(col("_attempt") == attempt_id)
            .drop("_attempt")
        )

    def read(
        self, days: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the rows, optionally restricted to ``days`` and to batch IDs less than ``before``."""
        stored_df = self._scan(days, "_batch long, _copies long")
        if before is not None:
            stored_df = stored_df.filter(col("_batch") < before)
        exploded_df = stored_df.distinct().withColumn(
            "_copies", expr("explode(sequence(1, _copies))")
        )
        return exploded_df.drop("_batch", "_copies")

    def read_at_least_once(self, days: Collection[int], before: int) -> DataFrame:
        """Like :meth:`read`, but without the deduplication shuffle. Use when duplicate counts don't matter."""
        return (
            self._scan(days, "_batch long")
            .filter(col("_batch") < before)
            .drop("_batch")
        )

    def _scan(self, days: Collection[int] | None, metadata_ddl: str) -> DataFrame:
        """Scan the partitions for ``days``, including the metadata columns declared in ``metadata_ddl``."""
        folders = {
            name
            for name in filesystem.list_child_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        }
        if not all(name.startswith("day=") for name in folders):
            raise ValueError(
                f"{self.path} is not partitioned by day. Run the stream with a new state_dir."
            )
        if days is not None:
            # Prune partitions by path: with a filter, Spark would first list the files of every partition.
            folders &= {f"day={day}" for day in days}
        schema = StructType([*self.schema, *StructType.fromDDL(metadata_ddl)])
        return _scan_folders(self.spark, schema, self.path, sorted(folders))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _scan_folders(
    spark: SparkSession, schema: StructType, path: str, folders: list[str]
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{name}" for name in folders))


def _next_folder_id(folders: list[str]) -> int:
    return int(folders[-1].partition("-")[0]) + 1 if folders else 0
