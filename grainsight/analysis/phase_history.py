"""Version history (SCD Type 2) of each area's latest analysis.

A record becomes current if it is at least as recent as every earlier record for its area. A window
partitioned only by area would send all of a skewed area's records to one task. Skewed areas are
therefore split into blocks by record id range. Each block is processed independently, and only the
block summaries are merged. Other areas are processed as a single block. In both cases, an in-order
batch is shuffled once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when
from pyspark.sql.types import StructType

from grainsight.datasets import phase_feed
from grainsight.operators.batches import build_quantile_bucketizer
from grainsight.operators.joins import lookup
from grainsight.operators.latest import latest_per_key, sort_key_sql
from grainsight.runtime import materialize, materialize_with_aggregate

HISTORY_KEY = ("country", "version")

_HISTORY_SCHEMA = (
    "country string, version int, record_id bigint, replaced_by bigint, is_current boolean, "
    "year int, to_date date, phase_3plus bigint"
)
_CONTENT_COLUMNS = ("country", "record_id", "year", "to_date", "phase_3plus")
_RUN_KEY = ("country", "block", "year", "to_date")


def history_schema() -> StructType:
    """Return the schema of the history table."""
    return StructType.fromDDL(_HISTORY_SCHEMA)


def stored_schema() -> StructType:
    """Return the storage schema: the history schema plus the ``revision`` that wrote each row."""
    return history_schema().add("revision", "long")


def compute_version_changes(
    history: DataFrame, records: DataFrame, num_blocks: int | None = None
) -> DataFrame:
    """Return the versions to upsert into ``history`` for a batch of ``records``.

    Deleted versions are returned as tombstones with a null ``record_id``. Batches may arrive out of order: each
    area is rebuilt from the version that was current at its first record in the batch. Records that never became
    current are not needed for this, because late-arriving records cannot make them current.

    Replaying a batch returns no rows, and each version appears at most once in the output. ``num_blocks``
    defaults to four times the number of shuffle partitions.
    """
    num_blocks = num_blocks or 4 * int(
        records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    batch = (
        phase_feed.flatten(records)
        .filter("country IS NOT NULL")
        .selectExpr(*_CONTENT_COLUMNS)
    )
    agg_exprs = (
        "min(record_id) AS first_id",
        "any(record_id IS NULL) AS lacks_id",
        "count(*) AS size",
    )
    area_stats, min_record_id = materialize_with_aggregate(
        batch.groupBy("country").agg(*map(expr, agg_exprs)), F.min("first_id")
    )
    # Late and replayed records overlap the stored versions, as do records with a null id, which sort first.
    affected_versions, has_overlap = materialize_with_aggregate(
        lookup(history, area_stats.drop("size"), ["country"], "inner").filter(
            "is_current OR replaced_by > first_id"
        ),
        bool_or((col("record_id") >= min_record_id) | col("lacks_id")),
    )
    new_records = (
        batch.join(affected_versions.hint("merge"), "record_id", "left_anti")
        if has_overlap
        else batch
    )
    # The version is the running sum of ``step``, seeded with the first affected row's stored version number.
    rows = affected_versions.selectExpr(
        *_CONTENT_COLUMNS, "if(record_id <= first_id, version, 1) AS step"
    ).unionByName(new_records.selectExpr(*_CONTENT_COLUMNS, "1 AS step"))
    bucketed_rows = build_quantile_bucketizer(
        records, "record_id", num_blocks
    ).transform(rows)
    is_skewed = col("country").isin(
        _find_skewed_areas(area_stats, affected_versions, num_blocks)
    )
    versions = _assign_versions(
        bucketed_rows.withColumn("block", when(is_skewed, expr("coalesce(block, -1)")))
    )
    if has_overlap:
        stored_versions = affected_versions.selectExpr(
            *HISTORY_KEY, "struct(record_id, replaced_by) AS stored"
        )
        changes = versions.join(stored_versions, list(HISTORY_KEY), "full").filter(
            "NOT stored <=> struct(record_id, replaced_by)"
        )
    else:
        # An in-order batch can close current versions, but cannot renumber or delete stored ones.
        changes = versions.filter(
            (col("record_id") >= min_record_id) | col("replaced_by").isNotNull()
        )
    return changes.selectExpr(
        *HISTORY_KEY,
        "record_id",
        "replaced_by",
        "replaced_by IS NULL AS is_current",
        *_CONTENT_COLUMNS[2:],
    )


def merge_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate stored rows by area and version, keeping the latest revision."""
    # Versions are unique within a revision, so a map-side sort and partial aggregation would gain little.
    return latest_per_key(rows.repartition(*HISTORY_KEY), HISTORY_KEY, ["revision"])


def get_live_versions(merged: DataFrame) -> DataFrame:
    """Return the history without tombstones or the ``revision`` column."""
    return merged.filter("record_id IS NOT NULL").drop("revision")


def _find_skewed_areas(
    area_stats: DataFrame, affected_versions: DataFrame, num_blocks: int
) -> list[str]:
    """Return the areas that hold more than ``1 / num_blocks`` of the new and affected rows.

    There are always fewer than ``num_blocks`` such areas, so they are safe to collect.
    """
    partial_counts = area_stats.select("country", "size").unionByName(
        affected_versions.selectExpr("country", "1 AS size")
    )
    area_sizes, total_rows = materialize_with_aggregate(
        partial_counts.groupBy("country").agg(F.sum("size").alias("size")),
        F.sum("size"),
    )
    return [
        area.country
        for area in area_sizes.filter(col("size") * num_blocks > total_rows).collect()
    ]


def _assign_versions(rows: DataFrame) -> DataFrame:
    """Return the rows that became current, with ``version`` and ``replaced_by``.

    A null ``block`` means the area was not split. The lookup side contains only runs from skewed areas: per
    area, at most one for each block plus one for each increase in recency.
    """
    candidates = materialize(_compute_block_runs(rows))
    return (
        lookup(
            candidates,
            _merge_block_runs(candidates.filter("block IS NOT NULL")),
            _RUN_KEY,
            null_safe=True,
        )
        .filter("block IS NULL OR shift IS NOT NULL")
        # Duplicates of a record share a version, so keep only the last one.
        .filter("record_id IS NOT NULL AND NOT record_id <=> next_in_block")
        .selectExpr(
            *_CONTENT_COLUMNS,
            "int(version_in_block + coalesce(shift, 0)) AS version",
            "coalesce(next_in_block, next_run_id) AS replaced_by",
        )
    )


def _compute_block_runs(rows: DataFrame) -> DataFrame:
    """Keep rows at least as recent as every earlier row in their block, and assign block-local versions.

    Rows with equal recency form a run. Earlier blocks can only eliminate a run in its entirety.
    """
    block_window = "OVER (PARTITION BY country, block ORDER BY record_id)"
    return _filter_running_latest(rows, block_window).selectExpr(
        "*",
        f"sum(step) {block_window} AS version_in_block",
        f"lead(record_id) {block_window} AS next_in_block",
    )


def _merge_block_runs(candidates: DataFrame) -> DataFrame:
    """Keep runs at least as recent as every earlier run in their area.

    Each run gets its version offset as ``shift`` and the next run's first record id as ``next_run_id``.
    """
    area_window = "OVER (PARTITION BY country ORDER BY run_id)"
    agg_exprs = (
        "min(record_id) AS run_id",
        "sum(step) AS steps",
        "max(version_in_block) AS last_version",
    )
    runs = candidates.groupBy(*_RUN_KEY).agg(*map(expr, agg_exprs))
    return _filter_running_latest(runs, area_window).selectExpr(
        *_RUN_KEY,
        f"sum(steps) {area_window} - last_version AS shift",
        f"lead(run_id) {area_window} AS next_run_id",
    )


def _filter_running_latest(rows: DataFrame, window: str) -> DataFrame:
    recency_key = sort_key_sql(["year", "to_date"], nulls_high=True)
    return (
        rows.selectExpr("*", f"max({recency_key}) {window} AS highest")
        .filter(f"{recency_key} = highest")
        .drop("highest")
    )
