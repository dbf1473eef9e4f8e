"""Streaming jobs for the fertilizer trade reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grainsight.analysis.trade import flow_aggregates
from grainsight.datasets.fertilizer import (
    FLOWS,
    AREA_FERTILIZER_KEY,
    dependence,
    filter_valid_facts,
)
from grainsight.runtime import folder_or_new, range_partition
from grainsight.sources.keyed_table import DailyPartitionedLog, KeyedTable
from grainsight.sources.schemas import FERTILIZER_FACTS
from grainsight.streaming.arrivals import (
    DEFAULT_NUM_BATCHES,
    process_available,
    read_table_stream,
)

_QUALITY_COUNTS = {
    "row_count": "true",
    "incomplete_rows": "area IS NULL OR element IS NULL OR item IS NULL OR year IS NULL",
    "null_values": "value IS NULL",
    "negative_values": "value < 0",
}


def stream_import_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    state_dir: str | None = None,
) -> DataFrame:
    """Incrementally compute import dependence per area and fertilizer as reports arrive.

    The state table also stores running sums and counts per key, into which each micro-batch is merged.
    """
    job_dir = f"{folder_or_new(spark, state_dir)}/import_dependence"
    reports = filter_valid_facts(
        read_table_stream(
            spark, data_dir, "fertilizer_facts", FERTILIZER_FACTS, job_dir, batches
        )
    )
    totals_table = KeyedTable(
        spark,
        f"{job_dir}/table",
        _aggregate_pair_totals(reports).schema,
        AREA_FERTILIZER_KEY,
        _merge_pair_totals,
    )
    process_available(
        reports,
        lambda batch, batch_id: totals_table.upsert(
            _aggregate_pair_totals(batch), batch_id
        ),
        job_dir,
    )
    return totals_table.read().select(
        *AREA_FERTILIZER_KEY, "row_count", "last_fetched_at", "dependence"
    )


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    state_dir: str | None = None,
) -> DataFrame:
    """Track daily report volume and data quality. Exact duplicates count once, however late they arrive."""
    job_dir = f"{folder_or_new(spark, state_dir)}/feed_monitor"
    reports = read_table_stream(
        spark, data_dir, "fertilizer_facts", FERTILIZER_FACTS, job_dir, batches
    )
    reports = reports.selectExpr("*", "date(fetched_at) AS fetch_date")
    dedup_log = DailyPartitionedLog(
        spark, f"{job_dir}/seen", reports.schema, "coalesce(unix_date(fetch_date), 0)"
    )
    metrics_table = KeyedTable(
        spark,
        f"{job_dir}/table",
        _build_quality_flags(reports).schema,
        ["fetch_date"],
        _merge_daily_counts,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Duplicates share a fetch date, so only the partitions for this batch's dates need to be read.
        batch_days = dedup_log.days_of(batch)
        prior_reports = dedup_log.read_at_least_once(batch_days, before=batch_id)
        new_reports = dedup_log.append_distinct(
            _unseen(batch, prior_reports), batch_days, batch_id
        )
        metrics_table.upsert(_build_quality_flags(new_reports), batch_id)

    process_available(reports, process_batch, job_dir)
    return metrics_table.read()


def _aggregate_pair_totals(reports: DataFrame) -> DataFrame:
    summary_aggs = expr("max(fetched_at) AS last_fetched_at"), expr(
        "count(*) AS row_count"
    )
    return _with_dependence(
        reports.groupBy(*AREA_FERTILIZER_KEY).agg(*summary_aggs, *flow_aggregates())
    )


def _merge_pair_totals(totals: DataFrame) -> DataFrame:
    sum_aggs = (
        expr(f"sum({name}) AS {name}")
        for name in totals.columns
        if name.endswith(("_sum", "_count"))
    )
    return _with_dependence(
        totals.groupBy(*AREA_FERTILIZER_KEY).agg(
            expr("max(last_fetched_at) AS last_fetched_at"), *sum_aggs
        )
    )


def _with_dependence(totals: DataFrame) -> DataFrame:
    means = totals.selectExpr(
        "*", *(f"try_divide({name}_sum, {name}_count) AS {name}" for name in FLOWS)
    )
    return means.withColumn("dependence", dependence()).drop(*FLOWS)


def _unseen(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``earlier``, range-partitioned by fetch date."""
    combined = batch.selectExpr("*", "true AS is_new").unionByName(
        earlier.selectExpr("*", "false AS is_new")
    )
    # Nearly all reports are unique, so partial aggregation before the shuffle would only fill memory and spill.
    partitioned = range_partition(
        combined, "fetch_date", *batch.drop("fetch_date").columns
    )
    return (
        partitioned.groupBy(*batch.columns)
        .agg(expr("every(is_new) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _build_quality_flags(reports: DataFrame) -> DataFrame:
    return reports.selectExpr(
        "fetch_date",
        *(
            f"if({condition}, 1L, 0L) AS {name}"
            for name, condition in _QUALITY_COUNTS.items()
        ),
    )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("fetch_date").agg(
        *(expr(f"sum({name}) AS {name}") for name in _QUALITY_COUNTS)
    )
