"""Streaming jobs for the hunger phase feed."""

from pyspark.sql import DataFrame, SparkSession

from grainsight.analysis.phases import ALERT_KEY, first_alerts, build_alerts
from grainsight.datasets import phase_feed
from grainsight.runtime import folder_or_new
from grainsight.sources.keyed_table import KeyedTable, create_empty_df
from grainsight.sources.schemas import PHASE_RECORDS
from grainsight.sources.tables import read_table
from grainsight.streaming.arrivals import (
    DEFAULT_NUM_BATCHES,
    process_available,
    read_table_stream,
)


def stream_phase_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    state_dir: str | None = None,
) -> DataFrame:
    """Maintain a snapshot of the latest analysis per area, upserting feed records as they arrive."""
    job_dir = f"{folder_or_new(spark, state_dir)}/phase_snapshot"
    countries = read_table(spark, data_dir, "countries")
    records = read_table_stream(
        spark, data_dir, "phase_records", PHASE_RECORDS, job_dir, batches
    )
    schema = phase_feed.build_snapshot_candidates(
        create_empty_df(spark, records.schema), countries
    ).schema
    snapshot_table = KeyedTable(
        spark, f"{job_dir}/table", schema, ["iso_code"], _get_latest_per_area
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot_table.upsert(
            phase_feed.build_snapshot_candidates(batch, countries), batch_id
        )

    process_available(records, process_batch, job_dir)
    return snapshot_table.read().drop("year")


def stream_phase_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    state_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per area, period and kind (widespread crisis or any catastrophe). Alerts are never retracted."""
    job_dir = f"{folder_or_new(spark, state_dir)}/phase_alerts"
    alerts = build_alerts(
        read_table_stream(
            spark, data_dir, "phase_records", PHASE_RECORDS, job_dir, batches
        )
    )
    alerts_table = KeyedTable(
        spark, f"{job_dir}/table", alerts.schema, ALERT_KEY, first_alerts
    )
    process_available(alerts, alerts_table.upsert, job_dir)
    return alerts_table.read()


def _get_latest_per_area(candidates: DataFrame) -> DataFrame:
    return phase_feed.keep_latest(candidates, "iso_code")
