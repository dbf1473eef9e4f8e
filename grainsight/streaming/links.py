"""Join fetched pages to the downloads of the files they link to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from grainsight.datasets.price_index import (
    BASE_URL,
    FILES_DATASET,
    LINK_LABEL,
    PAGES_DATASET,
)
from grainsight.functions.links import extract_link
from grainsight.operators.joins import lookup, many_to_many_join
from grainsight.runtime import folder_or_new, materialize
from grainsight.sources.keyed_table import BatchLog, DailyPartitionedLog
from grainsight.sources.schemas import DOWNLOADS
from grainsight.streaming.arrivals import (
    DEFAULT_NUM_BATCHES,
    process_available,
    read_table_stream,
)

_MATCH_SCHEMA = "page_id bigint, link string, file_id bigint, delay_seconds bigint"
_MICROSECONDS = 1_000_000
_DAY = 86_400 * _MICROSECONDS


def stream_link_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay_seconds: int = 3600,
    label: str = LINK_LABEL,
    base_url: str = BASE_URL,
    batches: int = DEFAULT_NUM_BATCHES,
    state_dir: str | None = None,
) -> DataFrame:
    """Left join each page with a link to the downloads of that file in the next ``max_delay_seconds``.

    Either side may arrive first. A match is emitted in the micro-batch containing the later arrival.
    """
    job_dir = f"{folder_or_new(spark, state_dir)}/link_downloads"
    max_delay_micros = int(max_delay_seconds) * _MICROSECONDS
    downloads = read_table_stream(
        spark, data_dir, "downloads", DOWNLOADS, job_dir, batches
    )
    fetch_events = _prepare_fetch_events(downloads, label, base_url, max_delay_micros)
    slots_per_day = max(_DAY // max(max_delay_micros, 1), 1)
    fetch_log = DailyPartitionedLog(
        spark, f"{job_dir}/fetches", fetch_events.schema, f"slot div {slots_per_day}"
    )
    match_log = BatchLog(spark, f"{job_dir}/matches", StructType.fromDDL(_MATCH_SCHEMA))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_fetches = materialize(batch)
        candidate_keys = new_fetches.selectExpr(
            "link", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        fetch_history = fetch_log.read(
            fetch_log.days_of(candidate_keys), before=batch_id
        )
        prior_fetches = materialize(
            lookup(fetch_history, candidate_keys, ["link", "slot"], "left_semi")
        )
        fetch_log.append(new_fetches, batch_id)
        match_log.append(
            _join_new_fetches(new_fetches, prior_fetches, max_delay_micros), batch_id
        )

    process_available(fetch_events, process_batch, job_dir)
    matches = match_log.read()
    pages = (
        fetch_log.read().filter("is_page").selectExpr("download_id AS page_id", "link")
    )
    unmatched_pages = pages.join(
        matches.select("page_id").distinct(), "page_id", "left_anti"
    )
    return matches.unionByName(unmatched_pages, allowMissingColumns=True)


def _prepare_fetch_events(
    downloads: DataFrame, label: str, base_url: str, max_delay_micros: int
) -> DataFrame:
    """Select linking pages and fetched files, without bodies, in time buckets (``slot``) as wide as the max delay."""
    is_page = col("dataset") == PAGES_DATASET
    is_file = (col("dataset") == FILES_DATASET) & col("body").isNotNull()
    link = when(is_page, extract_link("body", label, base_url)).when(
        is_file, col("url")
    )
    # Subtracting two TIMESTAMP_NTZ values is independent of the time zone, unlike the usual epoch conversions.
    micros_expr = f"bigint(CAST(fetched_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * {_MICROSECONDS})"
    return (
        downloads.select(
            "download_id",
            is_page.alias("is_page"),
            link.alias("link"),
            expr(f"{micros_expr} AS micros"),
        )
        .filter("link IS NOT NULL")
        .selectExpr("*", f"micros div {max(max_delay_micros, 1)} AS slot")
    )


def _join_new_fetches(
    new_fetches: DataFrame, prior_fetches: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Return the page-file matches in which at least one side is new.

    A page can only match files in its own slot or the next. Including the slot in the join key avoids
    a Cartesian product of pages and files for frequently fetched URLs. The key also includes
    ``file_is_new``: new pages join to both new and prior files, while prior pages join only to new files.
    """
    fetches = new_fetches.selectExpr("*", "true AS is_new").unionByName(
        prior_fetches.selectExpr("*", "false AS is_new")
    )
    pages = (
        fetches.filter("is_page")
        .withColumn(
            "file_is_new", expr("explode(if(is_new, array(true, false), array(true)))")
        )
        .withColumn("slot", expr("explode(array(slot, slot + 1))"))
        .selectExpr(
            "link", "slot", "file_is_new", "struct(download_id, micros) AS page"
        )
    )
    files = fetches.filter("NOT is_page").selectExpr(
        "link", "slot", "is_new AS file_is_new", "struct(download_id, micros) AS file"
    )
    return (
        many_to_many_join(pages, files, ["link", "slot", "file_is_new"])
        .filter(f"file.micros - page.micros BETWEEN 0 AND {max_delay_micros}")
        .selectExpr(
            "page.download_id AS page_id",
            "link",
            "file.download_id AS file_id",
            f"(file.micros - page.micros) div {_MICROSECONDS} AS delay_seconds",
        )
    )
