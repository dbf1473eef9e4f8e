"""Tests for persisted state under late batches, replays, failures and restarts."""

import os
import re
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainsight import runtime
from grainsight.analysis import phase_history
from grainsight.plans import (
    fertilizer,
    fertilizer_sql,
    outlook,
    outlook_sql,
    phases,
    phases_sql,
    price_index,
    price_index_sql,
)
from grainsight.sources import keyed_table
from grainsight.sources.keyed_table import (
    DailyPartitionedLog,
    KeyedTable,
    create_empty_df,
)
from grainsight.sources.tables import read_table, store_table
from grainsight.streaming import links, links_sql, trade, trade_sql
from grainsight.streaming import phases as phase_streams
from grainsight.streaming import phases_sql as phase_streams_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import COUNTRIES, NOON, make_feed_record, create_df, write_rows
from tests.support import assert_matches_sql, assert_rows_equal

ROWS = generate_edge_case_tables(seed=1)


@pytest.fixture
def stop_during_write(monkeypatch):
    """Return a function that makes the nth state write fail, leaving its files without a _SUCCESS marker."""

    def inject_failure(write_number: int) -> None:
        call_counter = count(1)

        def failing_store_table(df, path, *partition_by):
            store_table(df, path, *partition_by)
            if next(call_counter) == write_number:
                Path(path, "_SUCCESS").unlink()
                raise OSError("stopped on purpose")

        monkeypatch.setattr(keyed_table, "store_table", failing_store_table)

    return inject_failure


def test_small_batches_are_written_as_changes_and_compacted_later(spark, out):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, out, StructType.fromDDL("id bigint, n bigint"), ["id"], sum_by_id
    )
    assert table.read().isEmpty()
    large_df = spark.range(50_000).selectExpr("id", "1L AS n")
    small_df = create_df(spark, "id bigint, n bigint", [(7, 10)])
    for batch_id, batch_df in [
        (0, large_df),
        (1, small_df),
        (1, small_df),
        (0, large_df),
    ]:
        table.upsert(batch_df, batch_id)
    assert_rows_equal(table.read().groupBy("n").count(), [(1, 49_999), (11, 1)])

    table.upsert(large_df, 2)
    table.upsert(small_df, 3)
    write_types = [
        directory.name.partition("-")[2] for directory in sorted(Path(out).iterdir())
    ]
    assert write_types == ["full", "changes", "changes", "full"]
    assert_rows_equal(table.read().filter("id IN (7, 8)"), [(7, 22), (8, 2)])
    assert len(table.superseded()) == 3


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            fertilizer.fertilizer_revision_upsert,
            "fertilizer_facts",
            fertilizer_sql.FERTILIZER_REVISION_UPSERT,
        ),
        (
            outlook.outlook_release_upsert,
            "outlook_wide",
            outlook_sql.OUTLOOK_RELEASE_UPSERT,
        ),
        (price_index.price_index_merge, "downloads", price_index_sql.PRICE_INDEX_MERGE),
    ],
    ids=["fertilizer", "outlook", "price index"],
)
def test_upserts_handle_write_failure_late_rows_and_replay(
    spark, tables, awkward_dir, out, stop_during_write, job, table, sql
):
    first_dir = tables(**{table: ROWS[table][::2]})
    second_dir = tables(**{table: ROWS[table][1::2]})
    stop_during_write(2)
    with pytest.raises(OSError, match="on purpose"):
        job(spark, first_dir, state_dir=out)
    job(spark, second_dir, state_dir=out)
    assert_matches_sql(job(spark, first_dir, state_dir=out), sql, awkward_dir)


def test_named_releases_can_be_applied_in_any_order(spark, awkward_dir, out):
    latest_release_df = outlook.outlook_release_upsert(
        spark, awkward_dir, releases=["2022_2"], state_dir=out
    )
    assert_rows_equal(
        latest_release_df.select("first_release").distinct(), [("2022_2",)]
    )
    result = outlook.outlook_release_upsert(
        spark, awkward_dir, releases=["2021_2", "2022_1"], state_dir=out
    )
    assert_matches_sql(result, outlook_sql.OUTLOOK_RELEASE_UPSERT, awkward_dir)


def test_facts_with_null_keys_are_written_to_rejects(spark, awkward_dir, out):
    fertilizer.fertilizer_revision_upsert(spark, awkward_dir, batches=1, state_dir=out)
    null_key_rows = [row for row in ROWS["fertilizer_facts"] if None in row[:4]]
    assert_rows_equal(
        spark.read.parquet(f"{out}/rejected/fertilizer_facts"), null_key_rows
    )


def test_history_updates_incrementally_and_replay_is_idempotent(
    spark, tables, awkward_dir, out
):
    records = sorted(ROWS["phase_records"], key=lambda record: record[0])
    early_dir = tables(phase_records=records[:150])
    late_dir = tables(phase_records=records[150:])
    for data_dir in (early_dir, late_dir, early_dir):
        history = phases.phase_snapshot_history(
            spark, data_dir, batches=1, state_dir=out
        )
    assert_matches_sql(history, phases_sql.PHASE_SNAPSHOT_HISTORY, awkward_dir)
    assert phase_history.compute_version_changes(
        history, read_table(spark, awkward_dir, "phase_records")
    ).isEmpty()


def test_history_handles_out_of_order_records(spark, tables, awkward_dir, out):
    records = sorted(ROWS["phase_records"], key=lambda record: record[0])
    for batch in (records[200::2], records[1::2], records[:201:2]):
        history = phases.phase_snapshot_history(
            spark, tables(phase_records=batch), batches=1, state_dir=out
        )
    assert_matches_sql(history, phases_sql.PHASE_SNAPSHOT_HISTORY, awkward_dir)


def test_late_record_retracts_superseded_versions(spark, tables, out):
    for year_by_record_id in ({1: 2019, 5: 2020, 6: 2021}, {3: 2022}):
        records = [
            make_feed_record(record_id, "AL", year, "Jan 2022")
            for record_id, year in year_by_record_id.items()
        ]
        history = phases.phase_snapshot_history(
            spark, tables(phase_records=records), batches=1, state_dir=out
        )
    assert_rows_equal(
        history.select("version", "record_id", "replaced_by"), [(1, 1, 3), (2, 3, None)]
    )


@pytest.mark.parametrize("blocks", [1, 500])
def test_history_is_independent_of_block_size(spark, awkward_dir, blocks):
    records = read_table(spark, awkward_dir, "phase_records")
    versions = phase_history.compute_version_changes(
        create_empty_df(spark, phase_history.history_schema()), records, blocks
    )
    assert_matches_sql(versions, phases_sql.PHASE_SNAPSHOT_HISTORY, awkward_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql", "failing_write"),
    [
        (
            phase_streams.stream_phase_snapshot,
            "phase_records",
            phase_streams_sql.STREAM_PHASE_SNAPSHOT,
            2,
        ),
        (
            phase_streams.stream_phase_alerts,
            "phase_records",
            phase_streams_sql.STREAM_PHASE_ALERTS,
            2,
        ),
        (
            trade.stream_import_dependence,
            "fertilizer_facts",
            trade_sql.STREAM_IMPORT_DEPENDENCE,
            2,
        ),
        (
            trade.stream_feed_monitor,
            "fertilizer_facts",
            trade_sql.STREAM_FEED_MONITOR,
            4,
        ),
        (links.stream_link_downloads, "downloads", links_sql.STREAM_LINK_DOWNLOADS, 4),
    ],
    ids=["snapshot", "alerts", "dependence", "monitor", "links"],
)
def test_stream_resumes_after_failure_without_losing_or_duplicating_rows(
    spark, tables, awkward_dir, out, stop_during_write, job, table, sql, failing_write
):
    data_dir = tables(countries=COUNTRIES)

    def write_input_file(part: int) -> None:
        write_rows(
            f"{data_dir}/{table}.parquet/{part}.parquet", table, ROWS[table][part::3]
        )

    write_input_file(0)
    write_input_file(1)
    stop_during_write(failing_write)
    with pytest.raises(Exception, match="on purpose"):
        job(spark, data_dir, state_dir=out)
    job(spark, data_dir, state_dir=out)

    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in [
        *Path(out).glob("*/progress/commits/1"),
        *Path(out).glob("*/progress/commits/.1.crc"),
    ]:
        commit_file.unlink()
    write_input_file(2)
    assert_matches_sql(job(spark, data_dir, state_dir=out), sql, awkward_dir)


def test_single_file_source_is_streamed_once_in_batches_and_must_not_change(
    spark, tables, out
):
    data_dir = tables(fertilizer_facts=ROWS["fertilizer_facts"])
    for _ in range(2):
        result = trade.stream_import_dependence(
            spark, data_dir, batches=3, state_dir=out
        )
    assert len(list(Path(out).glob("*/progress/commits/[0-9]"))) == 3
    assert_matches_sql(result, trade_sql.STREAM_IMPORT_DEPENDENCE, data_dir)

    # Update the mtime to simulate a same-size replacement, then overwrite the file with a smaller one.
    os.utime(f"{data_dir}/fertilizer_facts.parquet")
    with pytest.raises(ValueError, match="must be a folder"):
        trade.stream_import_dependence(spark, data_dir, state_dir=out)
    write_rows(
        f"{data_dir}/fertilizer_facts.parquet",
        "fertilizer_facts",
        ROWS["fertilizer_facts"][:5],
    )
    with pytest.raises(ValueError, match="must be a folder"):
        trade.stream_import_dependence(spark, data_dir, state_dir=out)


def test_daily_log_prunes_partitions_and_reads_few_files_after_many_batches(spark, out):
    log = DailyPartitionedLog(spark, out, StructType.fromDDL("id bigint"), "id div 100")
    for batch_id in [*range(20), 19]:
        log.append(
            create_df(spark, "id bigint", [(batch_id,), (100 * (batch_id + 1),)]),
            batch_id,
        )
    hot_day_df = log.read([0])
    sparse_days_df = log.read([5, 77])
    assert_rows_equal(hot_day_df, [(i,) for i in range(20)])
    assert (
        len({Path(file).parent for file in hot_day_df.inputFiles()}) <= 8
        and len(sparse_days_df.inputFiles()) == 1
    )
    assert (
        log.read().count() == 40
        and log.read([0], before=9).count() == 9
        and log.read([]).isEmpty()
    )


def test_daily_log_is_readable_as_plain_parquet_without_duplicates(spark, out):
    log = DailyPartitionedLog(spark, out, StructType.fromDDL("id bigint"), "id div 100")
    for batch_id in range(9):
        log.append(
            create_df(spark, "id bigint", [(batch_id,), (100 + batch_id,)]), batch_id
        )
    assert_rows_equal(
        spark.read.parquet(out).filter("day = 0").select("id"), [(i,) for i in range(9)]
    )


def test_replaying_partially_written_batch_preserves_duplicate_counts(spark, out):
    log = DailyPartitionedLog(spark, out, StructType.fromDDL("id bigint"), "id div 100")
    rows = [(1,), (1,), (100,), (None,)]
    for batch_id, batch in [(0, [(1,)]), (1, rows[:2]), (1, rows)]:
        log.append(create_df(spark, "id bigint", batch), batch_id)
    assert_rows_equal(log.read(), [(1,), *rows])
    assert_rows_equal(log.read([0, 1], before=1), [(1,)])


def test_append_distinct_returns_each_row_once_on_replay(spark, out):
    log = DailyPartitionedLog(spark, out, StructType.fromDDL("id bigint"), "id div 100")
    log.append(create_df(spark, "id bigint", [(0,)]), 0)
    rows = [(1,), (2,), (100,)]
    for batch in (rows[:2], rows):
        assert_rows_equal(
            log.append_distinct(create_df(spark, "id bigint", batch), [0, 1], 1), batch
        )
    assert_rows_equal(log.read(), [(0,), *rows])
    assert_rows_equal(log.read_at_least_once([0, 1], before=1), [(0,)])


def test_write_tasks_for_hot_day_scale_with_row_count(spark, tables, out, monkeypatch):
    monkeypatch.setattr(runtime, "_ROWS_PER_RANGE", 50)
    reports = [("a", "e", "i", 2018, float(value), None, NOON) for value in range(1000)]
    counts = trade.stream_feed_monitor(
        spark, tables(fertilizer_facts=reports), batches=1, state_dir=out
    )
    assert_rows_equal(counts.select("row_count"), [(1000,)])
    DailyPartitionedLog(
        spark, f"{out}/log", StructType.fromDDL("id bigint"), "id div 5000"
    ).append(spark.range(1500), 0)
    file_counts = [
        len(list(Path(out, log_dir).glob("day=*/*.parquet")))
        for log_dir in ("feed_monitor/seen", "log")
    ]
    assert file_counts == [20, 30]


def test_feed_monitor_shuffles_reports_once_per_batch(spark, awkward_dir, whole_plan):
    plan = whole_plan(trade.stream_feed_monitor(spark, awkward_dir, batches=3))
    assert (
        len(re.findall(r"Arguments: \w+partitioning\(.*(fetched_at|_hash)#", plan)) == 3
    )


def test_log_partitioned_by_batch_raises_instead_of_reading_as_empty(spark, out):
    Path(out, "batch=000000000000", "day=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="not partitioned by day"):
        DailyPartitionedLog(
            spark, out, StructType.fromDDL("id bigint"), "id div 100"
        ).read([0])


def test_feed_monitor_reads_only_affected_day_partition(
    spark, tables, out, monkeypatch
):
    data_dir = tables(countries=COUNTRIES)
    files_read = []
    original_unseen = trade._unseen
    reports = [
        ("a", "e", "i", 2018, 1.0, None, NOON + timedelta(days=day))
        for day in range(30)
    ]
    monkeypatch.setattr(
        trade,
        "_unseen",
        lambda new, old: files_read.append(old.inputFiles())
        or original_unseen(new, old),
    )
    for part, rows in enumerate([reports, reports[3:4]]):
        write_rows(
            f"{data_dir}/fertilizer_facts.parquet/{part}.parquet",
            "fertilizer_facts",
            rows,
        )
        counts = trade.stream_feed_monitor(spark, data_dir, state_dir=out)
    assert [len(files) for files in files_read] == [0, 1]
    assert_rows_equal(counts.select("row_count"), [(1,)] * 30)


def test_late_download_joins_only_its_own_link_without_recomputing_old_pairs(
    spark, tables, out, monkeypatch
):
    data_dir = tables(countries=COUNTRIES)
    join_counts = []
    original_join = links.many_to_many_join

    def make_page_row(download_id: int, name: str, days: int) -> tuple:
        return (
            download_id,
            "price_page",
            "page",
            NOON + timedelta(days),
            f'<a href="{name}">CSV</a>',
        )

    def make_file_row(download_id: int, name: str, days: int) -> tuple:
        return (
            download_id,
            "price_index",
            f"https://stats.example/{name}",
            NOON + timedelta(days, 60),
            "body",
        )

    def spy_join(pages, files, keys):
        join_counts.append((files.count(), original_join(pages, files, keys).count()))
        return original_join(pages, files, keys)

    monkeypatch.setattr(links, "many_to_many_join", spy_join)
    initial_rows = [
        make_page_row(1, "a", 0),
        make_file_row(2, "a", 0),
        make_file_row(3, "b", 0),
        make_page_row(4, "a", 9),
        make_file_row(5, "a", 9),
    ]
    for part, rows in enumerate(
        [
            initial_rows,
            [make_page_row(6, "a", 0), make_page_row(7, "a", 20)],
            [(8, "restrictions", "u", NOON, "")],
        ]
    ):
        write_rows(f"{data_dir}/downloads.parquet/{part}.parquet", "downloads", rows)
        matches = links.stream_link_downloads(spark, data_dir, state_dir=out)
    assert join_counts == [(3, 2), (1, 1), (0, 0)]
    assert_rows_equal(
        matches.select("page_id", "file_id"), [(1, 2), (4, 5), (6, 2), (7, None)]
    )
