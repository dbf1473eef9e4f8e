"""Tests for shuffle behavior in expensive jobs and for correctness on skewed keys and edge-case rows."""

import re

import pytest

from grainsight.operators.skew import detect_hot_keys
from grainsight.plans import indicators, outlook, outlook_sql, phases, phases_sql
from tests.builders import COUNTRIES, make_feed_record, indicator
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    get_shuffle_keys,
    read_parquet_rows,
)


def make_outlook_row(
    row_id: int, release: str, iso: str | None, subject: str | None = "NGDPD", **cells
) -> dict:
    return {
        "row_id": row_id,
        "release_code": release,
        "iso": iso,
        "subject_code": subject,
        **cells,
    }


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_detects_hot_key(spark, hot_key):
    df = spark.range(50_000).selectExpr(f"if(id % 5 = 0, {hot_key}, id) AS key")
    key_stats = detect_hot_keys(df, ["key"])
    assert key_stats.rows == 50_000
    assert df.filter(~key_stats.is_hot).filter(f"key <=> {hot_key}").isEmpty()
    assert 10_000 <= df.filter(key_stats.is_hot).count() < 10_100


def test_outlook_upsert_shuffles_by_series_with_no_extra_shuffle_to_write_changes(
    spark, tables, whole_plan
):
    rows = [
        make_outlook_row(1, "2021_1", "ALD", y2020="1"),
        make_outlook_row(2, "2021_2", "ALD", y2020="2"),
    ]
    result = outlook.outlook_release_upsert(spark, tables(outlook_wide=rows))
    shuffles = [
        keys for keys in get_shuffle_keys(whole_plan(result)) if "iso_code" in keys
    ]
    assert shuffles == [("iso_code", "indicator")] * 2


@pytest.mark.parametrize(
    "other_series", [0, 20_000], ids=["many changes", "few changes"]
)
def test_outlook_upsert_resolves_edge_case_rows_on_read(spark, tables, other_series):
    rows = [
        make_outlook_row(1, "2021_1", "ALD", y2019="1", y2020="2"),
        make_outlook_row(3, "2021_2", "ALD", y2019="n/a", y2020="3"),
        make_outlook_row(2, "2021_2", "ALD", y2020="9", y2021="-1,000.5"),
        make_outlook_row(4, "2021_2", "", y2020="6"),
        make_outlook_row(4, "2021_2", "", y2020="5"),
        make_outlook_row(5, "2021_2", None, y2020="7"),
        make_outlook_row(6, "2021_2", "ALD", None, y2020="8"),
        make_outlook_row(7, "2021_2", "BEV"),
        *(
            make_outlook_row(10 + i, "2021_1", f"ALD.{i}", y2014=str(i))
            for i in range(other_series)
        ),
    ]
    result = outlook.outlook_release_upsert(spark, tables(outlook_wide=rows))
    expected = [
        ("ALD", "NGDPD", 2019, 1.0, "2021_1", "2021_1"),
        ("ALD", "NGDPD", 2020, 3.0, "2021_2", "2021_1"),
        ("ALD", "NGDPD", 2021, -1000.5, "2021_2", "2021_2"),
        ("", "NGDPD", 2020, 6.0, "2021_2", "2021_2"),
    ]
    assert_rows_equal(result.filter("year > 2014"), expected)


def test_outlook_upsert_deduplicates_hot_series_before_writing(spark, tables, out):
    rows = [
        make_outlook_row(i, "2021_2", "ALD", y2020=str(-i)) for i in range(2, 6_000)
    ]
    rows += [
        make_outlook_row(0, "2021_1", "ALD", y2020="1"),
        make_outlook_row(1, "2021_2", "BEV", y2020="2"),
    ]
    data_dir = tables(outlook_wide=rows)
    result = outlook.outlook_release_upsert(spark, data_dir, state_dir=out)
    assert_matches_sql(result, outlook_sql.OUTLOOK_RELEASE_UPSERT, data_dir)
    assert len(read_parquet_rows(f"{out}/outlook_current")) == 3


def test_history_shuffles_once_per_in_order_batch(spark, tables, whole_plan):
    # One area has enough records to be split into blocks. Years trend upward, but not monotonically.
    records = [
        make_feed_record(
            i, "AL" if i % 3 else f"Z{i % 50}", 2000 + i // 60 - i % 4, "Jan 2022"
        )
        for i in range(900)
    ]
    data_dir = tables(phase_records=records, countries=COUNTRIES)
    history = phases.phase_snapshot_history(spark, data_dir)
    summary_shuffle_keys = [("country",), ("country", "block", "year", "to_date")]
    shuffles = [
        keys
        for keys in get_shuffle_keys(whole_plan(history))
        if keys not in summary_shuffle_keys
    ]
    assert shuffles == [
        ("country", "block"),
        ("country", "block"),
        ("country", "version"),
    ]
    assert_matches_sql(history, phases_sql.PHASE_SNAPSHOT_HISTORY, data_dir)


@pytest.mark.parametrize("other_areas", [0, 500], ids=["busy area", "quiet area"])
def test_history_handles_duplicate_and_incomplete_records(
    spark, tables, out, other_areas
):
    records = [
        make_feed_record(1, "AL", 2020, "Jan 2020"),
        *[make_feed_record(2, "AL", 2021, "Jan 2021")] * 2,
        make_feed_record(3, None, 2022, "Jan 2022"),
        make_feed_record(4, "AL", 2021, "soon", counts=()),
        make_feed_record(5, "AL", None, None),
        make_feed_record(6, "AL", 2023, "Jan 2023"),
        *(
            make_feed_record(10 + i, f"Z{i}", 2020, "Jan 2020")
            for i in range(other_areas)
        ),
    ]
    history = phases.phase_snapshot_history(
        spark, tables(phase_records=records), batches=1, state_dir=out
    )
    versions = history.filter("record_id < 10")
    expected = [(1, 1, 2, 15), (3, 2, 4, 15), (4, 4, 5, None), (5, 5, None, 15)]
    assert_rows_equal(
        versions.select("version", "record_id", "replaced_by", "phase_3plus"), expected
    )


def test_history_batch_writes_only_new_or_closed_versions(spark, tables, out):
    for batch in (
        [(1, "AL", 2021), (2, "CN", 2021)],
        [(3, "AL", 2020), (4, "CN", 2022)],
        [(5, None, 2023)],
        [],
    ):
        records = [make_feed_record(*record, "Jan 2022") for record in batch]
        history = phases.phase_snapshot_history(
            spark, tables(phase_records=records), batches=1, state_dir=out
        )
    assert sorted(
        row["record_id"]
        for row in read_parquet_rows(f"{out}/phase_history/000000000001-changes")
    ) == [2, 4]
    assert_rows_equal(
        history.select("record_id", "replaced_by"), [(1, None), (2, 4), (4, None)]
    )


def test_income_buckets_average_duplicates_before_shuffles_and_compute_medians_after(
    spark, awkward_dir
):
    plan = get_physical_plan(indicators.indicator_by_income_bucket(spark, awkward_dir))
    steps = re.findall(
        r"Functions .*(partial_avg|partial_percentile)|Arguments: (hash)partitioning\(db#",
        plan,
    )
    assert ["".join(step) for step in steps] == [
        "partial_avg",
        "hash",
        "hash",
        "partial_percentile",
    ]


def test_income_buckets_handle_duplicates_null_keys_and_empty_rows(spark, tables):
    groups = [
        (0, "A", "Low income"),
        (1, "", "Low income"),
        (2, None, "Low income"),
        (3, "B", "High income"),
    ]
    wide_rows = [
        indicator("A", {2020: 1.0}),
        indicator("A", {2020: 3.0, 2021: 5.0}),
    ] * 3_000
    wide_rows += [
        indicator("", {2020: 8.0}),
        indicator(None, {2020: 99.0}),
        indicator("B", {}),
    ]
    result = indicators.indicator_by_income_bucket(
        spark, tables(indicator_wide=wide_rows, income_groups=groups)
    )
    expected = [
        (2020, "Low/lower middle income", 2, 5.0, 5.0),
        (2021, "Low/lower middle income", 1, 5.0, 5.0),
    ]
    assert_rows_equal(result.drop("db", "series"), expected)
    assert indicators.indicator_by_income_bucket(
        spark, tables(indicator_wide=[], income_groups=groups)
    ).isEmpty()
