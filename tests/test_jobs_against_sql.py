"""Verify that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from grainsight.catalog import discover_jobs
from tests.builders import COUNTRIES, SCHEMAS, write_tables
from tests.support import assert_matches_sql, assert_plan_scalable, get_sample_data_dir

JOBS = discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
SINGLE_STEP_JOBS = [
    name for name in JOBS if JOBS[name].__module__.endswith((".extracts", ".readings"))
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{**dict.fromkeys(SCHEMAS, []), "countries": COUNTRIES},
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, whole_plan, name):
    result = JOBS[name](spark, awkward_dir)
    assert_plan_scalable(whole_plan(result))
    assert_matches_sql(result, get_reference_sql(name), awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in SINGLE_STEP_JOBS]
)
def test_matches_sql_on_sample_tables(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "add_gdp",
        "commodity_prices",
        "continent_import_dependence",
        "food_share_vs_income",
        "pair_measures",
        "phase_export_reconciliation",
        "phase_snapshot_history",
        "price_index_history",
        "stream_link_downloads",
        "stunting_map",
        "top_k_per_series",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, awkward_dir, no_broadcast, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_fanout_round_trip",
        "indicator_panel",
        "outlook_release_upsert",
        "phase_regional_rollup",
        "phase_snapshot_history",
        "phase_validity_backfill",
        "stream_feed_monitor",
        "stream_link_downloads",
        "stunting_ranking",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        JOBS[name](spark, empty_dir),
        get_reference_sql(name),
        empty_dir,
        may_be_empty=True,
    )
