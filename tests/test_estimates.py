"""Compare sketch estimates, name suggestions and comovement groups with brute-force reference implementations."""

from bisect import bisect_left, bisect_right
from functools import cache
from random import Random

import numpy as np

from grainsight.analysis.comovement import find_comovement_groups
from grainsight.analysis.trade import estimate_distinct_products
from grainsight.plans import (
    commodities_sql,
    countries,
    countries_sql,
    fertilizer,
    indicators,
    shared_sql,
)
from grainsight.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import COUNTRIES, NOON, indicator, make_price_sheet_cells, sheet
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows, run_sql

ROWS = generate_edge_case_tables(seed=1)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    rng = Random(5)
    large_series = [
        indicator(None, {2005: rng.lognormvariate(0, 2)}, "LARGE")
        for _ in range(30_000)
    ]
    data_dir = tables(indicator_wide=ROWS["indicator_wide"] + large_series)
    sorted_values_sql = f"""
        SELECT db, series, year, list(value ORDER BY value) FROM {shared_sql.INDICATOR_PANEL}
        WHERE value IS NOT NULL GROUP BY ALL"""
    values_by_key = {
        tuple(key): values for *key, values in run_sql(sorted_values_sql, data_dir)
    }
    for *key, size, p10, p50, p90 in collect_rows(
        indicators.indicator_quantiles(spark, data_dir)
    ):
        values = values_by_key.pop(tuple(key))
        assert size == len(values) and p10 <= p50 <= p90
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * size + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * size - 1
    assert not values_by_key


def test_approx_distinct_products_are_within_tolerance_for_any_year_range(
    spark, tables, out
):
    high_cardinality_rows = [
        ("Hub", None, f"Blend {i}", year, 1.0, None, NOON)
        for year in (2010, 2011, 2012)
        for i in range(0, 40_000, year - 2008)
    ]
    data_dir = tables(
        fertilizer_facts=[
            *ROWS["fertilizer_facts"],
            *high_cardinality_rows,
            ("Nameless", None, "", 2010, 1.0, None, NOON),
        ]
    )
    exact_counts_sql = """
        SELECT area, coalesce(year::varchar, 'all'), count(*), count(DISTINCT item) FROM fertilizer_facts
        WHERE area IS NOT NULL AND item IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
        GROUP BY area, ROLLUP (year)"""
    estimates = sorted(
        collect_rows(
            fertilizer.fertilizer_distinct_coverage(spark, data_dir, output_dir=out)
        )
    )
    for estimated, exact in zip(
        estimates, sorted(run_sql(exact_counts_sql, data_dir)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= 0.05 * exact[3]

    range_estimate = (
        estimate_distinct_products(
            spark.read.parquet(f"{out}/product_sketches"), 2011, 2012
        )
        .filter("area = 'Hub'")
        .first()
    )
    assert abs(range_estimate.products - 20_000) <= 1000


@cache
def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    substitution_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


def test_suggests_short_name_with_smallest_edit_distance(spark, tables):
    names = [
        "Adlora",
        "BÈVANIA",
        "Port,  Tiawan , Rep.",
        ",",
        "Cihna\t",
        "Dunholm",
        "😀hina",
        "x" * 150,
    ]
    data_dir = tables(
        countries=COUNTRIES,
        undernourishment_facts=[(name,) for name in names],
        fertilizer_facts=ROWS["fertilizer_facts"],
    )
    expected = []
    for (name,) in run_sql(
        f"SELECT name FROM ({countries_sql.RESOLVE_NAME}) WHERE match_count = 0",
        data_dir,
    ):
        parts = [part.strip(" ").lower() for part in name.split(",")]
        distance, iso3, short_name = min(
            (edit_distance(part, c[2].lower()), c[0], c[2])
            for part in parts
            for c in COUNTRIES
        )
        expected.append((name, iso3, short_name, distance))
    assert ("BÈVANIA", "BEV", "Bévania", 1) in expected
    assert_rows_equal(countries.name_suggestions(spark, data_dir), expected)


def test_correlated_commodities_are_grouped_transitively_across_tiles(spark, tables):
    rng = np.random.default_rng(3)
    shocks = rng.normal(0, 0.02, (30, 96))
    # Adjacent series share most of their shocks. The first and last share none, so they connect only transitively.
    prices = {
        f"link {i:02d}": list(100 * np.exp(shocks[i : i + 8].sum(axis=0).cumsum()))
        for i in range(12)
    }
    prices["gappy"] = [
        None if month % 9 == 0 else price
        for month, price in enumerate(prices["link 11"])
    ]
    prices["too short"] = prices["link 00"][:24] + [None] * 72
    prices["just long enough"] = prices["link 00"][:25] + [None] * 71
    prices["opposite"] = [1e4 / price for price in prices["link 00"]]
    prices |= {
        "flat": [5] * 96,
        "flat too": [7] * 96,
        "once": [1] + [None] * 95,
        "never": [None] * 96,
    }
    data_dir = tables(
        sheet_rows=sheet("market", "Monthly Prices", make_price_sheet_cells(prices))
    )

    for series_per_tile in (3, 100):
        groups = find_comovement_groups(
            read_table(spark, data_dir, "sheet_rows"), 0.7, 24, series_per_tile
        )
        assert_matches_sql(
            groups, commodities_sql.COMMODITY_COMOVEMENT_GROUPS, data_dir
        )
    assert ("market", "link 00", "gappy", 14) in collect_rows(groups)
