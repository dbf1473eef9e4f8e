"""Small synthetic test cases with hand-computed results, covering ties, nulls and boundary conditions."""

from datetime import date, datetime
from statistics import stdev

from grainsight.plans import (
    commodities,
    countries,
    extracts,
    fertilizer,
    indicators,
    nutrition,
    outlook,
    phases,
    price_index,
    readings,
    spending,
)
from tests.builders import (
    COUNTRIES,
    NOON,
    STUNTING,
    make_feed_record,
    indicator,
    make_price_sheet_cells,
    sheet,
)
from tests.support import assert_rows_equal, read_rejects

IMPORTS = "Import Quantity"
EXPORTS = "Export Quantity"
USE = "Agricultural Use"
TAIWAN = "China, Taiwan Province of"


def make_download(download_id: int, dataset: str, *lines: str) -> tuple:
    return download_id, dataset, "url", NOON, "\r\n".join(lines)


def make_export_download(download_id: int, *rows: tuple) -> tuple:
    quoted_lines = (",".join(f'"{field}"' for field in row) for row in rows)
    return make_download(
        download_id, "phase_export", '"Title"', '"Header"', *quoted_lines
    )


def make_trade_flow_rows(
    area: str | None, year: int, values: dict[str, float | None], item: str = "Urea"
) -> list[tuple]:
    return [
        (area, element, item, year, value, None, NOON)
        for element, value in values.items()
    ]


def make_outlook_row(
    row_id: int,
    iso: str | None,
    cells: dict[int, str],
    subject="NGDPDPC",
    release="2022_1",
) -> dict:
    year_columns = {f"y{year}": text for year, text in cells.items()}
    return {
        "row_id": row_id,
        "release_code": release,
        "iso": iso,
        "subject_code": subject,
        **year_columns,
    }


def make_phase_counts(phase_3_count: int | None) -> tuple:
    """Return five phase counts that sum to 100 when the phase 3 count is not null."""
    return 100 - (phase_3_count or 0), 0, phase_3_count, 0, 0


def test_regional_rollup_uses_latest_record_even_if_incomplete(spark, tables):
    records = [
        make_feed_record(1, "AL", 2022, "Dec 2022", counts=make_phase_counts(1)),
        make_feed_record(2, "AL", None, "Jan 2018", counts=make_phase_counts(2)),
        make_feed_record(3, "AL", None, "Jan 2018", counts=make_phase_counts(30)),
        make_feed_record(4, "NA", 2022, "soon", counts=make_phase_counts(10)),
        make_feed_record(5, "NA", 2022, "Dec 2030", counts=make_phase_counts(5)),
        make_feed_record(6, "CN", 2021, "Jan 2022"),
        make_feed_record(7, "CN", 2022, "Jan 2021", counts=(1, 1, 1, 1)),
        make_feed_record(8, "LAC", 2022, "Jan 2022", counts=(0, 0, 0, 0, 0, 9)),
        make_feed_record(9, None, 2022, "Jan 2022"),
    ]
    expected = [
        ("region", "East", 1, 100, 30, 30.0),
        ("region", "not found", 2, 100, 10, 10.0),
        ("continent", "Africa", 2, 200, 40, 20.0),
        ("continent", "not found", 1, 0, 0, None),
        ("world", "World", 3, 200, 40, 20.0),
    ]
    assert_rows_equal(
        phases.phase_regional_rollup(
            spark, tables(phase_records=records, countries=COUNTRIES)
        ),
        expected,
    )


def test_backfill_uses_only_records_fetched_as_of_each_month(spark, tables):
    january = datetime(2022, 1, 31, 23, 59, 59)
    february = datetime(2022, 2, 1)
    records = [
        make_feed_record(
            1, "AL", 2021, "Nov 2021", counts=make_phase_counts(1), fetched_at=january
        ),
        make_feed_record(
            2,
            "NA",
            2021,
            "Nov 2021",
            counts=make_phase_counts(2),
            fetched_at=january,
            title="acute",
        ),
        make_feed_record(
            3, "CN", 2020, "Dec 2030", counts=make_phase_counts(4), fetched_at=january
        ),
        make_feed_record(
            4, "CN", 2021, "Jan 2021", counts=make_phase_counts(8), fetched_at=february
        ),
        make_feed_record(
            5,
            "TW",
            2021,
            "Dec 2021",
            counts=make_phase_counts(None),
            fetched_at=february,
            title=None,
        ),
        make_feed_record(6, None, 2022, "Dec 2030", fetched_at=datetime(2022, 5, 9)),
    ]
    totals_by_month = {1: (3, 7), 2: (3, 3), 3: (2, 2), 4: (1, 2), 5: (0, 0)}
    expected = [
        (date(2022, month, 1), *totals) for month, totals in totals_by_month.items()
    ]
    assert_rows_equal(
        phases.phase_validity_backfill(spark, tables(phase_records=records)), expected
    )


def test_phase_changes_skip_invalid_records_and_compare_across_gaps(spark, tables):
    records = [
        make_feed_record(1, "AL", 2030, "Jan 2019", counts=make_phase_counts(99)),
        make_feed_record(2, "AL", 2019, "jan 2019", counts=make_phase_counts(10)),
        make_feed_record(3, "AL", 2019, "Jan 2019", counts=make_phase_counts(None)),
        make_feed_record(4, "AL", 2020, "Jan 2020", counts=(0, 0, 0, 0, 0)),
        make_feed_record(5, "AL", None, "Jun 2022", counts=(10, 5, 3, 1, 1)),
        make_feed_record(6, "AL", 2022, "soon"),
        make_feed_record(7, None, 2022, "Jun 2022"),
    ]
    expected = [
        ("AL", date(2019, 1, 1), 2, 10, 10.0, None, None, None),
        ("AL", date(2022, 6, 1), 5, 5, 25.0, date(2019, 1, 1), -5, 15.0),
    ]
    assert_rows_equal(
        phases.phase_changes(spark, tables(phase_records=records)), expected
    )


def test_phase_totals_count_zeros_and_duplicates_but_not_blanks(spark, tables):
    valid_row = ("Aldora", "1,200", "0", "", "3", "", "a", "b", "IPC")
    non_numeric_row = ("X", 1, 1, 1, 1, "many", "a", "b", "CH")
    missing_source_row = ("X", 1, 1, 1, 1, 3, "a", "b", "")
    files = [
        make_export_download(1, valid_row, valid_row, non_numeric_row),
        make_export_download(2, missing_source_row),
    ]
    expected = [
        (1, "phase_2", 2400, 2),
        (1, "phase_3", 0, 2),
        (1, "phase_4", 0, 0),
        (1, "phase_5", 6, 2),
    ]
    assert_rows_equal(phases.phase_totals(spark, tables(downloads=files)), expected)


def test_reconciliation_assigns_first_matching_status(spark, tables):
    cases = {
        ("Atlantis", "", "Mar 2022"): (None, None, None, "unresolved"),
        ("Aldora", "", "mar 2022"): ("ALD", None, None, "no_record"),
        ("Aldora", "7", ""): ("ALD", 7, None, "no_record"),
        ("ALDORA", "", "Mar 2022"): ("ALD", None, 7, "incomplete"),
        ("Bévania", "7", "Mar 2022"): ("BEV", 7, None, "incomplete"),
        ("Bevania and Aldora", "7", "Mar 2022"): ("ALD", 7, 7, "equal"),
        ("Aldora", "5", "Mar 2022"): ("ALD", 5, 7, "differs"),
    }
    records = [
        make_feed_record(1, "AL", 2023, "Mar 2022", counts=make_phase_counts(5)),
        make_feed_record(2, "AL", 2022, "Mar 2022", counts=make_phase_counts(7)),
        make_feed_record(3, "AL", 2022, None, counts=make_phase_counts(7)),
        make_feed_record(4, "NA", 2022, "Mar 2022", counts=make_phase_counts(None)),
    ]
    download = make_export_download(
        1,
        *(
            (name, 0, 0, 0, 0, population, "Jan 2017", end, "IPC")
            for name, population, end in cases
        ),
    )
    data_dir = tables(downloads=[download], phase_records=records, countries=COUNTRIES)
    result = phases.phase_export_reconciliation(spark, data_dir)
    assert_rows_equal(
        result,
        [
            (1, line_no, line[0], *expected)
            for line_no, (line, expected) in enumerate(cases.items(), 3)
        ],
    )


def test_district_rates_are_weighted_by_positive_populations(spark, tables):
    rates = [
        ("ALD.1", 5.0),
        ("ALD.1", 15.0),
        ("ALD.2.1", 30.0),
        ("ALD.3", 99.0),
        ("ALD.4", 99.0),
        ("CHN.1", 5.0),
    ]
    populations = [
        ("ALD.1", 100.0),
        ("ALD.2.1", 300.0),
        ("ALD.3", 0.0),
        ("CHN.1", 400.0),
    ]
    excluded = [("ALD", 99.0), ("XXX.1", 99.0)]
    wide_rows = [indicator(code, {2020: rate}) for code, rate in rates + excluded] + [
        indicator("ALD.1", {2020: 99.0}, db=3)
    ]
    wide_rows += [
        indicator(code, {2020: count, 2021: count}, "DM.PPL.ALL")
        for code, count in populations + excluded
    ]
    expected = [
        ("country", "ALD", 2020, 2, 400.0, 25.0),
        ("country", "CHN", 2020, 1, 400.0, 5.0),
        ("continent", "Africa", 2020, 2, 400.0, 25.0),
        ("continent", "Asia", 2020, 1, 400.0, 5.0),
        ("world", "World", 2020, 3, 800.0, 15.0),
    ]
    assert_rows_equal(
        nutrition.district_stunting_rollup(
            spark, tables(indicator_wide=wide_rows, countries=COUNTRIES)
        ),
        expected,
    )


def test_spending_by_country_is_ratio_of_sums_across_name_variants(spark, tables):
    food_header = "Expenditure on food2"
    total_header = "Consumer expenditures3"
    rows_2018 = [
        ["Aldora", "10", "100", "7"],
        ["Aldora", "..", "5"],
        ["", "1", "1"],
        ["Atlantis", "1", "0"],
    ]
    rows = sheet(
        "a",
        "2018",
        [[], [], [None, food_header, total_header, food_header], *rows_2018],
    )
    rows += sheet(
        "a",
        "2020",
        [
            [],
            [],
            [None, total_header, food_header],
            ["North, ALDORA", "300", "90"],
            ["Mu", "0", "2"],
        ],
    )
    rows += sheet(
        "a", "2017", [[], [], [None, food_header, total_header], ["Aldora", "1", "1"]]
    )
    result = spending.food_spending_by_country(
        spark, tables(sheet_rows=rows, countries=COUNTRIES)
    )
    assert_rows_equal(
        result,
        [
            ("ALD", "Africa", 2, 100.0, 400.0, 25.0),
            ("not found", "not found", 2, 3.0, 0.0, None),
        ],
    )


def test_momentum_does_not_compare_across_gaps_and_uses_11_month_lookback(
    spark, tables
):
    cells = make_price_sheet_cells(
        {"Maize": [100, 999, 99, 0, 50, *[None] * 7, 200]}
    ) + [["2015M02", "110"]]
    result = commodities.price_momentum(
        spark, tables(sheet_rows=sheet("m", "Monthly Prices", cells))
    )
    volatility = stdev([10.0, -10.0])
    expected = [
        (date(2015, 1, 1), 100.0, None, None, 100.0, None),
        (date(2015, 2, 1), 110.0, 10.0, None, 105.0, None),
        (date(2015, 3, 1), 99.0, -10.0, None, 103.0, volatility),
        (date(2015, 5, 1), 50.0, None, None, 89.75, volatility),
        (date(2016, 1, 1), 200.0, None, 100.0, 114.75, volatility),
    ]
    assert_rows_equal(result.drop("path", "commodity"), expected)


def test_spike_requires_double_the_24_month_low_and_ends_at_gap(spark, tables):
    prices = [10, 19.99, 20, 30, None, 25, *[None] * 18, 21, 39]
    rows = sheet("m", "Monthly Prices", make_price_sheet_cells({"Maize": prices}))
    expected = [
        (date(2015, 3, 1), date(2015, 4, 1), 2, 30.0),
        (date(2015, 6, 1), date(2015, 6, 1), 1, 25.0),
        (date(2017, 1, 1), date(2017, 1, 1), 1, 21.0),
    ]
    assert_rows_equal(
        commodities.price_spike_episodes(spark, tables(sheet_rows=rows)).drop(
            "path", "commodity"
        ),
        expected,
    )


def test_crisis_comparison_uses_last_line_per_week(spark, tables):
    files = [
        make_download(
            1,
            "restrictions",
            "Week",
            "3,8,1,2",
            "2,9,9,9",
            "1,4,3,6",
            "2,8,NA,",
            "Note,50,50,50",
        ),
        make_download(2, "restrictions", "Week", "1,NA,1e3,0.5"),
    ]
    expected = [
        (1, 2008, 3, 8.0, 2, 6.0),
        (1, 2020, 2, 3.0, 1, 2.0),
        (1, 2022, 2, 6.0, 1, 4.0),
    ]
    result = price_index.restriction_crisis_comparison(spark, tables(downloads=files))
    assert_rows_equal(result, [*expected, (2, 2022, 1, 0.5, 1, None)])


def test_dependence_trend_window_is_row_weighted_and_spans_calendar_years(
    spark, tables
):
    facts = make_trade_flow_rows(
        "a", 2010, {IMPORTS: 10.0, EXPORTS: 5.0, USE: 50.0}
    ) + make_trade_flow_rows("a", 2010, {IMPORTS: 10.0})
    facts += make_trade_flow_rows(
        "a", 2012, {IMPORTS: 70.0, USE: None}
    ) + make_trade_flow_rows("a", 2013, {"Production": 1.0})
    for area, use in {"zero": 0.0, "negative": -4.0, "small": 1.0, None: 1.0}.items():
        facts += make_trade_flow_rows(
            area, 2010, {IMPORTS: 3.0, EXPORTS: 1.0, USE: use}
        )
    expected = [
        ("a", 2010, 10.0, True),
        ("a", 2012, 50.0, True),
        ("a", 2013, 0.0, False),
    ]
    expected += [
        ("zero", 2010, 0.0, True),
        ("negative", 2010, -50.0, True),
        ("small", 2010, 100.0, True),
    ]
    assert_rows_equal(
        fertilizer.dependence_trend(spark, tables(fertilizer_facts=facts)).drop(
            "fertiliser"
        ),
        expected,
    )


def test_continent_dependence_caps_net_imports_at_area_use(spark, tables):
    flows_by_area = {
        "Aldora": (90.0, 0.0, 10.0),
        "ALDORA": (25.0, 5.0, 20.0),
        "Bevania": (1.0, 9.0, 70.0),
        "Central Africa": (9.0, None, 9.0),
        "China": (9.0, 0.0, 0.0),
        "World": (9.0, 0.0, 9.0),
        "China, mainland": (1.0, 0.0, 4.0),
    }
    elements = (IMPORTS, EXPORTS, USE)
    facts = [
        row
        for area, values in flows_by_area.items()
        for row in make_trade_flow_rows(area, 2017, dict(zip(elements, values)))
    ]
    mainland = ("AAA", "AA", "Mainland", "mainland", "Europe", None)
    data_dir = tables(
        fertilizer_facts=facts + make_trade_flow_rows("Aldora", 2016, {USE: 999.0}),
        countries=[*COUNTRIES, mainland],
    )
    expected = [
        ("Africa", "Urea", 3, 100.0, 30.0, 30.0, 2),
        ("Europe", "Urea", 1, 4.0, 1.0, 25.0, 0),
    ]
    assert_rows_equal(fertilizer.continent_import_dependence(spark, data_dir), expected)


def test_exporter_concentration_sums_by_country_and_breaks_ties_by_lowest_code(
    spark, tables
):
    reports = [
        ("Bevania", 10.0),
        ("Bevania", 30.0),
        ("Bevania", None),
        ("Bévania", 20.0),
        (TAIWAN, 40.0),
    ]
    reports += [("China", 20.0), ("Aldora", 5.0), ("ALDORA", -5.0), ("World", 999.0)]
    facts = [
        row
        for area, value in reports
        for row in make_trade_flow_rows(area, 2019, {EXPORTS: value})
    ]
    facts += make_trade_flow_rows(
        "China", 2020, {EXPORTS: 999.0}
    ) + make_trade_flow_rows("China", 2019, {EXPORTS: 0.0}, "Potash")
    result = fertilizer.exporter_concentration(
        spark, tables(fertilizer_facts=facts, countries=COUNTRIES)
    )
    assert_rows_equal(result, [("Urea", 3, 100.0, "BEV", 40.0, 3600.0)])


def test_add_gdp_uses_latest_year_in_range_per_measure(spark, tables):
    outlook_rows = [
        make_outlook_row(1, "ALD", {2021: "1", 2022: "n/a"}),
        make_outlook_row(2, "ALD", {2021: "1,200.5", 2023: "9"}),
        make_outlook_row(3, "ALD", {2020: "9"}),
        make_outlook_row(4, "ALD", {2018: "-2"}, "NGDPD"),
        make_outlook_row(5, "ALD", {2022: "9"}, release="2022_2"),
        make_outlook_row(6, "BEV", {2015: "5", 2017: "7"}),
        make_outlook_row(7, None, {2022: "9"}),
    ]
    wide_rows = [indicator("ALD", {2022: 1.0})] * 2 + [
        indicator("BEV", {}),
        indicator(None, {2022: 3.0}),
    ]
    data_dir = tables(indicator_wide=wide_rows, outlook_wide=outlook_rows)
    columns = ("iso_code", "value", "gdp", "gdp_per_capita")
    expected = [("ALD", 1.0, -2e9, 1200.5)] * 2 + [
        ("BEV", None, None, None),
        (None, 3.0, None, None),
    ]
    assert_rows_equal(indicators.add_gdp(spark, data_dir).select(*columns), expected)
    earlier_df = indicators.add_gdp(spark, data_dir, year=2016, min_year=2015).filter(
        "gdp_per_capita IS NOT NULL"
    )
    assert_rows_equal(earlier_df.select(*columns), [("BEV", None, None, 5.0)])


def test_coverage_counts_distinct_country_years(spark, tables):
    wide_rows = [
        indicator("ALD", {2000: 1.0, 2017: 0.0}),
        indicator("ALD", {2017: 2.0, 2018: 2.0}),
    ]
    wide_rows += [
        indicator("BEV", {2017: 1.0}),
        indicator("CHN", {}),
        indicator("SSF", {2022: 1.0}, "OTHER"),
    ]
    expected = [
        (2, STUNTING, 2, 4, 100 * 4 / (23 * 6), 2018, 1),
        (2, "OTHER", 0, 0, 0.0, None, 0),
    ]
    assert_rows_equal(
        indicators.indicator_coverage(
            spark, tables(indicator_wide=wide_rows, countries=COUNTRIES)
        ),
        expected,
    )


def test_map_audit_ignores_header_duplicates_and_empty_rows(spark, tables):
    shapes = [
        (7, "", "ALD"),
        (5, "", "CHN"),
        (8, "", "ALD"),
        (9, "", None),
        (10, "", "BEV"),
    ]
    wide_rows = [
        indicator(code, {2000: 0.0}) for code in ("ALD", "ALD", "CHN", "ald", None)
    ]
    wide_rows += [indicator("BEV", {}), indicator("ALD", {}, "EMPTY")]
    result = indicators.map_coverage_audit(
        spark, tables(indicator_wide=wide_rows, map_shapes=shapes)
    )
    assert_rows_equal(result, [(2, STUNTING, 1, 1, 2), (2, "EMPTY", 0, 2, 0)])


def test_income_buckets_weight_each_country_code_equally(spark, tables):
    group_labels = [
        "High income",
        "Low income",
        None,
        "Lower middle income",
        "Low income",
        "Low income",
        "Unknown",
    ]
    groups = [
        (pos, code, group)
        for pos, (code, group) in enumerate(zip("AAABCDE", group_labels))
    ]
    values = [
        ("A", 0.0),
        ("A", 2.0),
        ("B", 2.0),
        ("C", 4.0),
        ("D", 13.0),
        ("E", 1e-12),
        ("F", 9.0),
    ]
    data_dir = tables(
        indicator_wide=[indicator(code, {2020: value}) for code, value in values],
        income_groups=groups,
    )
    expected = [
        (2020, "Low/lower middle income", 4, 5.0, 3.0),
        (2020, "Unknown", 1, 0.0, 0.0),
    ]
    assert_rows_equal(
        indicators.indicator_by_income_bucket(spark, data_dir).drop("db", "series"),
        expected,
    )


def test_gdp_as_of_join_looks_back_at_most_four_years_and_never_forward(spark, tables):
    wide_rows = [
        indicator("ALD", dict.fromkeys((2014, 2015, 2019, 2020), 1.0)),
        indicator("ALD", {2015: 3.0}),
    ]
    outlook_rows = [
        make_outlook_row(1, "ALD", {2015: "1", 2021: "9"}),
        make_outlook_row(2, "ALD", {2015: "2,000", 2018: "--"}),
    ]
    result = indicators.indicator_gdp_as_of(
        spark, tables(indicator_wide=wide_rows, outlook_wide=outlook_rows)
    )
    expected = [
        (2014, 1.0, None, None),
        (2015, 2.0, 2015, 2000.0),
        (2019, 1.0, 2015, 2000.0),
        (2020, 1.0, None, None),
    ]
    assert_rows_equal(result.drop("db", "series", "iso_code"), expected)


def test_gap_fill_interpolates_gaps_and_forward_fills_trailing_years(spark, tables):
    wide_rows = [
        indicator("A", {2017: -3.0, 2020: 4.0}),
        indicator("A", {2020: 8.0}),
        indicator("B", {}),
    ]
    result = indicators.indicator_gap_fill(
        spark, tables(indicator_wide=[*wide_rows, indicator(None, {2022: 1.0})])
    )
    methods = [
        "observed",
        "interpolated",
        "interpolated",
        "observed",
        "carried",
        "carried",
    ]
    values = [-3.0, 0.0, 3.0, 6.0, 6.0, 6.0]
    assert_rows_equal(
        result.drop("db", "series", "iso_code"), zip(range(2017, 2023), values, methods)
    )


def test_trends_require_two_years_and_interpolate_median_of_even_slope_count(
    spark, tables
):
    wide_rows = [
        indicator("A", {2000: 0.0, 2001: 1.0, 2002: 2.0, 2005: 10.0}),
        indicator("A", {2005: 30.0}),
    ]
    wide_rows += [indicator("B", {2000: 1.0}), indicator("B", {2000: 2.0})]
    # The six pairwise slopes are 1, 1, 1, 4, 4.75 and 6.
    expected = [("A", 4, 2000, 2005, 59 / 14, 2.5)]
    assert_rows_equal(
        indicators.indicator_trends(spark, tables(indicator_wide=wide_rows)).drop(
            "db", "series"
        ),
        expected,
    )


def test_revisions_compare_against_last_release_with_numeric_value(spark, tables):
    outlook_rows = [
        make_outlook_row(9, "ALD", {2020: "1,200", 2021: "5"}, release="2021_1"),
        make_outlook_row(
            8, "ALD", {2020: "1200.0", 2021: "n/a", 2022: "1"}, release="2021_2"
        ),
        make_outlook_row(1, "ALD", {2021: "7"}),
        make_outlook_row(2, "ALD", {2021: "-5"}),
        make_outlook_row(3, "ALD", {2021: "--"}),
        make_outlook_row(4, None, {2021: "1"}, release="2021_1"),
        make_outlook_row(5, None, {2021: "2"}),
    ]
    expected = [("ALD", "NGDPDPC", 2021, "2022_1", "2021_1", 5.0, -5.0, -10.0)]
    assert_rows_equal(
        outlook.outlook_revisions(spark, tables(outlook_wide=outlook_rows)), expected
    )


def test_country_profile_returns_nulls_for_missing_data(spark, tables):
    data_dir = tables(
        countries=COUNTRIES[:2],
        indicator_wide=[
            indicator("ALD", {2010: 9.0, 2015: 10.0}),
            indicator("ALD", {2015: 20.0}),
        ],
        outlook_wide=[
            make_outlook_row(1, "ALD", {2018: "1"}),
            make_outlook_row(2, "ALD", {2018: "2"}),
            make_outlook_row(3, "BEV", {2017: "3"}),
        ],
        income_groups=[
            (1, "ALD", "High income"),
            (2, "ALD", "Low income"),
            (3, "ALD", None),
        ],
        phase_records=[
            make_feed_record(1, "AL", 2022, None, counts=make_phase_counts(4)),
            make_feed_record(2, "AL", 2022, "Dec 2030"),
            make_feed_record(3, "NA", 2022, "Jan 2022"),
            make_feed_record(4, "NA", 2022, "Jan 2022", counts=make_phase_counts(None)),
        ],
    )
    full_profile = ("ALD", "Aldora", "Africa", 2015, 15.0, 2.0, "Low income", 4)
    partial_profile = ("BEV", "Bévania", "Africa")
    assert_rows_equal(
        countries.country_profile(spark, data_dir),
        [full_profile, (*partial_profile, *[None] * 5)],
    )


def test_undernourishment_trend_includes_all_source_labels_for_area(spark, awkward_dir):
    paired_df = nutrition.pair_measures(spark, awkward_dir)
    for area in ("China", "Taiwan"):
        trend = nutrition.undernourishment_trend(spark, awkward_dir, area=area)
        assert not trend.isEmpty()
        assert_rows_equal(trend, paired_df.filter(paired_df.area == area))
    assert nutrition.undernourishment_trend(spark, awkward_dir, area=TAIWAN).isEmpty()


def test_strict_number_parsing_keeps_missing_values_and_rejects_invalid_ones(
    spark, tables, out
):
    facts = [
        ("a", "i", "2000", value) for value in ("1,020.5", None, "", "<2.5", "1e3")
    ]
    values = readings.exact_hunger_values(
        spark, tables(undernourishment_facts=facts), output_dir=out
    )
    assert_rows_equal(values.select("value"), [(1020.5,), (None,), (None,)])
    assert read_rejects(out, "inexact_hunger_values", "value_text") == [
        ("1e3",),
        ("<2.5",),
    ]


def test_price_files_are_unioned_by_column_name(spark, tables):
    files = [
        make_download(
            1, "price_index", "Title", "Base", 'Date,,"Oils, Fats",', "2010-01,x,1,y"
        ),
        make_download(2, "price_index", "Title", "Base", "Rice,Date", "2,2010-02"),
    ]
    result = extracts.price_index_lowercase_columns(spark, tables(downloads=files))
    assert result.columns == ["download_id", "line_no", "date", "oils, fats", "rice"]
    assert_rows_equal(
        result, [(1, 4, "2010-01", "1", None), (2, 4, "2010-02", None, "2")]
    )
