"""Test report output files and the parameters that control them."""

from datetime import date
from pathlib import Path

import pytest

from grainsight.datasets import phase_feed
from grainsight.datasets.fertilizer import FLOWS
from grainsight.operators.columns import MissingColumnsError
from grainsight.plans import (
    commodities,
    fertilizer,
    indicators,
    nutrition,
    outlook,
    phases,
    price_index,
    spending,
)
from grainsight.sources.tables import read_table
from tests.builders import (
    COUNTRIES,
    NOON,
    POTASH,
    make_feed_record,
    indicator,
    make_price_sheet_cells,
    sheet,
)
from tests.support import (
    assert_rows_equal,
    read_csv_files,
    read_rejects,
    collect_rows,
    read_parquet_rows,
)

INDEX_HEADER = [
    "url",
    "date",
    "Food Price Index",
    "Meat",
    "Dairy",
    "Cereals",
    "Vegetable Oil",
    "Sugar",
    "date_popup",
]
CRISES = [
    "Food Price Crisis[2008]",
    "Covid-19 [2020]",
    "Russia's war in Ukraine [2022]",
]
INDICES = ["Agriculture", "Food", "Oils & Meals", "Grains", "Other Food", "Fertilizers"]
PRICES = ["Palm oil", "Sunflower oil", "Maize", "Wheat"]


@pytest.mark.parametrize(
    ("report", "output", "header"),
    [
        (price_index.price_index_history, "fao_fpi_main", INDEX_HEADER),
        (price_index.price_index_recent, "fao_fpi_scrolly", INDEX_HEADER),
        (
            price_index.export_restrictions,
            "ifpri_restriction",
            ["download_id", "Week", *CRISES],
        ),
        (
            commodities.commodity_price_history,
            "food_commodity_chart",
            ["path", "period", *PRICES, "date_popup"],
        ),
        (
            commodities.commodity_index_history,
            "index_chart",
            ["path", "period", *INDICES],
        ),
        (nutrition.undernourishment_trend, "undernourishment_world", None),
        (nutrition.stunting_map, "stunting_map", None),
        (nutrition.stunting_vs_gdp, "stunting_vs_gdppc", None),
        (indicators.top_k_per_series, "series_rankings", None),
        (spending.food_share_vs_income, "food_share_chart", None),
        (fertilizer.dependence_map, "potash_map", None),
        (phases.phase_snapshot_valid, "IPC_table", None),
    ],
)
def test_report_overwrites_output_with_returned_rows(
    spark, awkward_dir, out, report, output, header
):
    Path(out, output).mkdir(parents=True)
    Path(out, output, "stale.csv").write_text("from,an,earlier,run\n")
    result = report(spark, awkward_dir, output_dir=out)
    written_header, records = read_csv_files(f"{out}/{output}")

    converters = [
        {"double": float, "boolean": lambda cell: str(cell).lower()}.get(dtype, str)
        for _, dtype in result.dtypes
    ]

    def normalize_row(row) -> tuple:
        return tuple(
            None if cell in (None, "") else convert(cell)
            for cell, convert in zip(row, converters, strict=True)
        )

    assert records and written_header == (header or result.columns)
    assert_rows_equal(
        map(normalize_row, records), map(normalize_row, collect_rows(result))
    )


def test_ranking_is_written_in_order_for_custom_series(spark, tables, out):
    rates = {
        "ALD": 5.0,
        "BEV": 9.0,
        "CHN": 5.0,
        "DUN": 1.0,
        "ALD.1": 99.0,
        "WLD": 50.0,
        "SSF": 60.0,
    }
    rows = [
        indicator(code, {2001: 70.0, 2010: rate}, "OTHER", db=11)
        for code, rate in rates.items()
    ]
    data_dir = tables(
        countries=COUNTRIES,
        indicator_wide=[*rows, indicator("DUN", {2020: 80.0}, "OTHER")],
    )
    nutrition.stunting_ranking(
        spark, data_dir, db=11, series="OTHER", count=2, benchmark="WLD", output_dir=out
    )
    _, records = read_csv_files(f"{out}/stunting_top_countries_bar")
    assert [record[:2] for record in records] == [
        ["1", "BEV"],
        ["2", "ALD"],
        ["3", "WLD"],
    ]


def test_live_rankings_write_snapshot_and_one_file_per_phase(spark, tables, out):
    records = [
        make_feed_record(1, "AL", 2022, "nov 2022", counts=(1, 2, 19_903_994, 0, 0)),
        make_feed_record(2, "LAC", 2022, "soon", counts=(1, 7, 5, 0, 0), title="Other"),
    ]
    phases.phase_rankings_live(
        spark, tables(countries=COUNTRIES, phase_records=records), output_dir=out
    )
    assert read_csv_files(f"{out}/ipc_data")[1] == [
        [
            "ALD",
            "Aldora",
            "1",
            "2",
            "19903994",
            "0",
            "0",
            "19903994",
            "Jan 2017",
            "Nov 2022",
            "IPC",
        ],
        ["LAC", "LAC", "1", "7", "5", "0", "0", "5", "Jan 2017", "", "CH"],
    ]
    assert read_csv_files(f"{out}/ipc_phase_2") == (
        ["country", "phase_2", "period_start", "period_end", "source"],
        [
            ["LAC", "7", "Jan 2017", "", "CH"],
            ["Aldora", "2", "Jan 2017", "Nov 2022", "IPC"],
        ],
    )
    assert read_csv_files(f"{out}/ipc_phase_3plus")[1][0][:2] == ["Aldora", "19903994"]
    assert read_csv_files(f"{out}/ipc_phase_5") == (
        ["country", "phase_5", "period_start", "period_end", "source"],
        [],
    )


def test_export_rankings_are_written_in_order_per_download(spark, awkward_dir, out):
    rankings_df = phases.phase_rankings_export(
        spark, awkward_dir, output_dir=out
    ).filter("phase = 'phase_4'")
    header, records = read_csv_files(f"{out}/ipc_phase_4")
    assert header[:3] == ["download_id", "country", "phase_4"]
    written_rows = sorted(
        ((int(record[0]), int(record[2])) for record in records),
        key=lambda record: record[0],
    )
    assert written_rows == collect_rows(
        rankings_df.orderBy("download_id", "position").select("download_id", "people")
    )
    assert read_rejects(out, "phase_export_lines", "download_id", "line_no")


def test_validity_uses_as_of_date_without_fallback_to_older_analyses(spark, tables):
    records = [
        make_feed_record(1, "AL", 2020, "Dec 2030"),
        make_feed_record(2, "AL", 2021, "Sep 2019"),
        make_feed_record(3, "CN", 2021, "Oct 2019"),
        make_feed_record(4, "NA", 2021, "Aug 2019", title="Other"),
        make_feed_record(5, "DU", 2021, "Jul 2019", title="Other"),
    ]
    data_dir = tables(countries=COUNTRIES, phase_records=records)
    assert_rows_equal(
        phases.phase_snapshot_valid(spark, data_dir, as_of="2020-01-31").select(
            "iso_code"
        ),
        [("CHN",), ("BEV",)],
    )
    assert_rows_equal(
        phases.filter_still_valid(spark, data_dir, as_of=date(2020, 1, 1)).select(
            "record_id"
        ),
        [(1,), (3,), (4,)],
    )


def test_snapshot_can_keep_all_valid_analyses_per_area(spark, tables):
    records = [
        make_feed_record(i, "AL", 2020, end)
        for i, end in enumerate(["Jan 2019", "Dec 2019", "Jun 2020"])
    ]
    data_dir = tables(countries=COUNTRIES, phase_records=records)
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("phase_records", "countries")
    )
    valid_df = phase_feed.snapshot(*input_dfs, latest=False, valid_on="2020-01-01")
    assert_rows_equal(
        valid_df.select("iso_code", "to_date"),
        [("ALD", date(2019, 12, 1)), ("ALD", date(2020, 6, 1))],
    )


def test_every_record_is_accepted_or_quarantined(spark, awkward_dir, out):
    phases.phase_record_validation(spark, awkward_dir, output_dir=out)
    accepted, quarantined = (
        read_parquet_rows(f"{out}/phase_records_{name}")
        for name in ("accepted", "quarantine")
    )
    assert (
        accepted
        and quarantined
        and all(record.pop("problems") for record in quarantined)
    )
    records = read_parquet_rows(f"{awkward_dir}/phase_records.parquet")
    assert sorted(accepted + quarantined, key=repr) == sorted(records, key=repr)


def test_import_dependence_fills_nulls_before_capping(spark, tables):
    cases = {
        (50, 10, 80): (40.0, 40.0, 50.0),
        (10, 50, 80): (-40.0, 0.0, 0.0),
        (500, 0, 80): (500.0, 500.0, 100.0),
        (50, 10, 0): (40.0, 40.0, 0.0),
        (50, None, 80): (0.0, 0.0, 0.0),
        (50, 10, None): (40.0, 40.0, 0.0),
        (50, 10, -80): (40.0, 40.0, -50.0),
    }
    facts = [
        (str(flows), element, POTASH, 2011, value, None, NOON)
        for flows in cases
        for element, value in zip(FLOWS.values(), flows)
    ]
    excluded_facts = [
        ("elsewhere", "Production", "Urea", 2011, 1, None, NOON),
        ("later", "Production", POTASH, 2018, 1, None, NOON),
    ]
    result = fertilizer.import_dependence(
        spark,
        tables(fertilizer_facts=facts + excluded_facts),
        years=[2011],
        fertilizers=[POTASH],
    )
    metrics_df = result.select(
        "area", "net_import_quantity", "net_import_quantity_adj", "dependence"
    )
    assert_rows_equal(
        metrics_df, [(str(flows), *expected) for flows, expected in cases.items()]
    )


def test_fact_table_missing_required_column_raises(spark, tables):
    data_dir = tables(countries=COUNTRIES)
    spark.sql(
        "SELECT 'a' AS area, 'b' AS item, 2018 AS year, 1D AS value"
    ).write.parquet(f"{data_dir}/fertilizer_facts.parquet")
    with pytest.raises(
        MissingColumnsError, match=r"fertilizer_facts lacks the column\(s\) element"
    ):
        fertilizer.fertilizer_balance(spark, data_dir)


def test_price_history_accepts_custom_commodities(spark, tables, out):
    cells = make_price_sheet_cells(
        {"Rice, Thai 5%": [330], "Potash, std. grade": [400]}
    )
    data_dir = tables(sheet_rows=sheet("market", "Monthly Prices", cells))
    commodities.commodity_price_history(
        spark,
        data_dir,
        commodities=["Potash, std. grade", "Tea", "Rice "],
        output_dir=out,
    )
    assert read_csv_files(f"{out}/food_commodity_chart") == (
        ["path", "period", "Potash, std. grade", "Tea", "Rice", "date_popup"],
        [["market", "2015-01-01", "400.0", "", "330.0", "2015-01-01"]],
    )


def test_price_sheet_row_offsets_and_base_month_are_configurable(spark, tables):
    cells = make_price_sheet_cells({"Maize": [100, 250, 150]})
    prices_df = commodities.commodity_prices(
        spark,
        tables(sheet_rows=sheet("m", "Monthly Prices", cells[3:])),
        header_row=1,
        first_data_row=5,
    )
    assert_rows_equal(
        prices_df.select("commodity", "price"), [("Maize", 250.0), ("Maize", 150.0)]
    )
    data_dir = tables(sheet_rows=sheet("m", "Monthly Prices", cells))
    change_df = commodities.price_change_since_baseline(
        spark, data_dir, base_month="2015-01-20"
    )
    assert_rows_equal(
        change_df.select("peak_period", "change_percent", "doubled"),
        [(date(2015, 2, 1), 50.0, True)],
    )


def test_unknown_commodity_index_raises(spark, awkward_dir):
    history_df = commodities.commodity_index_history(
        spark, awkward_dir, indices=["Other Raw Mat."]
    )
    assert history_df.columns[2:] == ["other_raw_mat"]
    with pytest.raises(ValueError, match="Spices"):
        commodities.commodity_index_history(
            spark, awkward_dir, indices=["Food", "Spices"]
        )


def test_index_sheets_with_wrong_column_count_are_written_to_rejects(
    spark, tables, out
):
    rows = [
        *sheet("fits", "Monthly Indices", [["a"], ["1"] * 16]),
        *sheet("wide", "Monthly Indices", [["1"] * 17]),
    ]
    commodities.commodity_indices(spark, tables(sheet_rows=rows), output_dir=out)
    assert read_rejects(out, "index_sheets", "path", "width") == [("wide", 17)]


def test_spending_sheets_with_missing_column_are_written_to_rejects(spark, tables, out):
    rows = sheet(
        "budgets",
        "2019",
        [[], [], [None, "Expenditure on food2", "All spending"], ["Aldora", "1", "2"]],
    )
    data_dir = tables(
        sheet_rows=rows, countries=COUNTRIES, outlook_wide=[], income_groups=[]
    )
    assert spending.food_share_vs_income(spark, data_dir, output_dir=out).isEmpty()
    rejects = read_rejects(out, "spending_sheets", "path", "sheet", "missing")
    assert rejects == [("budgets", "2019", ["Consumer expenditures3"])]


def test_gdp_release_and_year_range_are_configurable(spark, tables):
    fields = {
        "iso": "ALD",
        "subject_code": "NGDPD",
        "y2014": "1",
        "y2015": "1,002.5",
        "y2016": "--",
        "y2017": "3",
    }
    data_dir = tables(outlook_wide=[{"row_id": 1, "release_code": "2021_2", **fields}])
    assert_rows_equal(
        outlook.gdp_latest(
            spark, data_dir, release="2021_2", target_year=2016, min_year=2014
        ),
        [("ALD", "gdp", 2015, 1002.5e9)],
    )
    assert outlook.gdp_latest(
        spark, data_dir, release="2021_2", target_year=2016
    ).isEmpty()
    assert_rows_equal(
        outlook.as_of_year(spark, data_dir, indicators=["NGDPD"], min_year=2000).select(
            "value"
        ),
        [(3.0,)],
    )
    assert outlook.as_of_year(
        spark, data_dir, indicators=["DEBT"], min_year=2000
    ).isEmpty()


def test_export_removes_stale_partitions(spark, tables, settings, out):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    nutrition.csv_fanout_round_trip(
        spark, tables(undernourishment_facts=[("a", "old item")]), output_dir=out
    )
    note = 'a "long", long\nnote ' * 5000
    facts = [
        ("a", "rate (%)", "2000", "1,020.5", None, note),
        ("NA", None, None, None, None, None),
        ("b", "", "", "13", " ", None),
    ]
    round_trip_df = nutrition.csv_fanout_round_trip(
        spark, tables(undernourishment_facts=facts), output_dir=out
    )
    assert_rows_equal(round_trip_df, [*facts[:2], ("b", None, None, "13", " ", None)])
    null_item_partition, rate_partition = sorted(
        Path(out, "undernourishment_by_item").glob("folder=*")
    )
    assert len(read_csv_files(null_item_partition)[1]) == 2
    assert read_csv_files(rate_partition)[1] == [
        ["a", "rate (%)", "2000", "1,020.5", "", note]
    ]
