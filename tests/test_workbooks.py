"""Tests for workbook parsing and sheet layout detection. The corrupt files are synthetic."""

import pytest

from grainsight.plans import commodities_sql, workbooks
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import make_price_sheet_cells, sheet, make_workbook, write_files
from tests.support import (
    assert_rows_equal,
    read_rejects,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

SHARED_STRINGS = """
    <si><t xml:space="preserve"> Öl &amp; fat </t></si>
    <si><r><t>two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>hint</t></rPh></si>
    <si><t/></si>
    <si><t>line_x000D__x000A_break _x005F_x0041_</t></si>"""

ALL_CELL_TYPES_XML = """
    <row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="F2" t="s"><v>2</v></c></row>
    <row r="4"><c r="A4"><f>1+1</f><v>2.50</v></c><c r="B4" t="str"><f>A1</f><v>text</v></c><c r="C4"><f>1</f></c></row>
    <row><c r="A5" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c><c r="AB5" t="s"><v>3</v></c></row>
    <row r="9"><c r="A9" s="1"/></row>"""


def test_scan_returns_stored_cell_values(spark, tables):
    content = make_workbook(
        {"Kinds & more": ALL_CELL_TYPES_XML, "Empty": ""}, SHARED_STRINGS
    )
    expected = [
        [],
        [None, " Öl & fat ", "two runs"],
        [],
        ["2.50", "text"],
        ["inline", *[None] * 26, "line\r\nbreak _x0041_"],
    ]
    assert_rows_equal(
        workbooks.workbook_scan(spark, tables(workbooks=[("a", content)])),
        sheet("a", "Kinds & more", expected),
    )


def test_unreadable_workbooks_are_skipped_and_written_to_rejects(spark, tables, out):
    valid_workbook = make_workbook({"Notes": [["text"]]})
    corrupt_files = {
        "absent": None,
        "cut off": valid_workbook[:-30],
        "empty": b"",
        "half broken": make_workbook({"Notes": [["text"]], "Other": "<row>"}),
        "lost string": make_workbook({"Notes": '<row><c t="s"><v>5</v></c></row>'}),
        "too long": make_workbook(
            {"Notes": '<row r="2000000000"><c><v>1</v></c></row>'}
        ),
    }
    result = workbooks.workbook_scan(
        spark,
        tables(workbooks=[*corrupt_files.items(), ("sound", valid_workbook)]),
        output_dir=out,
    )
    assert collect_rows(result) == [("sound", "Notes", 0, ["text"])]
    assert read_rejects(out, "workbooks", "path") == [(path,) for path in corrupt_files]


def test_scan_reads_named_sheets_from_landing_directory(spark, tmp_path):
    landing_dir = write_files(
        tmp_path,
        {
            "a.xlsx": make_workbook({"One": [["1"]], "Two": [["2"]]}),
            "readme.txt": "no workbook",
        },
    )
    result = workbooks.workbook_scan(
        spark, "no tables are read", sheets=["Two"], landed=landing_dir
    )
    assert collect_rows(result) == [(f"file:{landing_dir}/a.xlsx", "Two", 0, ["2"])]


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_ingested_prices_match_scanned_sheets(spark, tables, awkward_dir, out, source):
    data_dir = awkward_dir if source == "awkward" else get_sample_data_dir("sf0.01")
    scanned_dir = tables(
        sheet_rows=collect_rows(workbooks.workbook_scan(spark, data_dir))
    )
    expected = run_sql(
        f"SELECT * EXCLUDE (row_idx) FROM ({commodities_sql.COMMODITY_PRICES})",
        scanned_dir,
    )
    assert expected
    assert_rows_equal(
        workbooks.workbook_price_ingest(spark, data_dir, output_dir=out), expected
    )
    assert_rows_equal(spark.read.parquet(f"{out}/commodity_prices"), expected)


def test_sheet_rows_round_trip(spark, tables):
    rows = [
        [*(cell or None for cell in cells), "end"]
        for *_, cells in generate_edge_case_tables(seed=2)["sheet_rows"]
    ]
    assert_rows_equal(
        workbooks.workbook_scan(
            spark, tables(workbooks=[("a", make_workbook({"All": rows}))])
        ),
        sheet("a", "All", rows),
    )


def test_income_levels_use_first_column_matching_each_header(spark, tables, out):
    economies = [
        ["Income group", "Economy", "Code", "Code"],
        ["Low income", "Aldora", "ALD", "XXX"],
        [],
        [None, "World", "WLD"],
        [" High income", "Nameless"],
        ["Low income", "Aldora", "ALD"],
    ]
    files = [
        ("full", make_workbook({"Notes": economies, "List of economies": economies})),
        (
            "no code",
            make_workbook({"List of economies": [["Income group"], ["Low income"]]}),
        ),
        ("no sheet", make_workbook({"Notes": economies})),
    ]
    levels = workbooks.income_levels(spark, tables(workbooks=files), output_dir=out)
    assert_rows_equal(
        levels,
        [
            ("full", 1, "ALD", "Low income"),
            ("full", 4, None, " High income"),
            ("full", 5, "ALD", "Low income"),
        ],
    )
    assert read_rejects(out, "economy_sheets", "path", "missing") == [
        ("no code", ["Code"])
    ]


def test_layout_changes_are_detected_and_flagged(spark, tables, out):
    prices = [
        *make_price_sheet_cells({"Maize": [1, None, 3], "Rice": [4, None, 6]}),
        [],
        ["A note"],
    ]
    budgets = [
        ["Budgets"],
        [],
        [None, "Food", "Consumer expenditures3"],
        [None, "$", "$"],
        ["Aldora", "1", "2"],
    ]
    rows = [
        *sheet("usual", "Monthly Prices", prices),
        *sheet("new banner", "Monthly Prices", [[None, "Revised"], *prices]),
        *sheet("no units", "Monthly Prices", prices[:5] + prices[7:]),
        *sheet("emptied", "Monthly Prices", prices[:6]),
        *sheet("renamed", "2020", budgets),
        *sheet("narrow", "Monthly Indices", [*[[]] * 10, ["2020M01", "1", "2"]]),
        *sheet("prose", "Notes", [["Some text"]]),
        *sheet("indented", "Monthly Prices", [["", *row] for row in prices]),
        *sheet("copy", "Monthly Prices (2)", prices),
        *sheet(
            "numbered",
            "Members",
            [["Code", "Name", "Number"], *[["A", "a", "b"]] * 9, ["B", "", "2"]],
        ),
        *sheet(
            "padded",
            "Monthly Indices",
            [*[[]] * 10, ["2020M01", *["1"] * 15, None, ""]],
        ),
        *sheet(
            "noted",
            "List of economies",
            [["", "Code", "Income group"], ["", "A note"], ["", "ALD", "Low"]],
        ),
    ]
    economies = make_workbook(
        {
            "List of economies": [
                ["Code", "Income group"],
                ["ALD", "Low income"],
                [],
                ["BEV", "High income"],
            ]
        }
    )
    data_dir = tables(sheet_rows=rows, workbooks=[("unopened", economies)])
    layouts = workbooks.sheet_layout_detection(spark, data_dir, output_dir=out)
    assert len(read_rejects(out, "sheet_layouts", "path")) == 7
    assert_rows_equal(
        layouts.select(
            "path",
            "header_row",
            "first_data_row",
            "last_data_row",
            "data_rows",
            "status",
        ),
        [
            ("usual", 4, 7, 9, 3, "ok"),
            ("new banner", 5, 8, 10, 3, "header_moved"),
            ("no units", 4, 5, 7, 3, "data_starts_early"),
            ("emptied", 4, None, None, 0, "no_data"),
            ("renamed", 2, 4, 4, 1, "heading_missing"),
            ("narrow", None, 10, 10, 1, "width_changed"),
            ("prose", None, None, None, 0, "not_read"),
            ("indented", 4, 7, 9, 3, "columns_shifted"),
            ("copy", 4, 7, 9, 3, "sheet_renamed"),
            ("numbered", 0, 1, 10, 10, "not_read"),
            ("padded", None, 10, 10, 1, "ok"),
            ("noted", 0, 2, 2, 1, "ok"),
            ("unopened", 0, 1, 3, 2, "ok"),
        ],
    )


def test_sample_sheets_match_expected_layouts(spark):
    layouts = workbooks.sheet_layout_detection(spark, get_sample_data_dir("sf0.01"))
    assert_rows_equal(layouts.select("status").distinct(), [("ok",), ("not_read",)])
