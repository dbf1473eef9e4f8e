"""Tests for jobs that read raw publisher files instead of prepared tables. All file contents are synthetic."""

import gzip
import json
import re
from datetime import date
from itertools import count
from urllib.parse import quote

import pytest

from grainsight.operators.columns import MissingColumnsError
from grainsight.plans import (
    commodities,
    fertilizer,
    indicators,
    nutrition,
    outlook,
    phases,
    price_index,
)
from grainsight.plans.ingest import ingest
from grainsight.plans.workbooks import sheet_layout_detection
from grainsight.sources import filesystem, landed, loads
from grainsight.sources.scans import scan_csv
from grainsight.sources.tables import FILE_NO, read_table
from grainsight.streaming.trade import stream_import_dependence
from tests.builders import (
    COUNTRIES,
    POTASH,
    make_price_sheet_cells,
    make_workbook,
    write_files,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_rejects,
    collect_rows,
)

BOM = "\N{BYTE ORDER MARK}"
UNUSED_DATA_DIR = "no tables are read"


def make_feed_json(*records: tuple[str, int]) -> str:
    fields = {
        "from": "Jan 2022",
        "to": "Mar 2022",
        "year": 2022,
        "title": "Acute",
        "condition": "A",
    }
    return json.dumps(
        [
            {"country": code, **fields, "phases": [{"population": n}] * 5}
            for code, n in records
        ],
        indent=1,
    )


def test_scan_csv_resolves_columns_by_name_per_file(spark, tmp_path):
    files = {
        "a b+c.csv": f'{BOM}"Week",Extra,Share\r\n1,"x, y",NA\r\n',
        "other.csv": "SHARE,week\n0.5,2",
    }
    df = scan_csv(
        spark,
        write_files(tmp_path, files),
        "week int, share double, note string",
        optional=["note"],
        null_value="NA",
    )
    assert_rows_equal(
        df.drop("modified_at", FILE_NO), [(1, None, None), (2, 0.5, None)]
    )


def test_nested_files_and_files_above_max_partition_size_are_fully_read(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    input_dir = write_files(
        tmp_path, {"a.csv": "week\n0", "older/may/b.csv": "week\n" + "1\n" * 10_000}
    )
    assert_rows_equal(
        scan_csv(spark, input_dir, "week int").groupBy("week").count(),
        [(0, 1), (1, 10_000)],
    )
    assert_rows_equal(
        landed.downloads(spark, input_dir, "restrictions").select("url"),
        [("a.csv",), ("b.csv",)],
    )


def test_scan_csv_raises_on_type_mismatch(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(
            spark, write_files(tmp_path, {"a.csv": "week\nfirst\n"}), "week int"
        ).collect()


def test_undernourishment_preserves_raw_strings(spark, tmp_path, out):
    lines = [
        "Domain,AREA,Item,Year,Value,Note",
        'x,"China, mainland",i,2004-2006,<2.5,"two\nlines"',
        "x,NA,i,2000,13,",
        "x,a,i,2000,lots,",
    ]
    input_dir = write_files(tmp_path / "in", {"facts.csv": "\n".join(lines)})
    cleaned_df = nutrition.undernourishment(
        spark, UNUSED_DATA_DIR, landed=input_dir, output_dir=out
    )
    assert_rows_equal(
        cleaned_df,
        [("China", "i", "2004-2006", 2.5, "<2.5"), ("NA", "i", "2000", 13.0, "13")],
    )
    assert read_rejects(out, "undernourishment_facts", "area", "value") == [
        ("a", "lots")
    ]


def test_raises_if_any_file_is_missing_required_column(spark, tmp_path):
    files = {"good.csv": "Area,Item,Year,Value\n", "bad.csv": "Area,Item,Value\n"}
    with pytest.raises(MissingColumnsError, match="year"):
        nutrition.undernourishment(
            spark, UNUSED_DATA_DIR, landed=write_files(tmp_path, files)
        )


def test_dependence_map_reads_csv_facts_and_json_shapes(spark, tables, tmp_path):
    flows = {"Import Quantity": 50, "Export Quantity": 10, "Agricultural Use": 80}
    facts_csv = "Area,Element,Item,Year,Unit,Value\n" + "".join(
        f"Aldora,{e},{POTASH},2018,t,{v}\n" for e, v in flows.items()
    )
    shapes_json = json.dumps(
        [["outline", "BEV"], ['{"a": [1,2]}', "ALD"], ["second", "ALD"], ["sea", None]]
    )
    input_dir = write_files(
        tmp_path, {"facts.csv": facts_csv, "shapes.json": shapes_json}
    )
    result = fertilizer.dependence_map(
        spark,
        tables(countries=COUNTRIES),
        landed=f"{input_dir}/facts.csv",
        landed_shapes=f"{input_dir}/shapes.json",
    )
    assert_rows_equal(
        result,
        [('{"a": [1,2]}', "ALD", "Aldora", 50.0), ("sea", None, "not found", None)],
    )


def test_feed_records_are_ordered_by_path_then_array_index(spark, tables, tmp_path):
    files = {
        "b.json": make_feed_json(("NA", 3), ("NA", 4)),
        "a.json": make_feed_json(("AL", 9), ("NA", 1), ("NA", 2)),
    }
    input_dir = write_files(tmp_path, files)
    data_dir = tables(countries=COUNTRIES)
    analyses = phases.phase_analyses(spark, data_dir, landed=input_dir).orderBy(
        "record_id"
    )
    assert collect_rows(analyses.select("phase_1", "to_date")) == [
        (n, date(2022, 3, 1)) for n in (9, 1, 2, 3, 4)
    ]
    rankings = phases.phase_rankings_live(spark, data_dir, landed=input_dir).filter(
        "phase = 'phase_2'"
    )
    assert_rows_equal(
        rankings.select("position", "country", "people"),
        [(1, "Aldora", 9), (2, "Bévania", 4)],
    )


def test_truncated_feed_file_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(Exception, match="expected JSON array.*short.json"):
        landed.phase_records(
            spark, write_files(tmp_path, {"short.json": make_feed_json(("AL", 1))[:-5]})
        ).collect()


def test_projected_population_reads_responses_by_year_and_country(spark, tmp_path, out):
    files = {
        "year=2021/a.json": '[{"country": "NA", "population": 1}]',
        "year=2022/a.json": '[{"country": "AL", "population": 2}, {"country": "NA", "population": 3}]',
        "year=2023/a.json": "<html>busy</html>",
    }
    input_dir = write_files(tmp_path / "in", files)
    df = phases.projected_population(
        spark,
        UNUSED_DATA_DIR,
        end_year=2023,
        countries=["NA"],
        landed=input_dir,
        output_dir=out,
    )
    assert df.count() == 7
    assert_rows_equal(df.filter("value IS NOT NULL"), [(2, 2, "population", "3", "NA")])
    assert read_rejects(out, "population_responses", "year", "body") == [
        (2023, "<html>busy</html>")
    ]


def test_indicator_panel_infers_years_from_extract_headers(spark, tmp_path, out):
    files = {
        "db=2/series=007/a.csv": 'economy,Country,YR1999,YR2030\nALD,"Aldora, Rep.",1.5,\n',
        "db=11/series=B.C/a.csv": "code,name,2030\nNA,,2\n",
    }
    panel = indicators.indicator_panel(
        spark,
        UNUSED_DATA_DIR,
        landed=write_files(tmp_path / "in", files),
        output_dir=out,
    )
    assert_rows_equal(
        panel.filter("value IS NOT NULL"),
        [
            (2, "007", "ALD", "Aldora, Rep.", 1999, 1.5),
            (11, "B.C", "NA", None, 2030, 2.0),
        ],
    )
    assert_rows_equal(
        indicators.read_series(spark, out, "007").select("year", "value"),
        [(1999, 1.5), (2030, None)],
    )
    with pytest.raises(LookupError, match="no series B.C in database 2"):
        indicators.read_series(spark, out, "B.C")


@pytest.mark.parametrize(("sep", "encoding"), [("\t", "UTF-16LE"), (";", "ISO-8859-1")])
def test_outlook_panel_supports_custom_delimiter_and_encoding(
    spark, tmp_path, sep, encoding
):
    lines = [
        [
            "WEO Country Code",
            "ISO",
            "WEO Subject Code",
            "Subject Descriptor",
            "Units",
            "Scale",
            "2021",
            "2022",
            "",
        ],
        ["1", "ALD", "DEBT", "Dette à terme", "Percent", "", "-1,003.2", "n/a", ""],
        [],
        ["A footer"],
    ]
    input_dir = write_files(
        tmp_path, {"release.csv": "\r\n".join(map(sep.join, lines)).encode(encoding)}
    )
    options = {
        "release": "2030_2",
        "landed": f"{input_dir}/release.csv",
        "sep": sep,
        "encoding": encoding,
    }
    subject = ("ALD", "DEBT", "Dette à terme", "Percent", None)
    assert_rows_equal(
        outlook.outlook_panel(spark, UNUSED_DATA_DIR, **options),
        [(1, 2021, *subject, -1003.2), (1, 2022, *subject, None)],
    )
    assert_rows_equal(
        outlook.outlook_panel(
            spark, UNUSED_DATA_DIR, strip_sign=True, **options
        ).select("value"),
        [(1003.2,), (None,)],
    )


def test_food_price_index_supports_custom_title_line_count(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "index.csv": f"{BOM}Title\r\nDate,Food Price Index\r\n2010-01,1,2,3,4,5,6,,\r\nNote,7"
        },
    )
    df = price_index.food_price_index(
        spark, UNUSED_DATA_DIR, title_lines=1, landed=input_dir
    )
    assert_rows_equal(
        df, [(1, 3, "index.csv", date(2010, 1, 1), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)]
    )


def test_export_restrictions_reads_landed_csv(spark, tmp_path):
    input_dir = write_files(tmp_path, {"weeks.csv": f"{BOM}Week,a,b,c\n1,6.5,0,NA\n"})
    assert_rows_equal(
        price_index.export_restrictions(spark, UNUSED_DATA_DIR, landed=input_dir),
        [(1, 1, 6.5, 0.0, None)],
    )


def test_invalid_phase_lines_are_rejected_with_file_name_and_line_number(
    spark, tmp_path, out
):
    lines = [
        '"Title"',
        '"Country","Phase 2","Phase 3","Phase 4","Phase 5","Phase 3+","Period from","Period to","IPC/CH"',
        '"Central African Republic","1,200","0","","","7","Mar 2022","May 2022","IPC"',
        '"Aldora","many","1","1","1","3","Mar 2022","May 2022","CH"',
        '"A note, with commas."',
    ]
    input_dir = write_files(tmp_path / "in", {"may.csv": "\n".join(lines)})
    cleaned_df = phases.phase_export(
        spark, UNUSED_DATA_DIR, landed=input_dir, output_dir=out
    )
    assert_rows_equal(
        cleaned_df,
        [(1, 3, "CAR", 1200, 0, None, None, 7, "Mar 2022", "May 2022", "IPC")],
    )
    assert read_rejects(out, "phase_export_lines", "url", "line_no", "phase_2") == [
        ("may.csv", 4, "many")
    ]


def test_reports_read_ingested_tables(spark, tmp_path):
    url = "https://stats.example/files/index.csv?a=1&b=2"
    files = {
        "countries/all.csv": "iso3,iso2,name_short,name_pattern,continent\nBEV,NA,Bévania,bévan,Africa\n",
        "income_groups/list.csv": "Code,Income group\nBEV,High income\nBEV,Low income\n",
        "indicator_wide/db=2/series=X/a.csv": "code,name,2022\nBEV,Bévania,4\n",
        "downloads/dataset=price_page/page.html": '<a href="files/index.csv?a=1&amp;b=2">CSV</a>',
        f"downloads/dataset=price_index/{quote(url, safe='')}": "Title\nBase\nDate\n2010-01,99\n",
        "workbooks/markets/north.xlsx": make_workbook(
            {"Monthly Prices": make_price_sheet_cells({"Maize": [150]})}
        ),
    }
    data_dir = str(tmp_path / "tables")
    assert "sheet_rows" in ingest(
        spark, write_files(tmp_path / "landing", files), data_dir
    )
    assert_rows_equal(
        price_index.price_index_history(spark, data_dir).select(
            "url", "food_price_index"
        ),
        [(url, 99.0)],
    )
    assert_rows_equal(
        commodities.commodity_price_history(spark, data_dir).select("maize"), [(150.0,)]
    )
    assert_rows_equal(
        indicators.add_income_level(spark, data_dir).select("income_level"),
        [("Low income",)],
    )
    assert_rows_equal(
        indicators.filter_by_attribute(spark, data_dir).select("value"), [(4.0,)]
    )


def make_outlook_file(*values: float, label: str = "GDP") -> str:
    lines = (f"ALD\tNGDPDPC\t{label}\t\t\t{value}" for value in values)
    return "\n".join(
        ["ISO\tWEO Subject Code\tSubject Descriptor\tUnits\tScale\t2022", *lines]
    )


def make_fact_file(*values: object) -> str:
    return "Area,Element,Item,Year,Value\n" + "".join(
        f"NA,Production,Urea,2018,{value}\n" for value in values
    )


def test_outlook_panel_prunes_partitions_to_requested_release(spark, tmp_path):
    files = {
        "release_code=2021_2/a.csv": make_outlook_file(1),
        "release_code=2022_1/a.csv": make_outlook_file(2),
        "release_code=2022_2/a.csv": "a header that would be refused",
    }
    input_dir = write_files(tmp_path, files)
    panel = outlook.outlook_panel(spark, UNUSED_DATA_DIR, landed=input_dir)
    assert_rows_equal(panel.select("row_id", "value"), [(1, 2.0)])
    assert re.search(
        r"PartitionFilters: .*release_code#\d+ = 2022_1", get_physical_plan(panel)
    )
    with pytest.raises(FileNotFoundError, match="among those asked for"):
        outlook.outlook_panel(
            spark, UNUSED_DATA_DIR, release="1999_9", landed=input_dir
        )


@pytest.mark.parametrize("long_file", ["a.csv", "b.csv"])
def test_outlook_row_ids_follow_path_and_line_order_regardless_of_file_size(
    spark, tmp_path, no_broadcast, long_file
):
    values_by_file = {"a.csv": (1, 2), "b.csv": (3, 4)}
    files = {
        name: make_outlook_file(
            *values_by_file[name], label="x" * 9000 * (name == long_file)
        )
        for name in values_by_file
    }
    df = landed.outlook_wide(spark, write_files(tmp_path, files), "2022_1")
    assert_rows_equal(
        df.select("row_id", "y2022"),
        [(1, "1"), (2, "2"), (2**32 + 1, "3"), (2**32 + 2, "4")],
    )


def test_reads_only_requested_dataset_partition(spark, tmp_path):
    files = {
        "dataset=phase_export/a.csv": "Week\n7,7",
        "dataset=restrictions/b.csv": "Week\n1,6.5",
    }
    df = price_index.export_restrictions(
        spark, UNUSED_DATA_DIR, landed=write_files(tmp_path, files)
    )
    assert_rows_equal(df, [(1, 1, 6.5, None, None)])
    assert price_index.food_price_index(
        spark, UNUSED_DATA_DIR, landed=str(tmp_path)
    ).isEmpty()


def test_na_is_null_in_numeric_columns_but_not_string_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": make_fact_file("NA", 2) + "NA,Production,Urea,NA,3\n"}
    )
    facts_df = landed.fertilizer_facts(spark, input_dir).select("area", "year", "value")
    assert_rows_equal(
        facts_df, [("NA", 2018, None), ("NA", 2018, 2.0), ("NA", None, 3.0)]
    )


def test_header_detection_reads_only_first_bytes_of_each_file(
    spark, tmp_path, monkeypatch
):
    chunks_read = []
    first_bytes = filesystem.first_bytes
    monkeypatch.setattr(
        filesystem,
        "first_bytes",
        lambda *args: [chunks_read.append(b) or b for b in first_bytes(*args)],
    )
    files = {
        "it's [long] 100%.csv": "\n\nweek\n" + "1\n" * 500_000,
        "wide é.csv": f"{'x' * 5000},week\n,2",
        "zipped.csv.gz": gzip.compress(b"note,week\n,3"),
        "empty.csv": "",
    }
    weeks_df = scan_csv(spark, write_files(tmp_path, files), "week int")
    assert sum(map(len, chunks_read)) < 20_000
    assert_rows_equal(weeks_df.groupBy("week").count(), [(1, 500_000), (2, 1), (3, 1)])


def test_incremental_ingest_upserts_files_and_preserves_ids_of_unchanged_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "tables")

    def run_ingest(files: dict[str, str]) -> tuple[int, dict]:
        loaded_count = ingest(spark, write_files(landing_dir, files), data_dir)[
            "downloads"
        ]
        return loaded_count, dict(
            collect_rows(
                read_table(spark, data_dir, "downloads").select("download_id", "body")
            )
        )

    assert run_ingest({"downloads/dataset=x/m": "m", "downloads/dataset=x/z": "z"}) == (
        2,
        {1: "m", 2: "z"},
    )
    assert run_ingest({}) == (0, {1: "m", 2: "z"})
    assert run_ingest(
        {"downloads/dataset=x/a": "a", "downloads/dataset=x/m": "m2"}
    ) == (2, {2: "z", 3: "a", 4: "m2"})
    assert FILE_NO not in read_table(spark, data_dir, "downloads").columns


@pytest.mark.parametrize(
    ("module", "step", "nth"), [(loads, "store_table", 3), (filesystem, "move", 2)]
)
def test_failed_ingest_resumes_and_stream_processes_each_row_once(
    spark, tmp_path, out, monkeypatch, module, step, nth
):
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "tables")
    ingest(
        spark,
        write_files(landing_dir, {"fertilizer_facts/a.csv": make_fact_file(1)}),
        data_dir,
    )
    stream_import_dependence(spark, data_dir, state_dir=out)
    write_files(
        landing_dir,
        {
            "fertilizer_facts/b.csv": make_fact_file(2, 3),
            "fertilizer_facts/c.csv": make_fact_file(4),
        },
    )
    call_counter = count(1)
    original = getattr(module, step)

    def fail_on_nth_call(*args):
        if next(call_counter) == nth:
            raise OSError("stopped on purpose")
        original(*args)

    monkeypatch.setattr(module, step, fail_on_nth_call)
    with pytest.raises(OSError, match="on purpose"):
        ingest(spark, str(landing_dir), data_dir)
    ingest(spark, str(landing_dir), data_dir)
    assert_rows_equal(
        read_table(spark, data_dir, "fertilizer_facts").select("value"),
        [(1.0,), (2.0,), (3.0,), (4.0,)],
    )
    assert_rows_equal(
        stream_import_dependence(spark, data_dir, state_dir=out).select("row_count"),
        [(4,)],
    )


def test_ingest_raises_if_target_table_was_created_externally(spark, tables, tmp_path):
    with pytest.raises(FileExistsError, match="not loaded from landed files"):
        ingest(
            spark,
            write_files(tmp_path, {"fertilizer_facts/a.csv": make_fact_file(1)}),
            tables(fertilizer_facts=[]),
        )


def test_ingested_workbooks_update_income_lookup_without_duplicating_rows(
    spark, tmp_path
):
    def make_income_workbook(group: str) -> bytes:
        return make_workbook(
            {
                "List of economies": [
                    ["Income group", "Code"],
                    [group, "BEV"],
                    ["High income", "ALD"],
                ]
            }
        )

    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "tables")
    files = {
        "indicator_wide/db=2/series=X/a.csv": "code,name,2022\nBEV,Bévania,4\n",
        "workbooks/north.xlsx": make_workbook(
            {"Monthly Prices": make_price_sheet_cells({"Maize": [1, 2, 3]})}
        ),
    }
    write_files(landing_dir, files)
    for name, group in (
        ("list 2021.xlsx", "Low income"),
        ("a later list.xlsx", "Upper middle income"),
    ):
        ingest(
            spark,
            write_files(
                landing_dir, {f"workbooks/{name}": make_income_workbook(group)}
            ),
            data_dir,
        )
        assert_rows_equal(
            indicators.add_income_level(spark, data_dir).select("income_level"),
            [(group,)],
        )
    assert_rows_equal(
        sheet_layout_detection(spark, data_dir)
        .filter("sheet = 'Monthly Prices'")
        .select("data_rows"),
        [(3,)],
    )
