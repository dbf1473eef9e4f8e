import re

import pytest
from pyspark.sql.functions import col, md5

from grainsight.operators import (
    aggregates,
    columns,
    countries,
    filters,
    grids,
    latest,
    ranking,
    reshape,
)
from grainsight.operators.batches import split_by_range
from grainsight.operators.columns import MissingColumnsError
from grainsight.operators.documents import parse_csv_lines
from grainsight.sources.schemas import COUNTRIES_CSV
from tests.builders import COUNTRIES, create_df, sheet
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

GRID_SCHEMA = "path string, sheet string, row_idx int, cells array<string>"


@pytest.fixture
def dimension(spark):
    return create_df(spark, COUNTRIES_CSV, COUNTRIES)


def test_strict_and_lenient_selection(spark):
    df = create_df(spark, "`Other Raw Mat.` int, b int", [(1, 2)])
    assert collect_rows(
        columns.select_existing(df, ["b", "absent", "Other Raw Mat."])
    ) == [(2, 1)]
    with pytest.raises(
        MissingColumnsError, match=r"prices lacks the column\(s\) absent"
    ):
        columns.select_strict(df, ["b", "absent"], "prices")


def test_column_names_are_normalized(spark):
    df = create_df(spark, "Area int, `Unnamed: 1` int, _c2 int, Value int", [])
    assert columns.lowercase_headers(columns.drop_unnamed(df)).columns == [
        "area",
        "value",
    ]
    with pytest.raises(ValueError, match="1 names were given for 4 columns"):
        columns.rename_positional(df, ["only"])


def test_not_equal_keeps_nulls(spark):
    assert_rows_equal(
        filters.filter_not_equal(
            create_df(spark, "a string", [("x",), ("y",), (None,)]), "a", "x"
        ),
        [("y",), (None,)],
    )


def test_deduplication_respects_null_ordering(spark):
    df = create_df(
        spark,
        "key string, year int, pos int",
        [("a", 2022, 1), ("a", None, 2), ("a", 2022, 3), (None, 1, 4)],
    )
    assert_rows_equal(
        latest.latest_per_key(df, ["key"], ["year", "pos"]),
        [("a", 2022, 3), (None, 1, 4)],
    )
    assert_rows_equal(
        latest.latest_per_key(df, ["key"], ["year", "pos"], nulls_win=True),
        [("a", None, 2), (None, 1, 4)],
    )
    assert_rows_equal(
        latest.first_per_key(df, ["key"], ["year", "pos"]),
        [("a", 2022, 1), (None, 1, 4)],
    )


def test_latest_with_ties_keeps_all_ties_and_is_idempotent(spark):
    df = create_df(
        spark,
        "key string, year int",
        [("a", 1), ("a", 2), ("a", 2), ("a", None), ("b", 1), (None, 9)],
    )
    latest_df = latest.latest_with_ties(df, ["key"], "year")
    assert_rows_equal(latest_df, [("a", 2), ("a", 2), ("b", 1)])
    assert_rows_equal(latest.latest_with_ties(latest_df, ["key"], "year"), latest_df)


def test_as_of_year_ignores_out_of_range_years_and_null_values(spark):
    rows = [("a", 2020, 1.0), ("a", 2022, None), ("a", 2023, 3.0), ("b", 2017, 4.0)]
    panel_df = create_df(spark, "key string, year int, value double", rows)
    assert_rows_equal(
        latest.as_of_year(panel_df, ["key"], 2022, 2018), [("a", 2020, 1.0)]
    )


def test_nulls_sort_last_in_both_directions(spark):
    df = create_df(
        spark, "value int, name string", [(None, "a"), (1, None), (1, "z"), (2, "b")]
    )
    assert collect_rows(ranking.sort_rows(df, ["value"], ["name"])) == [
        (2, "b"),
        (1, "z"),
        (1, None),
        (None, "a"),
    ]
    assert collect_rows(ranking.top_k(df, "value", 2, ["name"])) == [(2, "b"), (1, "z")]


def test_benchmark_is_appended_last_even_if_highest(spark):
    schema = "list int, name string, value int"
    top_df = create_df(spark, schema, [(1, "a", 5), (1, "a", 5), (1, "b", 7)])
    benchmark_df = create_df(spark, schema, [(1, "all", 9)] * 2)
    result = ranking.append_benchmark(top_df, benchmark_df, ["list"], "value", ["name"])
    assert_rows_equal(
        result.select("position", "name"),
        [(1, "b"), (2, "a"), (3, "a"), (4, "all"), (5, "all")],
    )


def test_rows_are_numbered_across_partitions(spark):
    large_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "299999 - id AS place", "sha2(string(id), 256) AS ballast"
    )
    numbered_df = ranking.add_global_row_number(large_df, ["place"], "number")
    with_partition_id_df = numbered_df.selectExpr("*", "spark_partition_id() AS part")
    mismatch_count, num_partitions = with_partition_id_df.selectExpr(
        "count_if(number != place + 1)", "count(DISTINCT part)"
    ).first()
    assert mismatch_count == 0 and num_partitions > 1


def test_unpivot_detects_year_columns(spark):
    wide_df = create_df(
        spark,
        "code string, `2031` double, YR1999 double, note string",
        [("a", None, 1.0, "x")],
    )
    assert collect_rows(reshape.unpivot_years(wide_df, ["code"])) == [
        ("a", 1999, 1.0),
        ("a", 2031, None),
    ]
    assert collect_rows(reshape.select_latest_year_value(wide_df, ["code"])) == [
        ("a", 1999, 1.0)
    ]
    with pytest.raises(MissingColumnsError, match="no year columns"):
        reshape.unpivot_years(wide_df.select("code"), ["code"])


def test_unpivot_record_explodes_selected_map_keys(spark):
    records_df = spark.sql(
        "SELECT 'AL' AS country, map('people', '5', 'other', 'x') AS record"
    )
    long_df = reshape.unpivot_record(records_df, "record", ["people", "absent"])
    assert collect_rows(long_df) == [("AL", "people", "5"), ("AL", "absent", None)]


def test_pooled_share_is_ratio_of_sums(spark):
    df = create_df(
        spark,
        "place string, food int, total int",
        [("a", 10, 100), ("a", 90, 300), ("b", 1, 0), (None, 1, 2)],
    )
    assert_rows_equal(
        aggregates.pooled_share(df, ["place"], "food", "total"),
        [("a", 100, 400, 25.0), ("b", 1, 0, None)],
    )


def test_batches_cover_every_row_once_and_in_order(spark):
    batches = split_by_range(
        create_df(spark, "id bigint", [(9,), (-3,), (1,), (5,), (5,)]), "id", 3
    )
    assert [sorted(collect_rows(batch)) for batch in batches] == [
        [(-3,), (1,)],
        [(5,), (5,)],
        [(9,)],
    ]


def test_unknown_codes_pass_through_or_use_fallback(spark, dimension):
    codes_df = create_df(spark, "code string", [("NA",), ("ALD",), ("LAC",), (None,)])
    targets = {"iso": "iso3", "where": "continent"}
    matched_rows = [("NA", "BEV", "Africa"), ("ALD", "ALD", "Africa")]
    passthrough_df = countries.convert_code(codes_df, dimension, "code", targets)
    assert_rows_equal(
        passthrough_df,
        [*matched_rows, ("LAC", "LAC", "not found"), (None, None, "not found")],
    )
    assert_rows_equal(
        countries.convert_code(codes_df, dimension, "code", targets, fallback="?"),
        [*matched_rows, ("LAC", "?", "?"), (None, "?", "?")],
    )


def test_names_resolve_case_insensitively_to_lowest_matching_code(spark, dimension):
    expected = [
        ("Rep. of BÉVANIA", "BEV"),
        ("Rep. of BÉVANIA", "BEV"),
        ("Bevania and aldora", "ALD"),
        ("Bèvania", "not found"),
        ("Ostrel", "DUN"),
        ("New Ostrel", "not found"),
        (None, "not found"),
    ]
    names_df = create_df(spark, "name string", [(name,) for name, _ in expected])
    assert_rows_equal(
        countries.resolve_name(names_df, dimension, "name", {"code": "iso3"}), expected
    )


def test_match_names_follows_regex_semantics(spark):
    patterns = [
        "ab",
        "a(b|é)c",
        "^ab.*d|cd",
        "é",
        "(ab|cd)",
        "ab?c",
        "a(b(c|d))",
        "(ab)?cd",
        "[a|]d",
        r"\bAB\b",
        "d'a",
        "ab|",
    ]
    names = ["AB", "xabd", "AÉC", "ac", "c d", "cd", "|d", "D'A", "ab\nd", ""]
    dimension_df = create_df(
        spark,
        "iso3 string, name_pattern string",
        [(pattern, pattern) for pattern in patterns],
    )
    matched_df = countries.match_names(
        create_df(spark, "name string", [(name,) for name in names]),
        dimension_df,
        "name",
    )
    assert_rows_equal(
        matched_df,
        [
            (name, sorted(p for p in patterns if re.search(p, name, re.IGNORECASE)))
            for name in names
        ],
    )


def test_oversized_dimension_table_raises(spark):
    oversized_df = spark.range(countries.MAX_COUNTRIES + 1).selectExpr(
        "string(id) AS iso3", "'x' AS name_pattern"
    )
    with pytest.raises(ValueError, match="one per country"):
        countries.match_names(create_df(spark, "name string", []), oversized_df, "name")


def test_filter_by_attribute_preserves_input_columns(spark, dimension):
    df = create_df(
        spark,
        "un_region string, iso_code string",
        [("own", "ALD"), ("own", "ALD"), ("own", "DUN"), ("East", None)],
    )
    assert_rows_equal(
        countries.filter_by_attribute(df, dimension, "un_region", ["East"]),
        [("own", "ALD")] * 2,
    )
    with pytest.raises(ValueError, match="planet"):
        countries.filter_by_attribute(df, dimension, "planet", ["Earth"])


def test_headers_are_resolved_per_sheet(spark):
    rows = [
        *sheet(
            "a",
            "s",
            [["banner"], [None, "x", "y", "x"], ["first", "1", "2", "3"], ["short"]],
        ),
        *sheet("b", "s", [[], [None, "y"], ["second", "4"]]),
        ("c", "s", 2, ["headless", "5"]),
    ]
    grid_df = create_df(spark, GRID_SCHEMA, rows)
    promoted_df = grids.promote_header(grid_df, {"x": "x", "y": "y"}, 1, 2).select(
        "label", "x", "y"
    )
    assert_rows_equal(
        promoted_df,
        [
            ("first", "1", "2"),
            ("short", None, None),
            ("second", None, "4"),
            ("headless", None, None),
        ],
    )
    assert_rows_equal(
        grids.find_sheets_missing_headers(grid_df, ["x", "y"], 1),
        [("b", "s", ["x"]), ("c", "s", ["x", "y"])],
    )


def test_parse_csv_lines_counts_blank_lines_and_preserves_whitespace(spark):
    files_df = create_df(
        spark,
        "body string",
        [('\N{BYTE ORDER MARK}"a, ""b""", c ,extra\r\n\r\n"",\nnote',), (None,)],
    )
    assert collect_rows(parse_csv_lines(files_df, ["x", "y"], 0)) == [
        (1, 'a, "b"', " c "),
        (3, None, None),
        (4, "note", None),
    ]


def test_with_column_no_pushdown_evaluates_expression_once(spark):
    df = columns.with_column_no_pushdown(
        spark.range(3), "digest", md5(col("id").cast("string"))
    ).filter("digest > 'c5'")
    assert_rows_equal(df.select("id"), [(0,), (2,)])
    assert get_physical_plan(df).count("md5(") == 1
