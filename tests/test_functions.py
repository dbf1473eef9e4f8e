import math
from datetime import date

import pytest
from pyspark.errors import PySparkException

from grainsight.functions import arithmetic, dates, numbers, text
from grainsight.functions.links import extract_link
from grainsight.functions.names import snake_case
from grainsight.functions.phases import classify_source, flatten_phases
from grainsight.functions.records import parse_json_array
from tests.builders import create_df
from tests.support import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against an ``{input: expected}`` dict.

    The input column name contains special characters to exercise identifier quoting.
    """

    def assert_cases(func, cases: dict, dtype: str = "string"):
        input_df = create_df(
            spark, f"`raw. [1]` {dtype}", [(value,) for value in cases]
        )
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in input_df.select(func("raw. [1]")).collect()),
                )
            )
            == cases
        )

    return assert_cases


def test_parse_decimal_accepts_only_plain_decimals(check):
    invalid_cases = dict.fromkeys(
        [
            "..",
            "NA",
            "NaN",
            "inf",
            "1d",
            "1e3",
            "1,000",
            ".5",
            "5.",
            "+5",
            "7\n",
            "\t7",
            "٣",
            "",
            None,
        ]
    )
    check(
        numbers.parse_decimal,
        {"13": 13.0, " -3.2  ": -3.2, "007": 7.0, **invalid_cases},
    )


def test_parse_number_strips_thousands_separators(check):
    check(
        lambda c: numbers.parse_number(c, "bigint"),
        {"19,903,994": 19903994, "": None, None: None},
    )


def test_parse_number_raises_on_non_numeric_input(check):
    with pytest.raises(PySparkException, match="Not a number: NaN"):
        check(numbers.parse_number, {"NaN": None})


def test_parse_number_lenient_keeps_sign_unless_strip_sign_is_set(check):
    check(
        numbers.parse_number_lenient,
        {"1,234.5": 1234.5, "-3.2": -3.2, "--": None, "n/a": None},
    )
    check(
        lambda c: numbers.parse_number_lenient(c, strip_sign=True),
        {"-3.2": 3.2, "--": None},
    )


def test_parse_censored_uses_upper_bound_as_value(check):
    check(
        numbers.parse_censored, {"<2.5": 2.5, "1,020.5": 1020.5, "<": None, ">2": None}
    )


def test_parse_count_accepts_only_unsigned_integers(check):
    check(
        numbers.parse_count,
        {"1,200": 1200, "0": 0, "-4": None, " 7": None, "1.0": None, "9" * 20: None},
    )


def test_parse_period_code(check):
    check(
        dates.parse_period_code,
        {
            "2010M01": date(2010, 1, 1),
            **dict.fromkeys(["2010M13", "2010M1", "2010m01", " 2010M01"]),
        },
    )


def test_parse_month_label_is_case_insensitive(check):
    invalid_cases = dict.fromkeys(
        ["June 2022", "Nov  2022", "Nov 22", "Nov 2022 ", "Foo 2022", "Nov 0000", None]
    )
    check(
        dates.parse_month_label,
        {"Nov 2022": date(2022, 11, 1), "sEP 0999": date(999, 9, 1), **invalid_cases},
    )


def test_parse_iso_month_accepts_months_and_full_dates(check):
    invalid_cases = dict.fromkeys(["2010", "2010-1", "2010-02-30", "2010-01-01 note"])
    check(
        dates.parse_iso_month,
        {"2010-01": date(2010, 1, 1), "2010-01-15": date(2010, 1, 15), **invalid_cases},
    )


def test_format_month_label_and_shift_month_start(check):
    check(dates.format_month_label, {date(2022, 9, 17): "Sep 2022", None: None}, "date")
    check(
        lambda c: dates.shift_month_start(c, -5),
        {date(2022, 3, 31): date(2021, 10, 1)},
        "date",
    )


def test_cast_year_returns_null_for_year_range(check):
    check(dates.cast_year, {"2004": 2004, "2004-2006": None})


def test_cap_and_floor_preserve_nulls(check):
    check(
        lambda c: arithmetic.cap_value(c, 100.0),
        {120.0: 100.0, -50.0: -50.0, None: None},
        "double",
    )
    check(
        lambda c: arithmetic.net_floor_zero(c, arithmetic.scale_units(c, 2)),
        {1.0: 0.0, -1.0: 1.0, None: None},
        "double",
    )


def test_fill_non_finite_preserves_negative_infinity(check):
    cases = {None: 0.0, math.nan: 0.0, math.inf: 0.0, -math.inf: -math.inf, 2.0: 2.0}
    check(arithmetic.fill_non_finite, cases, "double")


def test_percent_of_returns_null_for_zero_denominator(check):
    check(lambda c: arithmetic.percent_of(c, c), {4: 100.0, 0: None}, "bigint")


def test_label_replacement_requires_exact_match(check):
    check(
        lambda c: text.recode(c, {"China, mainland": "China"}),
        {"China, mainland": "China", "mainland": "mainland"},
    )
    check(
        lambda c: text.bucket_categories(c, {"poor": ["low", "lower"]}),
        {"lower": "poor", "high": "high", None: None},
    )
    check(text.sentinel_to_null, {"..": None, "...": "..."})


def test_classify_source_is_case_sensitive(check):
    check(
        classify_source, {"An Acute crisis": "IPC", "acute": "CH", "": "CH", None: None}
    )


def test_flatten_phases_maps_by_position_and_pads_with_nulls(spark):
    records = create_df(
        spark,
        "phases array<struct<population: bigint>>",
        [([{"population": 0}, None, {"population": 3}],), (None,)],
    )
    assert collect_rows(records.select(*flatten_phases("phases").values())) == [
        (0, None, 3, None, None),
        (None,) * 5,
    ]


def test_parse_json_array_returns_null_unless_entire_input_is_valid(check):
    invalid_cases = dict.fromkeys(
        [
            '{"a": "x"}',
            '[{"a": "x"}] busy',
            "[{}]]",
            '[{"a": "x"',
            "[null]",
            "[{}, 5]",
            "[{'a': 1}]",
            "null",
            "",
            None,
        ]
    )
    check(
        lambda c: parse_json_array(c, "map<string, string>"),
        {' [{"a": 1}]\n': [{"a": "1"}], "[]": [], **invalid_cases},
    )


def test_extract_link_uses_first_anchor_with_exact_label(check):
    cases = {
        '<a href="x">CSV files</a><a href="y">csv</a><a href="z"> CSV</a><a href="1">CSV</a><a href="2">CSV</a>': "/1",
        "<A\n data-href='old' HREF = 'a?b=1&amp;c=&#50;&apos;&amp;amp;'>CSV</A >": "/a?b=1&c=2'&amp;",
        """<a title="x > y, href='no'" href=bare.csv download>CSV</a>""": "/bare.csv",
        """<a download hreflang=en href="it's">CSV</a>""": "/it's",
        '<a href="bold"><b>CSV</b></a>': "/bold",
        '<!-- <a href="old">CSV</a> --><script>"<a href=js>CSV</a>"</script><a href="new">CSV</a>': "/new",
        '<a href="">CSV</a>': "/",
        '<a name="top">CSV</a><a href="later">CSV</a>': None,
        '<abbr href="x">CSV</abbr>': None,
        "<p>" * 200_000 + '<a href="far">CSV</a>': "/far",
        None: None,
    }
    check(lambda c: extract_link(c, "CSV", "/"), cases)


def test_extract_link_matches_label_literally(check):
    check(
        lambda c: extract_link(c, "A & B (.csv)"),
        {'<a href="x">A &amp; B (.csv)</a>': "x", '<a href="x">A & B xcsv</a>': None},
    )


def test_snake_case_normalizes_labels_to_column_names():
    labels = ("Palm oil", "Oils & Meals", "Urea [bulk]")
    assert [snake_case(label) for label in labels] == [
        "palm_oil",
        "oils_meals",
        "urea_bulk",
    ]
