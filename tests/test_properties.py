"""Property-based tests for invariants that must hold for any input."""

import json

from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from grainsight.datasets import fertilizer, projections
from grainsight.operators.aggregates import pivot_elements
from grainsight.operators.latest import latest_per_key
from grainsight.operators.reshape import unpivot_years
from grainsight.sources.sinks import read_csv_output, write_csv
from tests.builders import create_df
from tests.support import assert_rows_equal, collect_rows

# Each example runs a Spark job, so generate a few examples with many rows each.
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

AMOUNTS = st.none() | st.floats(0, 1e12)
CSV_TEXT = st.none() | st.text() | st.text(' ,"\\#\t\r\n\x00\ufeff\uffffa', max_size=5)
JSON_FRAGMENTS = st.lists(
    st.sampled_from([*"[], 1", "{}", "[]", "[{}]", '{"a":[1]}']), max_size=5
).map("".join)


def many(*column_strategies: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(st.tuples(*column_strategies), min_size=150, max_size=200)


@few_large_examples
@given(many(CSV_TEXT, CSV_TEXT))
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    schema = "a string, b string"
    write_csv(create_df(spark, schema, rows), path)
    assert_rows_equal(
        read_csv_output(spark, path, schema), [(a or None, b or None) for a, b in rows]
    )


@few_large_examples
@given(many(AMOUNTS, AMOUNTS, AMOUNTS))
def test_dependence_is_between_0_and_100_for_non_negative_inputs(spark, rows):
    flows_df = create_df(
        spark, "import_quantity double, export_quantity double, ag_use double", rows
    )
    assert all(
        0 <= value <= 100
        for (value,) in collect_rows(flows_df.select(fertilizer.dependence()))
    )


@few_large_examples
@given(many(AMOUNTS, AMOUNTS))
def test_pivot_is_inverse_of_unpivot(spark, rows):
    wide_df = create_df(
        spark,
        "id int, y2020 double, y2021 double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    long_df = unpivot_years(wide_df, ["id"]).selectExpr(
        "id", "string(year) AS element", "value"
    )
    assert_rows_equal(
        pivot_elements(long_df, ["id"], {"y2020": "2020", "y2021": "2021"}), wide_df
    )


@few_large_examples
@given(many(st.integers(0, 20), st.integers(0, 3)), st.integers(1, 12))
def test_latest_per_key_is_independent_of_partitioning(
    spark, key_year_pairs, num_partitions
):
    rows = [(key, year, pos) for pos, (key, year) in enumerate(key_year_pairs)]
    df = create_df(spark, "key int, year int, pos int", rows).repartition(
        num_partitions
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["year", "pos"]),
        {row[0]: row for row in sorted(rows)}.values(),
    )


def is_array_of_objects(text: str) -> bool:
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return False
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


@few_large_examples
@given(many(JSON_FRAGMENTS))
@example(
    [
        ("[{}],[]]",),
        ('[{}]],"other":[[]',),
        ('[{}]],"text":[[]',),
        ('[{}]],"0":[]}',),
        ("[{}]",),
    ]
)
def test_malformed_response_detection_matches_strict_json_parser(spark, bodies):
    malformed_df = projections.get_malformed_responses(
        create_df(spark, "body string", bodies)
    )
    assert_rows_equal(
        malformed_df, [row for row in bodies if not is_array_of_objects(row[0])]
    )
