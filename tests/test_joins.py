import pytest

from grainsight.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    attach_geometry,
    lookup,
    many_to_many_join,
    pair_measures,
    salted_join,
)
from tests.builders import create_df
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    rows = [
        (key, i % 7)
        for key, row_count in [("hot", 90), (None, 40), ("unknown", 30), ("rare", 1)]
        for i in range(row_count)
    ]
    facts_df = create_df(spark, "key string, n int", rows)
    lookup_df = create_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), (None, "c"), ("rare", "d"), ("unused", "e")],
    )
    condition = (
        facts_df.key.eqNullSafe(lookup_df.key)
        if null_safe
        else facts_df.key == lookup_df.key
    )
    salted_df = salted_join(
        facts_df, lookup_df, ["key"], how, null_safe=null_safe, rows_per_slice=10
    )
    assert_rows_equal(
        salted_df, facts_df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


def test_many_to_many_join_emits_each_pair_exactly_once(spark, no_broadcast):
    row_counts = {
        "both": (45, 35),
        "left": (60, 2),
        "right": (1, 70),
        None: (25, 25),
        "lonely": (30, 0),
        "rare": (2, 2),
    }
    left_rows, right_rows = (
        [
            (key, i % 9)
            for key, counts in row_counts.items()
            for i in range(counts[side])
        ]
        for side in (0, 1)
    )
    input_dfs = create_df(spark, "key string, a int", left_rows), create_df(
        spark, "key string, b int", right_rows
    )
    joined_df = many_to_many_join(
        *input_dfs, ["key"], null_safe=True, rows_per_slice=10
    )
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for key, a in left_rows
            for right_key, b in right_rows
            if key == right_key
        ],
    )


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    facts_df = spark.range(0, 90_000, 1, 64).selectExpr("if(id % 3 = 0, -1, id) AS key")
    joined_df = salted_join(
        facts_df,
        spark.range(-1, 90_000).toDF("key"),
        ["key"],
        "inner",
        rows_per_slice=100,
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 20_000


def test_lookup_broadcasts_only_within_size_limit(spark, settings):
    facts_df = spark.range(10)
    lookup_df = spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text")
    assert "SortMergeJoin" not in get_physical_plan(lookup(facts_df, lookup_df, ["id"]))
    settings({BROADCAST_LIMIT_SETTING: "100000"})
    assert "SortMergeJoin" in get_physical_plan(lookup(facts_df, lookup_df, ["id"]))
    assert "SortMergeJoin" not in get_physical_plan(
        lookup(facts_df, lookup_df.filter("id < 5"), ["id"])
    )


def test_lookup_does_not_broadcast_large_highly_compressed_table(spark, tmp_path):
    spark.range(5000).selectExpr("id", "repeat('x', 100000) AS text").write.parquet(
        str(tmp_path / "table")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "table").iterdir()) < 1_000_000
    )
    joined_df = lookup(
        spark.range(10), spark.read.parquet(str(tmp_path / "table")), ["id"]
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df) and joined_df.count() == 10


def test_pair_measures_spreads_key_skewed_on_both_sides_across_partitions(spark):
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    skewed_df = spark.range(12_000).selectExpr(
        "'World' AS area", "CAST(NULL AS STRING) AS year", "id AS value"
    )
    pairs_df = pair_measures(skewed_df, skewed_df, ["area", "year"], ("_pct", "_mil"))
    partition_sizes = [
        row["count"]
        for row in pairs_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 12_000**2
        and len(partition_sizes) >= 4
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_many_to_many_join_drops_null_keys_by_default_and_allows_mixed_key_types(spark):
    left_df = create_df(spark, "key int, a int", [(1, 1), (None, 2)] * 3)
    right_df = create_df(spark, "key bigint, b int", [(1, 10), (None, 20)])
    assert_rows_equal(
        many_to_many_join(left_df, right_df, ["key"], rows_per_slice=2),
        [(1, 1, 10)] * 3,
    )


def test_salted_join_splits_hottest_key_when_many_keys_exceed_slice_size(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id div 3) AS key", "id"
    )
    joined_df = salted_join(
        facts_df,
        spark.range(-1, 30_000).toDF("key"),
        ["key"],
        "inner",
        rows_per_slice=1,
    )
    num_partitions = (
        joined_df.filter("key = -1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert joined_df.count() == 90_000 and num_partitions == 8


def test_pair_measures_matches_duplicate_and_null_keys(spark):
    rates_df = create_df(
        spark, "area string, value int", [("a", 1), ("a", 2), (None, 3), ("alone", 4)]
    )
    counts_df = create_df(
        spark, "area string, value int", [("a", 10), ("a", 10), (None, 30)]
    )
    pairs_df = pair_measures(rates_df, counts_df, ["area"], ("_pct", "_mil"))
    assert pairs_df.columns == ["area", "value_pct", "value_mil"]
    assert_rows_equal(
        pairs_df,
        [("a", 1, 10), ("a", 1, 10), ("a", 2, 10), ("a", 2, 10), (None, 3, 30)],
    )


def test_attach_geometry_keeps_all_shapes_and_drops_unmatched_data(spark):
    data_df = create_df(
        spark, "value int, iso_code string", [(1, "ALD"), (2, "ALD"), (3, "SSF")]
    )
    shapes_df = create_df(
        spark, "geom string, iso_code string", [("a", "ALD"), ("b", "BEV"), ("c", None)]
    )
    assert_rows_equal(
        attach_geometry(data_df, shapes_df),
        [("a", "ALD", 1), ("a", "ALD", 2), ("b", "BEV", None), ("c", None, None)],
    )
