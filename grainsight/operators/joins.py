"""Equi-joins that handle data skew, where one join key holds a large share of the rows.

This is the only module that uses broadcast hints, and it always checks the size first.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from grainsight.functions.names import quoted, quote_identifiers
from grainsight.operators.columns import select_strict
from grainsight.operators.reshape import union_all
from grainsight.runtime import materialize, materialize_with_aggregate, run_concurrently

BROADCAST_LIMIT_SETTING = "spark.grainsight.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

ROWS_PER_SALT_BUCKET = 100_000
# In a many-to-many join, the work per task is the product of two salt bucket sizes.
ROWS_PER_PAIRED_SALT_BUCKET = 5_000

_ROW_OVERHEAD_BYTES = 64
# Beyond this count, salt buckets grow in size instead, which bounds both the hot key count and row replication.
_MAX_SALT_BUCKETS = 10_000


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key, keeping ``df``'s columns first.

    ``table`` is materialized once and its size estimated. If it fits ``spark.grainsight.broadcastLimitBytes``
    it is broadcast to avoid shuffling ``df``. Otherwise the join falls back to :func:`salted_join`.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match unless
    ``null_safe`` is set.
    """
    return _lookup_join(df, *_materialize_with_size(table), keys, how, null_safe)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` into buckets of about ``rows_per_slice`` rows.

    Only the rows of ``table`` that have a hot key are replicated, once per salt bucket. The
    result is the same as an unsalted join.
    """
    hot_keys = _find_hot_keys([df], keys, rows_per_slice)
    if hot_keys is None:
        return _join(df, table.hint("merge"), keys, how, null_safe)
    df, table = _add_salt(df, table, hot_keys, keys, side=0)
    return _join(df, table.hint("merge"), [*keys, "_salt_0"], how, null_safe).drop(
        "_salt_0"
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    rows_per_slice: int = ROWS_PER_PAIRED_SALT_BUCKET,
) -> DataFrame:
    """Inner join two large tables that may have hot keys on either or both sides.

    Hot keys are salted on each side, and every pair of salt buckets is joined independently.
    """
    hot_keys = _find_hot_keys([left, right], keys, rows_per_slice)
    if hot_keys is None:
        return _join(left, right.hint("merge"), keys, "inner", null_safe)
    left, right = _add_salt(left, right, hot_keys, keys, side=0)
    right, left = _add_salt(right, left, hot_keys, keys, side=1)
    if not null_safe:
        left, right = (
            side.dropna(subset=[quoted(key) for key in keys]) for side in (left, right)
        )

    # Salt buckets are small but their join output is not, so AQE would coalesce them back into one task.
    # It preserves an explicit partition count, provided the join key is exactly the partitioning expression.
    salt_cols = ("_salt_0", "_salt_1")
    salted_key = f"struct({quote_identifiers([*keys, *salt_cols])})"
    key_type = (
        left.selectExpr(salted_key)
        .union(right.selectExpr(salted_key))
        .schema[0]
        .dataType.toNullable()
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.withColumn("_cell", expr(salted_key).cast(key_type))
        .drop(*salt_cols)
        .repartition(num_partitions, "_cell")
        for side in (left, right)
    )
    return _join(
        left, right.drop(*keys).hint("merge"), ["_cell"], "inner", null_safe=False
    ).drop("_cell")


def pair_measures(
    first_df: DataFrame,
    second_df: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Combine two measures with a null-safe inner join on ``keys``, adding ``suffixes`` to non-key columns.

    Duplicate keys produce every combination of rows, which is why this is a join rather than a pivot.
    """
    left, right = (
        side.withColumnsRenamed(
            {name: name + suffix for name in side.columns if name not in keys}
        )
        for side, suffix in zip((first_df, second_df), suffixes)
    )
    return many_to_many_join(left, right, keys, null_safe=True)


def attach_geometry(
    df: DataFrame, shapes: DataFrame, key: str = "iso_code"
) -> DataFrame:
    """Left join ``shapes`` to ``df``, keeping shapes without data and dropping data without a shape.

    Spark cannot broadcast the preserved side of an outer join, so a plain left join would shuffle ``df``
    on a few hundred codes. Instead, unmatched shapes are unioned with an inner join. Both inputs are computed once.
    """
    df, (shapes, size_bytes) = run_concurrently(
        df.sparkSession,
        partial(materialize, df),
        partial(_materialize_with_size, shapes),
    )
    matched_df = _lookup_join(df, shapes, size_bytes, [key], "inner", null_safe=True)
    unmatched_df = _join(
        shapes, df.select(quoted(key)).distinct(), [key], "left_anti", null_safe=True
    )
    output_cols = [*shapes.columns, *(name for name in df.columns if name != key)]
    return select_strict(union_all([matched_df, unmatched_df]), output_cols)


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the table unless it is already local, and return it with its estimated size in bytes."""
    row_size_sql = f"octet_length(string(struct({quote_identifiers(table.columns)}))) + {_ROW_OVERHEAD_BYTES}"
    if table.isLocal():
        return table, sum(size for (size,) in table.selectExpr(row_size_sql).collect())
    return materialize_with_aggregate(table, expr(f"coalesce(sum({row_size_sql}), 0)"))


def _lookup_join(
    df: DataFrame,
    table: DataFrame,
    size_bytes: int,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    if size_bytes > int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    ):
        return salted_join(df, table, keys, how, null_safe=null_safe)
    return _join(df, broadcast(table), keys, how, null_safe)


def _find_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], rows_per_slice: int
) -> DataFrame | None:
    """Return the keys that exceed one salt bucket, if any, with each side's bucket count in ``_slices``.

    A bucket holds at least ``1 / _MAX_SALT_BUCKETS`` of these keys' rows, so fewer than
    ``_MAX_SALT_BUCKETS`` keys can exceed one bucket.
    """
    key_cols = [quoted(key) for key in keys]
    counts_sql = ", ".join(f"count_if(_side = {side})" for side in range(len(dfs)))
    frequent_keys_df, total_rows = materialize_with_aggregate(
        union_all(
            df.selectExpr(*key_cols, f"{side} AS _side") for side, df in enumerate(dfs)
        )
        .groupBy(*key_cols)
        .agg(expr(f"array({counts_sql}) AS _rows"))
        .filter(f"array_max(_rows) > {rows_per_slice}"),
        expr("coalesce(sum(array_max(_rows)), 0)"),
    )
    if not total_rows:
        return None
    bucket_size = max(rows_per_slice, -(-total_rows // _MAX_SALT_BUCKETS))
    return frequent_keys_df.filter(f"array_max(_rows) > {bucket_size}").selectExpr(
        *key_cols, f"transform(_rows, n -> 1 + n div {bucket_size}) AS _slices"
    )


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    side: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt_<side>``, hashing each ``skewed_df`` row to one bucket and copying ``replicated_df`` rows to all."""

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = _join(df, broadcast(hot_keys), keys, "left", null_safe=True)
        return joined_df.withColumn(f"_salt_{side}", expr(salt_sql)).drop("_slices")

    # The salt is independent of row order, so a retried task assigns each row to the same bucket.
    # Including the partition ID spreads exact duplicates across buckets.
    hash_cols = quote_identifiers(
        name for name, dtype in skewed_df.dtypes if "map<" not in dtype
    )
    return (
        with_salt(
            skewed_df,
            f"coalesce(pmod(xxhash64({hash_cols}, spark_partition_id()), _slices[{side}]), 0)",
        ),
        with_salt(
            replicated_df, f"explode(sequence(0, coalesce(_slices[{side}], 1) - 1))"
        ),
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )
