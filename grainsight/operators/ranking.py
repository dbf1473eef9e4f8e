"""Sorting, row numbering and top-k selection. Nulls always sort last."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from grainsight.functions.names import ColumnOrName, column, quoted
from grainsight.operators.filters import drop_missing, filter_positive
from grainsight.operators.joins import lookup
from grainsight.runtime import materialize


def sort_rows(
    df: DataFrame, descending: Sequence[str] = (), ascending: Sequence[str] = ()
) -> DataFrame:
    """Sort rows by the ``descending`` columns, then by the ``ascending`` columns."""
    return df.orderBy(*_build_sort_order(descending, ascending))


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure``, breaking ties by the ``ties`` columns ascending."""
    return sort_rows(df, [measure], ties).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, k: int, ties: Sequence[str]
) -> DataFrame:
    """Apply :func:`top_k` within each group and add a 1-based ``position``.

    Spark limits each partition to ``k`` rows per group before the shuffle, for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*map(quoted, group)).orderBy(
        *_build_sort_order([measure], ties)
    )
    return df.withColumn("position", F.row_number().over(window)).filter(
        f"position <= {int(k)}"
    )


def top_k_per_measure(
    df: DataFrame,
    measures: Sequence[str],
    k: int,
    ties: Sequence[str],
    *,
    group: Sequence[str] = (),
    positive_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows for each of several measures in a single pass.

    The measure columns are unpivoted into ``measure`` and ``value``, with the rank in ``position``. Null
    values are excluded, as are zero and negative values if ``positive_only`` is set.
    """
    id_cols = [quoted(name) for name in df.columns if name not in measures]
    unpivoted_df = df.unpivot(
        id_cols, [quoted(name) for name in measures], "measure", "value"
    )
    unpivoted_df = (
        filter_positive(unpivoted_df, "value")
        if positive_only
        else drop_missing(unpivoted_df, "value")
    )
    return top_k_per_group(unpivoted_df, [*group, "measure"], "value", k, ties)


def append_benchmark(
    ranking_df: DataFrame,
    benchmark_df: DataFrame,
    group: Sequence[str],
    measure: str,
    ties: Sequence[str],
) -> DataFrame:
    """Append each group's benchmark rows after its ranked rows, regardless of their value.

    The result has the columns of ``benchmark_df``, then ``is_benchmark`` and ``position``, which is
    numbered continuously across ranked and benchmark rows.
    """
    output_cols = [quoted(name) for name in benchmark_df.columns]
    combined_df = ranking_df.selectExpr(
        *output_cols, "false AS is_benchmark"
    ).unionByName(benchmark_df.selectExpr(*output_cols, "true AS is_benchmark"))
    return add_group_row_number(
        combined_df,
        group,
        [column("is_benchmark"), *_build_sort_order([measure], ties)],
        "position",
    )


def add_group_row_number(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a ``row_number`` within each group, supporting groups that are too large for a single task."""
    keys = [column(key) for key in group]
    numbered_df = add_global_row_number(df, [*keys, *order_by], "_overall")
    offsets_df = numbered_df.groupBy(*keys).agg(expr("min(_overall) AS _group_start"))
    joined_df = lookup(numbered_df, offsets_df, group, null_safe=True)
    return joined_df.withColumn(
        output_col, expr("int(_overall - _group_start + 1)")
    ).drop("_overall", "_group_start")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, without moving all rows to a single partition.

    After a distributed sort, each partition numbers its own rows, offset by the row count of preceding partitions.
    """
    # monotonically_increasing_id stores the row index in its lower 33 bits and the partition ID in the upper bits.
    indexed_df = materialize(
        df.orderBy(*map(column, order_by)).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() % {2**33} AS _place",
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = expr(f"array({', '.join(map(str, offsets))})[_part] + _place")
    return indexed_df.withColumn(output_col, row_number).drop("_part", "_place")


def _build_sort_order(
    descending: Sequence[str], ascending: Sequence[str]
) -> list[Column]:
    return [
        *(column(name).desc_nulls_last() for name in descending),
        *(column(name).asc_nulls_last() for name in ascending),
    ]
