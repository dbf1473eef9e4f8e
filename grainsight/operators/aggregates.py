"""Grouped aggregations. Each uses map-side partial aggregation and a single shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, grouping, lit, when

from grainsight.functions.arithmetic import percent_of
from grainsight.functions.names import column, quoted
from grainsight.operators.filters import drop_missing, filter_values


def pooled_share(
    df: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    *extra_aggs: Column
) -> DataFrame:
    """Sum ``numerator`` and ``denominator`` per key and add their ratio, as a percentage, in ``avg_share``.

    This is a ratio of sums, not a mean of ratios: 10 of 100 and 90 of 300 give 25. Rows with a
    null key are dropped. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    sums = (F.sum(quoted(name)).alias(name) for name in (numerator, denominator))
    totals_df = (
        drop_missing(df, *keys).groupBy(*map(quoted, keys)).agg(*extra_aggs, *sums)
    )
    return totals_df.withColumn("avg_share", percent_of(numerator, denominator))


def multi_year_mean(
    facts: DataFrame, keys: Sequence[str], years: Collection[int]
) -> DataFrame:
    """Average the non-null ``value`` entries in ``years`` per key. Rows with a null key are dropped."""
    filtered_df = drop_missing(filter_values(facts, "year", years), *keys)
    return filtered_df.groupBy(*map(quoted, keys)).agg(expr("avg(value) AS value"))


def pivot_elements(
    facts: DataFrame, keys: Sequence[str], elements: Mapping[str, str]
) -> DataFrame:
    """Pivot ``element`` labels into columns holding the mean ``value``, or null if the label is absent.

    ``elements`` maps output column names to labels. Conditional aggregation needs one shuffle, whereas
    ``pivot`` needs two.
    """
    means = (avg(element_value(label)).alias(name) for name, label in elements.items())
    return drop_missing(facts, *keys, "element").groupBy(*map(quoted, keys)).agg(*means)


def element_value(label: str) -> Column:
    """Return ``value`` where ``element`` equals ``label``, and null otherwise."""
    return when(column("element") == label, column("value"))


def roll_up(
    df: DataFrame,
    levels: Mapping[str, str],
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` for every area of each level, plus a world total.

    ``levels`` maps each level name to its area column; levels need not be hierarchical. The
    result has ``level``, ``area``, the ``by`` columns and the measures.
    """
    area_cols = list(levels.values())
    grouped = df.groupingSets(
        [*([area, *by] for area in area_cols), list(by)], *area_cols, *by
    )
    level = coalesce(
        *(when(grouping(area) == 0, name) for name, area in levels.items()),
        lit("world")
    )
    totals_df = grouped.agg(level.alias("_level"), *measures)
    other_cols = [
        name for name in totals_df.columns if name not in (*area_cols, "_level")
    ]
    return totals_df.select(
        column("_level").alias("level"),
        coalesce(*area_cols, lit("World")).alias("area"),
        *other_cols
    )
