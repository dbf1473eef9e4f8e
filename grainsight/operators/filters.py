"""Row filters. All are plain predicates that Spark can push down to the scan."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame

from grainsight.functions.names import column, quoted


def drop_missing(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names))


def filter_values(
    df: DataFrame, col_name: str, values: Collection | str | None
) -> DataFrame:
    """Keep rows where the column is in ``values``. ``None`` keeps all rows."""
    if values is None:
        return df
    return df.filter(
        column(col_name).isin([values] if isinstance(values, str) else list(values))
    )


def filter_range(
    df: DataFrame, col_name: str, low: Any = None, high: Any = None
) -> DataFrame:
    """Keep rows where the column is between ``low`` and ``high``. Both bounds are inclusive and optional."""
    if low is not None:
        df = df.filter(column(col_name) >= low)
    if high is not None:
        df = df.filter(column(col_name) <= high)
    return df


def filter_positive(df: DataFrame, col_name: str) -> DataFrame:
    """Keep rows where the column is greater than zero."""
    return df.filter(f"{quoted(col_name)} > 0")


def filter_not_equal(df: DataFrame, col_name: str, value: Any) -> DataFrame:
    """Drop rows where the column equals ``value``. The comparison is null-safe, so null rows are kept."""
    return df.filter(~column(col_name).eqNullSafe(value))
