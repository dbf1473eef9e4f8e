"""Select the latest or first records for each key.

These operators use aggregations rather than window functions. Partial aggregation reduces rows before
the shuffle, so even a hot key with a third of all rows does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grainsight.functions.names import quoted, quote_identifiers
from grainsight.operators.filters import drop_missing, filter_range
from grainsight.operators.joins import lookup


def sort_key_sql(order_by: Sequence[str], *, nulls_high: bool = False) -> str:
    """Build SQL for a non-null composite sort key over the ``order_by`` columns."""
    if not nulls_high:
        return f"struct({quote_identifiers(order_by)})"
    fields = (
        f"{quoted(name)} IS NULL AS {quoted('no_' + name)}, {quoted(name)}"
        for name in order_by
    )
    return f"struct({', '.join(fields)})"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    nulls_win: bool = False,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which should be unique within each key.

    Null keys form their own group. Nulls in ``order_by`` sort lowest, or highest if ``nulls_win`` is set.
    """
    return _select_row_per_key(
        df, keys, "max_by", sort_key_sql(order_by, nulls_high=nulls_win)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, nulls last. Null keys form their own group."""
    return _select_row_per_key(
        df, keys, "min_by", sort_key_sql(order_by, nulls_high=True)
    )


def latest_with_ties(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Return all rows in each key's latest period. Rows with a null key or period are dropped.

    The lookup table only needs keys with more than one period, and tied rows are never shuffled
    into a single task.
    """
    valid_df = drop_missing(df, *keys, period_col)
    period_col = quoted(period_col)
    latest_periods_df = (
        valid_df.groupBy(*map(quoted, keys))
        .agg(expr(f"nullif(max({period_col}), min({period_col})) AS _latest"))
        .filter("_latest IS NOT NULL")
    )
    return (
        lookup(valid_df, latest_periods_df, keys)
        .filter(f"_latest IS NULL OR _latest = {period_col}")
        .drop("_latest")
    )


def as_of_year(
    panel: DataFrame, keys: Sequence[str], target_year: int, min_year: int
) -> DataFrame:
    """Return each key's latest rows with a non-null ``value`` from ``min_year`` through ``target_year``."""
    valid_df = drop_missing(filter_range(panel, "year", min_year, target_year), "value")
    return latest_with_ties(valid_df, keys, "year")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, sort_key: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*map(quoted, keys)).agg(
        expr(f"{agg_func}(struct({quote_identifiers(value_cols)}), {sort_key}) AS _row")
    )
    return deduplicated_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )
