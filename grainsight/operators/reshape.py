"""Operators for reshaping tables between wide and long formats."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from grainsight.functions.names import column, quoted, quote_identifiers
from grainsight.operators.columns import MissingColumnsError

_YEAR_COLUMN_PATTERN = re.compile(r"(?:y|yr)?([0-9]{4})", re.IGNORECASE)


def year_of(name: str) -> int | None:
    """Parse the year from a column name such as ``2020``, ``y2020`` or ``YR2020``, or return None."""
    match = _YEAR_COLUMN_PATTERN.fullmatch(name)
    return int(match[1]) if match else None


def find_year_columns(
    wide_df: DataFrame, source_name: str = "The input"
) -> dict[int, str]:
    """Return a mapping of year to column name in ascending year order. Raise if there are no year columns."""
    year_columns = {year_of(name): name for name in wide_df.columns if year_of(name)}
    if not year_columns:
        raise MissingColumnsError(
            f"{source_name} has no year columns. It has: {', '.join(wide_df.columns)}."
        )
    return dict(sorted(year_columns.items()))


def unpivot_years(wide_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the year columns into rows of ``id_columns``, ``year`` and ``value``, keeping null values."""
    year_columns = find_year_columns(wide_df)
    id_columns = [quoted(name) for name in id_columns]
    exploded_df = wide_df.selectExpr(
        *id_columns,
        f"posexplode(array({quote_identifiers(year_columns.values())})) AS (_place, value)",
    )
    return exploded_df.selectExpr(
        *id_columns,
        f"array({', '.join(map(str, year_columns))})[_place] AS year",
        "value",
    )


def select_latest_year_value(
    wide_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Select ``id_columns`` with the ``year`` and ``value`` of each row's latest non-null year column.

    Rows with no value in any year are dropped. This avoids the row explosion of a full unpivot
    when only the latest value is needed.
    """
    year_columns_desc = dict(reversed(find_year_columns(wide_df).items()))
    when_clauses = " ".join(
        f"WHEN {quoted(name)} IS NOT NULL THEN {year}"
        for year, name in year_columns_desc.items()
    )
    return wide_df.selectExpr(
        *map(quoted, id_columns),
        f"CASE {when_clauses} END AS year",
        f"coalesce({quote_identifiers(year_columns_desc.values())}) AS value",
    ).filter("value IS NOT NULL")


def unpivot_record(
    df: DataFrame, record_column: str, fields: Sequence[str]
) -> DataFrame:
    """Unpivot a struct or map column into one row per field, with ``indicator`` and a string ``value``."""
    record = column(record_column)
    values = array(*(record[name].cast("string") for name in fields))
    entries = explode(map_from_arrays(lit(list(fields)), values))
    return df.select("*", entries.alias("indicator", "value")).drop(record_column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
