"""Select, rename and validate columns."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from grainsight.functions.names import quoted
from grainsight.functions.text import recode

# Placeholder names that file readers assign to columns with a blank header.
_UNNAMED_COLUMN_PATTERN = re.compile(r"Unnamed|^_c\d+$|^\s*$")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str = "The input"
) -> None:
    """Raise :class:`MissingColumnsError`, naming the source and columns, if any ``required`` column is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the column(s) {', '.join(missing)}. It has: {', '.join(available)}."
        )


def select_strict(
    df: DataFrame, col_names: Sequence[str], source: str = "The input"
) -> DataFrame:
    """Select columns in the given order, raising an error if any is missing."""
    require_columns(df.columns, col_names, source)
    return df.selectExpr(*map(quoted, col_names))


def select_existing(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Select columns in the given order, skipping any that are missing."""
    return select_strict(df, [name for name in col_names if name in df.columns])


def rename_positional(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(col_names) != len(df.columns):
        raise ValueError(
            f"{len(col_names)} names were given for {len(df.columns)} columns."
        )
    return df.toDF(*col_names)


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop columns that had a blank header in the source file."""
    return select_strict(
        df, [name for name in df.columns if not _UNNAMED_COLUMN_PATTERN.search(name)]
    )


def recode_values(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace exact matches in every string column. Unlike ``DataFrame.replace``, this supports any column name."""
    return df.withColumns(
        {
            name: recode(name, replacements)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def with_column_no_pushdown(
    df: DataFrame, col_name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column whose expression is not re-evaluated by predicate pushdown.

    Spark inlines a regular column's expression into every downstream filter on it, and may push that
    filter below an aggregation, where there are far more rows. Wrapping it in a generator prevents this.
    """
    return df.withColumn(col_name, explode(array(expensive_expr)))
