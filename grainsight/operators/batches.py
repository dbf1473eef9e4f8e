"""Split a DataFrame into ordered batches or buckets by value range."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainsight.functions.names import column, quoted


def split_by_range(df: DataFrame, col_name: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ordered, equal-width ranges of a non-null integer or timestamp column."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    range_col = column(col_name)
    low, high = df.agg(F.min(range_col), F.max(range_col)).first()
    if low is None:
        return [df]
    batches, remaining_df = [], df
    for i in range(1, num_batches):
        upper_bound = low + (high - low) * i // num_batches
        batches.append(remaining_df.filter(range_col <= upper_bound))
        remaining_df = df.filter(range_col > upper_bound)
    return [*batches, remaining_df]


def build_quantile_bucketizer(
    df: DataFrame, col_name: str, num_buckets: int
) -> Bucketizer:
    """Build a ``Bucketizer`` that adds ``block``, the approximate quantile bucket index of a numeric column."""
    bounds = df.approxQuantile(
        quoted(col_name),
        [i / num_buckets for i in range(num_buckets)],
        0.1 / num_buckets,
    )
    return Bucketizer(
        splits=[-math.inf, *sorted(set(bounds) or [0]), math.inf],
        inputCol=col_name,
        outputCol="block",
    )
