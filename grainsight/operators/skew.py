"""Data skew mitigation for row-level shuffles.

Aggregations combine rows map-side before the shuffle; ``repartition`` does not. Jobs that
repartition therefore pre-aggregate the rows of hot keys and leave the other rows unchanged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from grainsight.functions.names import quoted

# Count keys by hash bucket so that the number of collected counts is bounded at any key cardinality.
_NUM_BUCKETS = 1024
# A task can easily handle fewer rows than this, regardless of their share of the table.
_HOT_KEY_MIN_ROWS = 5_000


class KeySkewStats(NamedTuple):
    """A table's row count and a predicate that matches hot keys and any keys in the same hash buckets."""

    rows: int
    is_hot: Column


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Detect disproportionately frequent keys, scanning only the key columns. Null counts as a key."""
    bucket = pmod(xxhash64(*map(quoted, keys)), lit(_NUM_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    threshold = max(_HOT_KEY_MIN_ROWS, 2 * total_rows / _NUM_BUCKETS)
    return KeySkewStats(
        total_rows,
        bucket.isin(
            [
                bucket_id
                for bucket_id, count in bucket_counts.items()
                if count > threshold
            ]
        ),
    )


def reduce_where(
    df: DataFrame, condition: Column, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to rows matching ``condition`` and keep the rest. ``condition`` must never be null."""
    return df.filter(~condition).unionByName(reduce_fn(df.filter(condition)))
