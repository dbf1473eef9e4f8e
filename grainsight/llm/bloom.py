"""A blocked Bloom filter stored as a DataFrame, used to prefilter rows before joining with a set of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from grainsight.operators.joins import lookup

_MEMBERS_PER_BLOCK = 2
# Keeps the filter within the default broadcast threshold. Beyond its capacity, the false positive rate rises.
_MAX_BLOCKS = 1 << 20
# Each value sets three bits in one 64-bit block.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) % 64))"
    for shift in (40, 46, 52)
)


def mark_possible_members(
    df: DataFrame, members: DataFrame, col_name: str
) -> DataFrame:
    """Add a ``possible`` column that flags rows whose ``col_name`` value may be in ``members``.

    There are no false negatives, but occasional false positives.
    """
    num_blocks = min(1 + members.count() // _MEMBERS_PER_BLOCK, _MAX_BLOCKS)

    def assign_blocks(values_df: DataFrame) -> DataFrame:
        return values_df.withColumn("_hash", xxhash64(col_name)).withColumn(
            "_cell", pmod("_hash", lit(num_blocks))
        )

    bloom_filter = (
        assign_blocks(members)
        .groupBy("_cell")
        .agg(expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
    )
    return (
        lookup(assign_blocks(df), bloom_filter, ["_cell"])
        .withColumn(
            "possible", expr(f"coalesce((({_BIT_MASK_SQL}) & ~_bits) = 0, false)")
        )
        .drop("_hash", "_cell", "_bits")
    )
