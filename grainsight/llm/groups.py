"""Add group aggregates to each row without a window function, which would put each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, spark_partition_id

from grainsight.runtime import materialize


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str, having: str = "true"
) -> DataFrame:
    """Add the SQL aggregates ``agg_exprs`` to the rows of each group that satisfies ``having``; drop other groups.

    Each group is salted by input partition ID, and its aggregates are replicated once per salt value. This
    limits each task's share of a skewed group to what one input partition held. Keys must not be null.
    """
    df = materialize(df.withColumn("_slice", spark_partition_id()))
    group_aggregates = (
        df.groupBy(*keys)
        .agg(*map(expr, agg_exprs), collect_set("_slice").alias("_slice"))
        .filter(having)
        .withColumn("_slice", explode("_slice"))
    )
    return df.join(group_aggregates.hint("merge"), [*keys, "_slice"]).drop("_slice")
