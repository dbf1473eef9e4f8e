"""Weighted source mixing using hash-based sampling.

Each source's target word count is met by full passes over the source plus one partial pass. The partial pass
samples the documents whose hash is below a threshold, which is found with histograms to avoid sorting documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from grainsight.llm.text import WHITESPACE_TOKEN_PATTERN, text_or_empty
from grainsight.operators.joins import lookup
from grainsight.operators.ranking import add_global_row_number
from grainsight.operators.reshape import union_all
from grainsight.runtime import materialize, materialize_with_aggregate

_HASH_BITS = 60
_BUCKET_BITS = 12


def compute_document_sizes(docs: DataFrame, *, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (whitespace-separated words) and ``draw`` (sampling hash) per row.

    Null and empty texts have size 0 and a null ``draw``, so they are never sampled. Texts are not truncated,
    duplicate rows and null ids are processed like any other row, and extra columns are ignored.
    """
    word_count = regexp_count(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )
    return materialize(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )


def assign_cyclic_weights(
    df: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    numbered = add_global_row_number(
        df.select("source").distinct(), [col("source").asc_nulls_last()], "number"
    )
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source",
        weights[((col("number") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``passes`` and ``threshold`` per ``source`` and ``budget``.

    ``sizes`` comes from :func:`compute_document_sizes`, and ``weights`` has ``source`` and ``weight`` columns.
    A budget is a fraction of the total word count, split across sources by weight. Each target is capped at
    ``max_passes`` times the source size, and the excess is redistributed to the other sources by weight.
    Samples are nested: the mix for a smaller budget is a subset of the mix for a larger one.

    The sampled word count is within half a document of the target. Rows with the same id and text share a hash
    and count as one document of their combined size. A null source is treated as a regular source. Sources
    without a positive weight are not sampled, duplicate weights are summed, and empty input gives an empty plan.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        lookup(source_sizes, weights, ["source"], null_safe=True).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    return _find_thresholds(
        sizes,
        union_all(
            _compute_source_targets(sources, budget, max_passes)
            for budget in sorted(set(budgets))
        ),
    )


def allocate_copies(
    sizes: DataFrame, plan: DataFrame, *, budget: float = 1.0
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of sampled ``copies`` to rows with ``source`` and ``draw``."""
    budget_plan = plan.filter(col("budget") == budget).drop("budget")
    return (
        lookup(sizes, budget_plan, ["source"], null_safe=True)
        .withColumn("copies", expr("coalesce(passes + int(draw < threshold), 0)"))
        .drop("passes", "threshold")
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return each row of ``docs`` once per sampled copy, preserving all columns.

    ``seed`` must match the seed used to compute the plan's document sizes.
    """
    allocated = allocate_copies(
        docs.select("source", _sampling_hash(seed), struct("*").alias("row")),
        plan,
        budget=budget,
    )
    return allocated.selectExpr("row", "explode(array_repeat(true, copies))").select(
        "row.*"
    )


def _sampling_hash(seed: int) -> Column:
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _HASH_BITS
    )
    return when(text_or_empty().rlike(WHITESPACE_TOKEN_PATTERN), doc_hash).alias("draw")


def _compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    max_words = col("source_size") * max_passes
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        totals = sources.agg(
            count_if(is_capped).alias("capped"),
            (
                F.sum("source_size") * budget
                - F.sum(when(is_capped, max_words).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.capped == n_capped or not totals.weight:
            target = least(col("weight") * words_per_weight, max_words).alias("target")
            return sources.select(
                "source", lit(float(budget)).alias("budget"), "source_size", target
            )
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        n_capped = totals.capped


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each partial pass's threshold by narrowing its hash range until the range holds a single document.

    Each search tracks the range's hash ``prefix`` and ``missing``, the words still needed at the start of the range.
    """
    searches = targets.selectExpr(
        "struct(*, int(coalesce(floor(try_divide(target, source_size)), 0)) AS passes) AS plan"
    ).selectExpr(
        "plan",
        "bigint(0) AS prefix",
        "plan.target - plan.passes * plan.source_size AS missing",
    )
    thresholds = [
        searches.filter("missing <= 0").selectExpr("plan.*", "bigint(0) AS threshold")
    ]
    searches = searches.filter("missing > 0")
    cumulative_window = Window.partitionBy("plan").orderBy("prefix")

    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        docs_in_range = lookup(
            sizes.withColumn("prefix", shiftright("draw", shift)),
            searches.select("plan.source", "prefix", "plan", "missing"),
            ["source", "prefix"],
            "inner",
            null_safe=True,
        )
        boundary_buckets, n_unresolved = materialize_with_aggregate(
            docs_in_range.groupBy(
                "plan",
                "missing",
                shiftright("draw", shift - _BUCKET_BITS).alias("prefix"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "missing",
                col("missing")
                - (F.sum("words").over(cumulative_window) - col("words")),
            )
            .filter("missing > 0 AND missing <= words"),
            expr("count_if(lowest < highest)"),
        )
        resolved = boundary_buckets.filter("lowest = highest")
        thresholds.append(
            resolved.selectExpr(
                "plan.*", "lowest + int(2 * missing >= words) AS threshold"
            )
        )
        if not n_unresolved:
            break
        searches = boundary_buckets.filter("lowest < highest")
    return union_all(thresholds)
