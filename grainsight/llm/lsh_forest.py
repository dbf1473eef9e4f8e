"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, stored as sorted labels.

In each tree, a shingle set has a label of ``MIN_DEPTH + EXTRA_DEPTH`` min-hashes. Sets that agree on the first
``MIN_DEPTH`` share a bucket (``region``). Sorting a bucket by the label suffix (``tail``) places each set next
to those with which it has the longest common prefix.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lag,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from grainsight.llm.groups import with_group_totals
from grainsight.llm.text import WHITESPACE_TOKEN_PATTERN
from grainsight.llm.word_hashes import (
    counts_to_offsets,
    combine_hashes,
    hash_shingles,
    hash_words,
    mix64,
    split_batches,
)
from grainsight.runtime import materialize

MIN_DEPTH = 4
EXTRA_DEPTH = 4
# Number of sorted neighbours each set is compared with. A bucket is dense if a set has more neighbours than this.
NEIGHBOUR_WINDOW = 3


def compute_signatures(texts: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    """Compute the MinHash signature for each ``doc`` from its non-null ``text``.

    Returns ``doc``, ``n_shingles``, a 128-bit ``set_hash``, and the per-tree ``regions`` and ``tails``.
    """
    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, n_shingles long, set_hash binary, "
        "regions array<long>, tails array<int>"
    )
    return texts.mapInArrow(
        partial(_compute_batch_signatures, width=shingle_words, trees=trees), schema
    )


def compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``node`` with ``shingles``, the distinct shingle hashes of its non-null ``text``."""
    return texts.mapInArrow(
        partial(_compute_batch_shingles, width=shingle_words),
        "node long, shingles array<long>",
    )


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``region``, ``tail`` and bucket ``size`` for every bucket with more than one node."""
    bucket_entries = nodes.selectExpr(
        "node", "inline(arrays_zip(regions, tails)) AS (region, tail)"
    )
    return materialize(
        with_group_totals(
            bucket_entries, ["region"], "count(*) AS size", having="size > 1"
        )
    )


def generate_candidate_pairs(bucket_entries: DataFrame) -> DataFrame:
    """Generate candidate pairs (``node``, ``other``) from sorted buckets, adapting the prefix depth to each bucket.

    Sparse buckets are already small at the minimum depth, so all sets within ``NEIGHBOUR_WINDOW`` are paired. In
    dense buckets, each set is paired with one adjacent set per side: the one with the longest common prefix
    across all trees.
    """
    # Range partitioning spreads a dense bucket evenly over many tasks. A sparse bucket stays in one partition.
    partitioned = (
        bucket_entries.withColumn("crowded", col("size") > NEIGHBOUR_WINDOW + 1)
        .repartitionByRange("region", expr("if(crowded, struct(tail, node), NULL)"))
        .withColumn("stretch", spark_partition_id())
    )
    bucket_window = Window.partitionBy("region", "stretch").orderBy("tail", "node")
    neighbours = [
        struct(
            lit(offset).alias("step"),
            lag("node", offset).over(bucket_window).alias("other"),
            _common_prefix_length(
                col("tail"), lag("tail", offset).over(bucket_window)
            ).alias("depth"),
        )
        for offset in (-1, *range(1, NEIGHBOUR_WINDOW + 1))
    ]
    return (
        partitioned.select("node", "crowded", array(*neighbours).alias("neighbours"))
        .select("node", "crowded", inline("neighbours"))
        .filter("other IS NOT NULL AND if(crowded, abs(step) = 1, step > 0)")
        .groupBy("node", "crowded", expr("if(crowded, step, other)"))
        .agg(expr("max_by(other, depth) AS other"))
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
    )


def find_dense_clusters(bucket_entries: DataFrame) -> DataFrame:
    """Return ``node`` and ``hub`` for the dense buckets. Buckets with the same hub form one cluster.

    A bucket's hub is the member whose dense buckets have the largest total size across all trees. Among many
    edits of one text this is the original, which is more similar to each edit than the edit's sorted neighbours.
    """
    dense_entries = bucket_entries.filter(
        col("size") > NEIGHBOUR_WINDOW + 1
    ).withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    hubs = with_group_totals(
        dense_entries, ["region"], "max(struct(company, node)).node AS hub"
    )
    return materialize(hubs.select("node", "hub").distinct())


def _common_prefix_length(suffix: Column, other_suffix: Column) -> Column:
    """Return the common prefix length of two labels in the same bucket. A suffix holds one byte per level."""
    differing_bits = suffix.bitwiseXOR(other_suffix)
    prefix_matches = (
        shiftrightunsigned(differing_bits, 8 * level) == 0
        for level in range(EXTRA_DEPTH)
    )
    return MIN_DEPTH + sum(is_match.cast("int") for is_match in prefix_matches)


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], width: int, trees: int
) -> Iterator[pa.RecordBatch]:
    depth = MIN_DEPTH + EXTRA_DEPTH
    multipliers = (
        mix64(np.arange(1, depth * trees + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for batch in split_batches(batches):
        shingle_sets = _hash_distinct_shingles(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes, starts = (
            np.concatenate(shingle_sets).astype(np.uint32),
            counts_to_offsets(sizes)[:-1][sizes > 0],
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        levels = (
            min_hashes.astype(np.uint64)
            .reshape(len(starts), trees, depth)
            .transpose(2, 0, 1)
        )

        bucket_keys = np.arange(trees, dtype=np.uint64)
        suffixes = np.uint64(0)
        for level in levels[:MIN_DEPTH]:
            bucket_keys = combine_hashes(bucket_keys, level)
        for level in levels[MIN_DEPTH:]:
            suffixes = (suffixes << 8) | (mix64(level) >> 56)
        label_offsets = counts_to_offsets(np.where(sizes > 0, trees, 0))
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": sizes,
                "set_hash": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "regions": pa.ListArray.from_arrays(
                    label_offsets, bucket_keys.astype(np.int64).ravel()
                ),
                "tails": pa.ListArray.from_arrays(
                    label_offsets, suffixes.astype(np.int32).ravel()
                ),
            }
        )


def _compute_batch_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in _hash_distinct_shingles(batch["text"], width)
        ]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )


def _hash_distinct_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = hash_shingles(
        hash_words(texts, WHITESPACE_TOKEN_PATTERN), width
    )
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return [
        shingles[start:end][is_first_occurrence[start:end]]
        for start, end in pairwise(offsets)
    ]
