"""Approximate nearest neighbour search by inner product, with one vantage-point tree per vector shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, size, xxhash64

from grainsight.llm import vp_tree
from grainsight.operators.joins import lookup
from grainsight.operators.ranking import top_k_per_group
from grainsight.runtime import materialize

_INDEX_SCHEMA = "dimensions int, shard long, leaf_size int, ids array<long>, vectors array<double>, radii array<double>"
_SEARCH_RESULT_SCHEMA = "query long, query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame, *, shard_values: int = 1 << 20, leaf_size: int = 256
) -> DataFrame:
    """Build an index with one row per shard, holding a tree over about ``shard_values`` vector components.

    ``vectors`` has an integer ``vec_id`` and an ``embedding``; extra columns are ignored. Every row is indexed,
    including duplicates, unless its id is null or its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different dimensions go to different shards and are never compared. Empty input gives
    an empty index. The index can be stored as Parquet.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        return _build_shard(leaf_size, table)

    shards = _assign_hash_partitions(
        _filter_valid_vectors(vectors), shard_values, "shard"
    )
    return materialize(
        shards.groupBy("dimensions", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = 1.25,
    block_values: int = 1 << 17,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision; ties are broken by the smaller id. Rows with the
    query's own id are excluded, and if fewer than ``k`` remain, all are returned. The search is exact with a
    ``relaxation`` of 1; larger values prune more branches at some cost in recall (see :func:`compute_recall`).

    ``queries`` has the same schema and filtering as the input of :func:`build_index`, and each valid row is
    searched independently. Queries are cogrouped with the shards in blocks of about ``block_values`` vector
    components, so a task holds one block and one shard at a time.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1.")
    numbered_queries = materialize(
        _filter_valid_vectors(queries).withColumn(
            "query", monotonically_increasing_id()
        )
    )
    blocks = _assign_hash_partitions(numbered_queries, block_values, "block")
    cogroup_keys = ("dimensions", "shard", "block")
    # Search is expensive per input byte, so fix the partition count rather than leave it to adaptive execution.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_shards, grouped_queries = (
        df.repartition(n_partitions, *cogroup_keys).groupBy(*cogroup_keys)
        for df in (
            _replicate_across_partitions(index, blocks, "block"),
            _replicate_across_partitions(blocks, index, "shard"),
        )
    )
    candidates = grouped_shards.cogroup(grouped_queries).applyInArrow(
        partial(_search_shard, k, relaxation), _SEARCH_RESULT_SCHEMA
    )
    return top_k_per_group(candidates, ["query"], "score", k, ["vec_id"]).selectExpr(
        "query_id", "position AS rank", "vec_id", "score"
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` (``query_id``, ``vec_id``) pairs in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        retrieved.select(*join_keys, lit(1).alias("hit")).distinct().hint("merge"),
        join_keys,
        "left",
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .withColumn("dimensions", size("vector"))
    )


def _assign_hash_partitions(
    df: DataFrame, values_per_partition: int, partition_col: str
) -> DataFrame:
    """Assign ``partition_col`` by hash. The hash includes the row's input position to spread duplicate rows."""
    # Apply a minimum size to short vectors to account for per-row overhead.
    n_partitions = expr(
        f"ceil(sum(greatest(dimensions, 64)) / {values_per_partition}) AS parts"
    )
    df = materialize(
        df.withColumn("draw", xxhash64("vec_id", monotonically_increasing_id()))
    )
    with_counts = lookup(
        df, df.groupBy("dimensions").agg(n_partitions), ["dimensions"], "inner"
    )
    return with_counts.withColumn(partition_col, expr("pmod(draw, parts)")).drop(
        "draw", "parts"
    )


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row for every ``partition_col`` value up to the maximum in ``other_df`` for its dimension."""
    max_partitions = other_df.groupBy("dimensions").agg(
        F.max(partition_col).alias("last")
    )
    with_max_partition = lookup(df, max_partitions, ["dimensions"], "inner")
    return with_max_partition.withColumn(
        partition_col, expr("explode(sequence(0, last))")
    ).drop("last")


def _build_shard(leaf_size: int, table: pa.Table) -> pa.Table:
    tree = vp_tree.build_tree(
        table["vec_id"].to_numpy(),
        _flatten_to_numpy(table["vector"]).reshape(len(table), -1),
        leaf_size,
    )
    return pa.table(
        {
            "dimensions": table["dimensions"][:1],
            "shard": table["shard"][:1],
            "leaf_size": pa.array([leaf_size], pa.int32()),
            "ids": [tree.ids],
            "vectors": [tree.vectors.ravel()],
            "radii": [tree.radii],
        }
    )


def _search_shard(
    k: int, relaxation: float, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table(
            {
                **dict.fromkeys(("query", "query_id", "vec_id"), np.zeros(0, np.int64)),
                "score": np.zeros(0),
            }
        )
    ids = _flatten_to_numpy(shard["ids"])
    query_ids = block["vec_id"].to_numpy()
    vectors = _flatten_to_numpy(shard["vectors"]).reshape(len(ids), -1)
    tree = vp_tree.VpTree(
        ids, vectors, _flatten_to_numpy(shard["radii"]), shard["leaf_size"][0].as_py()
    )
    nearest = vp_tree.search(
        tree,
        query_ids,
        _flatten_to_numpy(block["vector"]).reshape(len(block), -1),
        k,
        relaxation,
    )
    query_indices, neighbour_indices = np.nonzero(nearest.scores > -np.inf)
    return pa.table(
        {
            "query": block["query"].to_numpy()[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": nearest.ids[query_indices, neighbour_indices],
            "score": nearest.scores[query_indices, neighbour_indices],
        }
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()
