"""Exact similarity check for dense clusters, where the forest compares each set with only a few others.

Only edges between different components are still needed, so one endpoint must lie outside its hub's component
(flagged as ``stray``). Prefix and positional filters, applied only to the shingles by which sets differ from their
hub, prune most near-duplicates and texts that only share boilerplate. The remaining sets are compared in tiles of
bounded size, which emit only edges that merge two components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from grainsight.llm.groups import with_group_totals
from grainsight.llm.word_hashes import counts_to_offsets
from grainsight.operators.joins import ROWS_PER_PAIRED_SALT_BUCKET, salted_join
from grainsight.runtime import materialize, materialize_with_aggregate

# Block load is measured in shingles, plus a fixed overhead of 100 per set.
_MIN_BLOCK_LOAD, _MAX_BLOCK_LOAD = 10_000, 100_000
_LOAD = "size(shingles) + 100"
_SPLIT = "min(component) < max(component) AS split"
_HUB_TOKEN = "0L"


def find_missed_links(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough cross-component edges (``node``, ``other``) to connect every similar pair in a cluster.

    ``members`` has ``node``, ``hub`` and ``component`` columns, and ``shingle_sets`` has each node's ``shingles``.
    """
    hub_shingles = shingle_sets.toDF("hub", "core")
    members, stray_count = materialize_with_aggregate(
        salted_join(
            _find_split_clusters(members),
            hub_shingles,
            ["hub"],
            "inner",
            rows_per_slice=ROWS_PER_PAIRED_SALT_BUCKET,
        )
        .join(shingle_sets.hint("merge"), "node")
        .selectExpr("* EXCEPT (core)", "array_except(shingles, core) AS extras"),
        count_if("stray"),
    )
    if not stray_count:
        return members.selectExpr("node", "hub AS other").limit(0)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(threshold, tile)

    candidates = members.join(
        _filter_link_candidates(members, threshold).hint("merge"),
        ["hub", "node"],
        "left_semi",
    )
    tiles = _tiles(candidates).groupBy("hub", "row_block", "column_block")
    return tiles.applyInArrow(find_tile_edges, "node long, other long")


def _find_split_clusters(members: DataFrame) -> DataFrame:
    """Return the members of clusters that span multiple components, flagging those outside the hub's as ``stray``.

    Clusters whose hubs are in the same component are merged into the largest of them.
    """
    split_clusters = with_group_totals(
        members,
        ["hub"],
        "max(if(node = hub, component, NULL)) AS home",
        "count(*) AS size",
        _SPLIT,
        having="split",
    )
    merged_clusters = with_group_totals(
        split_clusters, ["home"], "max(struct(size, hub)).hub AS main_hub"
    )
    columns = "main_hub AS hub", "node", "component", "component != home AS stray"
    return materialize(merged_clusters.selectExpr(*columns).distinct())


def _filter_link_candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``hub`` and ``node`` of members that may be an endpoint of a missed edge.

    A member's tokens are its ``extras`` (shingles its hub lacks) plus one placeholder for all its other shingles.
    If a token is the rarest one two members share, their overlap is at most ``rest``, the number of shingles in
    either member from that token onward. For both endpoints, this bound must meet the threshold against the
    smallest set containing the token.
    """
    member_tokens = members.selectExpr(
        "hub",
        "node",
        "component",
        "size(shingles) AS size",
        "size(shingles) - size(extras) AS in_hub",
        f"explode(array_append(extras, {_HUB_TOKEN})) AS token",
    )
    token_keys = ["hub", "token"]
    frequency_window = f"PARTITION BY hub, node ORDER BY token = {_HUB_TOKEN} DESC, holders DESC, token"
    prefix_tokens = (
        with_group_totals(
            member_tokens,
            token_keys,
            "count(*) AS holders",
            "min(size) AS smallest",
            _SPLIT,
            having="split",
        )
        .withColumn(
            "rest", expr(f"in_hub - 1 + row_number() OVER ({frequency_window})")
        )
        .filter(
            f"rest * {threshold.denominator}L >= (size + greatest(smallest - rest, 0)) * {threshold.numerator}L"
        )
        .select(*token_keys, "node", "component")
    )
    return (
        with_group_totals(prefix_tokens, token_keys, _SPLIT, having="split")
        .select("hub", "node")
        .distinct()
    )


def _tiles(contenders: DataFrame) -> DataFrame:
    """Hash-partition each cluster into blocks and replicate them to tiles (block pairs) with a ``stray`` block.

    Blocks of ``stray`` members are numbered first. Subject to the block load limits, each cluster gets roughly
    as many tiles as there are shuffle partitions.
    """
    num_partitions = int(
        contenders.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_load = f"least(greatest(sum({_LOAD}) / sqrt({num_partitions}), {_MIN_BLOCK_LOAD}), {_MAX_BLOCK_LOAD})"
    clusters = with_group_totals(
        contenders,
        ["hub"],
        f"ceil(sum(if(stray, {_LOAD}, 0)) / {block_load}) AS stray_blocks",
        f"ceil(sum(if(stray, 0, {_LOAD})) / {block_load}) AS other_blocks",
        having="stray_blocks > 0",
    )
    return clusters.selectExpr(
        "*",
        "if(stray, pmod(xxhash64(node), stray_blocks), stray_blocks + pmod(xxhash64(node), other_blocks)) AS block",
        "explode(sequence(0, stray_blocks + if(stray, other_blocks, 0) - 1)) AS partner",
    ).selectExpr(
        "hub",
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
        "block <= partner AS is_row",
        "component",
        "shingles",
    )


def _link_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare a tile's sets by exact Jaccard similarity, merging components incrementally to emit one edge per merge."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = counts_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    components = tile["component"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(tile["is_row"].to_numpy()):
        row_mask = np.zeros(len(unique_shingles), bool)
        row_mask[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        overlaps = np.add.reduceat(row_mask[shingle_ids], offsets[:-1], dtype=np.int64)
        is_similar = (
            overlaps * threshold.denominator
            >= (sizes + sizes[row] - overlaps) * threshold.numerator
        )
        components_to_merge = np.setdiff1d(components[is_similar], components[row])
        edges += [(components[row], other) for other in components_to_merge]
        components[np.isin(components, components_to_merge)] = components[row]
    node, other = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "other": other})
