"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from grainsight.llm.groups import with_group_totals
from grainsight.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of node IDs. No step increases the edge count, and the number of iterations
    is logarithmic in the size of the largest component, even for a path graph.
    """
    oriented_edges = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column containing the root of each ``node``, or the node itself if it has none.

    Expects at most a few rows per node.
    """
    return (
        nodes.join(components.hint("merge"), "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbourhoods = with_group_totals(
        _symmetrize_edges(edges), ["centre"], "min(least(centre, neighbour)) AS root"
    )
    return neighbourhoods.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbourhoods = with_group_totals(edges, ["node"], "min(root) AS smallest")
    return neighbourhoods.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = expr("count(*) > 1 AND min(neighbour) < centre AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")
