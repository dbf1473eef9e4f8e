"""Deterministic k-means clustering that is independent of how the rows are partitioned.

MLlib initializes from a random sample of each partition. This implementation starts from equal-sized groups
along the first measure. Each Lloyd iteration is one aggregation and never increases within-cluster variance.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, lit, stddev_pop, struct

from grainsight.functions.arithmetic import has_variance
from grainsight.functions.names import column, quoted
from grainsight.operators.ranking import add_global_row_number

# Convergence threshold: stop when at most this fraction of the rows is closer to another cluster's centroid.
_SETTLED_SHARE = 0.01
_MAX_PASSES = 200

# Distributed sums vary in their last digits, which must not affect cluster assignments.
_DIGITS = 10
_SAME_POINT = 1e-18

Centroids = dict[int, np.ndarray]


def assign_clusters(
    profiles: DataFrame, key: str, measures: Sequence[str], k: int
) -> DataFrame:
    """Add a ``cluster`` column, numbered 1 to ``k`` by ascending mean of the first measure.

    Measures are scaled to unit variance, and constant ones are ignored. No cluster is empty unless
    there are fewer than ``k`` distinct profiles. Raises ``RuntimeError`` if clustering does not converge.
    """
    ranked = add_global_row_number(profiles, [measures[0], key], "_rank")
    num_rows, z_score_exprs = _standardize(ranked, measures)
    points = ranked.selectExpr(
        "*", *(f"{expr} AS _z{i}" for i, expr in enumerate(z_score_exprs))
    )

    assignment_sql = _ntile_sql(num_rows, k)
    centroids, _ = _update_centroids(
        points, assignment_sql, assignment_sql, len(measures)
    )
    iterations = 0
    while num_rows:
        if (iterations := iterations + 1) > _MAX_PASSES:
            raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes.")
        reseeded = _reseed_empty_clusters(points, centroids, k)
        nearest_sql = _nearest_centroid_sql(reseeded)
        next_centroids, num_reassigned = _update_centroids(
            points, assignment_sql, nearest_sql, len(measures)
        )
        if (
            len(reseeded) == len(centroids)
            and num_reassigned <= _SETTLED_SHARE * num_rows
        ):
            break
        assignment_sql, centroids = nearest_sql, next_centroids

    sorted_labels = sorted(centroids, key=lambda label: tuple(centroids[label]))
    cluster = array_position(
        lit(sorted_labels).cast("array<int>"), F.expr(assignment_sql)
    ).cast("int")
    return points.select(*map(quoted, profiles.columns), cluster.alias("cluster"))


def _ntile_sql(size: int, k: int) -> str:
    """Return SQL that splits the ranks into ``k`` groups like ``ntile``, but zero-based."""
    upper_bounds = (
        group * (size // k) + min(group, size % k) for group in range(1, k + 1)
    )
    return " + ".join(f"int(_rank > {bound})" for bound in upper_bounds)


def _standardize(df: DataFrame, measures: Sequence[str]) -> tuple[int, list[str]]:
    """Return the row count and a SQL expression for each measure's z-score."""
    aggregations = (
        struct(has_variance(name), avg(column(name)), stddev_pop(column(name)))
        for name in measures
    )
    num_rows, *moments = df.agg(F.count("*"), *aggregations).first()
    return num_rows, [
        (
            f"({quoted(name)} - {mean:.{_DIGITS}e}) / {stddev:.{_DIGITS}e}"
            if is_varying
            else "0D"
        )
        for name, (is_varying, mean, stddev) in zip(measures, moments)
    ]


def _update_centroids(
    points: DataFrame, old_sql: str, new_sql: str, dimensions: int
) -> tuple[Centroids, int]:
    """Return the centroids under the ``new_sql`` assignment and the number of rows reassigned from ``old_sql``."""
    means_sql = ", ".join(f"avg(_z{i})" for i in range(dimensions))
    clusters = (
        points.selectExpr("*", f"{old_sql} AS _old", f"{new_sql} AS _new")
        .groupBy("_new")
        .agg(F.expr(f"array({means_sql})"), F.expr("count_if(_old != _new)"))
        .collect()
    )
    return {label: np.round(mean, _DIGITS) for label, mean, _ in clusters}, sum(
        count for *_, count in clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reinitialize each empty cluster at the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    for label in sorted(set(range(k)) - set(centroids)):
        min_distance_sql = f"array_min(array({', '.join(map(_squared_distance_sql, centroids.values()))}))"
        coordinates_sql = ", ".join(
            name for name in points.columns if name.startswith("_z")
        )
        distance, farthest = points.selectExpr(
            f"max(({min_distance_sql}, array({coordinates_sql})))"
        ).first()[0]
        if distance <= _SAME_POINT:
            break
        centroids[label] = np.array(farthest)
    return centroids


def _nearest_centroid_sql(centroids: Centroids) -> str:
    candidates = (
        f"struct({_squared_distance_sql(centroids[label])} AS distance, {label} AS label)"
        for label in sorted(centroids)
    )
    return f"array_min(array({', '.join(candidates)})).label"


def _squared_distance_sql(centre: np.ndarray) -> str:
    return " + ".join(
        f"pow(_z{i} - {float(value)!r}D, 2)" for i, value in enumerate(centre)
    )
