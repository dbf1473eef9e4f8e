"""A vantage-point tree (Yianilos, 1993) for maximum inner product search within one shard.

An extra coordinate gives all vectors the same norm. The largest inner product then corresponds to the smallest
Euclidean distance, which satisfies the triangle inequality. The tree is stored implicitly in the row order: each
node is a range of rows with its vantage point first, followed by the nearer half and then the farther half.
"""

from typing import NamedTuple

import numpy as np

# Floating-point tolerances for distances and inner products between unit vectors.
_DISTANCE_TOLERANCE = 1e-6
_INNER_PRODUCT_TOLERANCE = 1e-11


class VpTree(NamedTuple):
    """Rows in tree order. At each vantage point, ``radii`` holds the distance that separates its two subtrees."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_size: int


class NearestNeighbors(NamedTuple):
    """Per-query results: top ``scores`` (padded with ``-inf``), their ``ids``, and the number of rows ``compared``."""

    scores: np.ndarray
    ids: np.ndarray
    compared: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VpTree:
    """Build a tree from finite, non-zero vectors. The result is independent of the input order."""
    rng = np.random.default_rng(0)
    points, _ = _project_to_unit_sphere(vectors)
    order = np.lexsort([*vectors.T, ids])
    radii = np.zeros(len(ids))
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            rows = np.roll(order[start:end], rng.integers(end - start))
            distances = _distances(points[rows[1:]], points[rows[0]])
            by_distance = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start], order[start + 1 : end] = rows[0], rows[1:][by_distance]
            radii[start] = distances[by_distance[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return VpTree(ids[order], vectors[order], radii, leaf_size)


def search(
    tree: VpTree, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
) -> NearestNeighbors:
    """Find each query's ``k`` nearest neighbors, excluding its own id and breaking ties by the smaller id.

    A branch is pruned if ``relaxation`` times its distance lower bound exceeds the distance of the current ``k``-th
    neighbor. A first pass descends directly to each query's own leaf to get a tight initial bound.

    The extra coordinate puts low-norm vectors far from every query, however well aligned they are. Both distances
    are therefore measured from an offset: the minimum distance allowed by the largest norm in the branch, or the
    distance of the current nearest neighbor if that is greater. The true nearest neighbor is thus never pruned.
    """
    points, max_norm = _project_to_unit_sphere(tree.vectors)
    # Each row's minimum squared distance, attained by a query with exactly the same direction.
    min_sq_dists = 2 - 2 * np.linalg.norm(tree.vectors, axis=1) / max_norm
    norms = np.linalg.norm(queries, axis=1)
    query_points = np.pad(queries / norms[:, None], ((0, 0), (0, 1)))
    scale = norms * max_norm
    count = len(queries)
    top_k = NearestNeighbors(
        np.full((count, k), -np.inf),
        np.zeros((count, k), np.int64),
        np.zeros(count, np.int64),
    )

    def scan_rows(active: np.ndarray, start: int, end: int) -> None:
        products = query_points[active] @ points[start:end].T
        eligible = query_ids[active, None] != tree.ids[start:end]
        thresholds = top_k.scores[active, -1] / scale[active]
        if end - start > k and (unbounded := np.isinf(thresholds)).any():
            thresholds[unbounded] = np.partition(
                np.where(eligible, products, -np.inf)[unbounded], -k
            )[:, -k]
        query_idx, rows = np.nonzero(
            eligible & (products >= thresholds[:, None] - _INNER_PRODUCT_TOLERANCE)
        )
        query_idx, rows = active[query_idx], rows + start
        top_k.compared[active] += end - start
        if len(rows):
            _merge_top_k(
                top_k,
                query_idx,
                tree.ids[rows],
                _inner_products(queries, query_idx, tree.vectors, rows),
            )

    def visit(
        start: int,
        end: int,
        active: np.ndarray,
        bounds: np.ndarray,
        on_path: np.ndarray,
        first_pass: bool,
    ):
        if start == end:
            return
        best_sq_dist, kth_sq_dist = (
            2
            - 2
            * (top_k.scores[active, rank] / scale[active] - _INNER_PRODUCT_TOLERANCE)
            for rank in (0, -1)
        )
        min_sq_dist = min_sq_dists[start:end].min()
        lower_bound = np.maximum(
            np.maximum(bounds - _DISTANCE_TOLERANCE, 0) ** 2, min_sq_dist
        )
        offset = np.clip(best_sq_dist, min_sq_dist, lower_bound)
        should_visit = (
            on_path
            if first_pass
            else (lower_bound - offset) * relaxation**2 <= kth_sq_dist - offset
        )
        active, bounds, on_path = (
            active[should_visit],
            bounds[should_visit],
            on_path[should_visit],
        )
        if not len(active):
            return
        is_leaf = end - start <= tree.leaf_size
        scan_rows(active[on_path == first_pass], start, end if is_leaf else start + 1)
        if not is_leaf:
            margin = _distances(query_points[active], points[start]) - tree.radii[start]
            middle = _split_index(start, end)
            visit(
                start + 1,
                middle,
                active,
                np.maximum(bounds, margin),
                on_path & (margin < 0),
                first_pass,
            )
            visit(
                middle,
                end,
                active,
                np.maximum(bounds, -margin),
                on_path & (margin >= 0),
                first_pass,
            )

    for first_pass in (True, False):
        visit(
            0,
            len(tree.ids),
            np.arange(count),
            np.zeros(count),
            np.ones(count, bool),
            first_pass,
        )
    return top_k


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Scale by the maximum norm and append a coordinate to get unit vectors. Return them with the maximum norm."""
    norms = np.linalg.norm(vectors, axis=1)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _distances(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ vantage_point), 0))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _inner_products(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum inner products left to right, since a matrix product may round equal vectors differently and break ties."""
    return sum(
        left[query_idx] * right[rows] for left, right in zip(queries.T, vectors.T)
    )


def _merge_top_k(
    top_k: NearestNeighbors, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> None:
    """Merge new candidates into each query's top-k results, in place."""
    affected = np.unique(query_idx)
    k = top_k.scores.shape[1]
    group_keys = np.concatenate([np.repeat(affected, k), query_idx])
    ids = np.append(top_k.ids[affected], ids)
    scores = np.append(top_k.scores[affected], scores)
    ranking = np.lexsort([ids, -scores, group_keys])
    best = ranking[
        np.searchsorted(group_keys[ranking], affected)[:, None] + np.arange(k)
    ]
    top_k.ids[affected], top_k.scores[affected] = ids[best], scores[best]
