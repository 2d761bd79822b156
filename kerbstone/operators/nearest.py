"""k-nearest-neighbour search within a single task. Points are (2, n) arrays of x and y coordinates."""

from collections.abc import Iterator

import numpy as np

from kerbstone.operators.execution import register_module_by_value

BLOCK_POINTS = 96
MANY_BLOCKS = 40

register_module_by_value(__name__)


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of each query's ``k`` nearest points. Ties go to the lower index.

    Queries are processed in spatial blocks. Any k points give an upper bound on a query's k-th nearest
    distance, so only point blocks within that bound are searched.
    """
    k = min(k, points.shape[1])
    blocks = list(split_spatial_blocks(points))
    block_mins = np.column_stack([points[:, block].min(axis=1) for block in blocks])
    block_maxs = np.column_stack([points[:, block].max(axis=1) for block in blocks])
    centres = (block_mins + block_maxs) / 2
    num_seed_blocks = min(len(blocks), 1 + 2 * k // BLOCK_POINTS)

    def get_point_indices(block_ids: np.ndarray) -> np.ndarray:
        return np.concatenate([blocks[block_id] for block_id in block_ids])

    def compute_distance_bound(
        block_ids: np.ndarray, query_points: np.ndarray
    ) -> np.ndarray:
        return np.partition(
            _squared_distances(query_points, points[:, get_point_indices(block_ids)]),
            k - 1,
        )[:, k - 1, None]

    def find_candidates(query_points: np.ndarray) -> np.ndarray:
        query_min = query_points.min(axis=1)
        query_max = query_points.max(axis=1)
        seed_blocks = _squared_distances(
            (query_min + query_max) / 2, centres
        ).argpartition(num_seed_blocks - 1)[:num_seed_blocks]
        bound = compute_distance_bound(seed_blocks, query_points)
        nearby_blocks = np.flatnonzero(
            squared_box_distances(query_min, query_max, block_mins, block_maxs)
            <= bound.max()
        )
        block_sq_dists = squared_box_distances(
            query_points,
            query_points,
            block_mins[:, None, nearby_blocks],
            block_maxs[:, None, nearby_blocks],
        )
        if len(nearby_blocks) > MANY_BLOCKS:
            # The queries are sparse relative to the points, so tighten the bound with each query's nearest block.
            bound = compute_distance_bound(
                np.union1d(seed_blocks, nearby_blocks[block_sq_dists.argmin(axis=1)]),
                query_points,
            )
        candidate_indices = get_point_indices(
            nearby_blocks[(block_sq_dists <= bound).any(axis=0)]
        )
        candidate_points = points[:, candidate_indices]
        return np.sort(
            candidate_indices[
                squared_box_distances(
                    query_min, query_max, candidate_points, candidate_points
                )
                <= bound.max()
            ]
        )

    neighbour_indices = np.empty((queries.shape[1], k), np.int64)
    sq_dists = np.empty((queries.shape[1], k))
    for query_block in blocks if queries is points else split_spatial_blocks(queries):
        query_points = queries[:, query_block, None]
        candidates = find_candidates(query_points)
        col_indices, sq_dists[query_block] = _k_smallest(
            _squared_distances(query_points, points[:, candidates]), k
        )
        neighbour_indices[query_block] = candidates[col_indices]
    return neighbour_indices, sq_dists


def split_spatial_blocks(
    points: np.ndarray, indices: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield point indices for small spatial blocks by recursively splitting at the median of the wider axis."""
    indices = np.arange(points.shape[1]) if indices is None else indices
    if len(indices) > BLOCK_POINTS:
        x, y = points[0, indices], points[1, indices]
        middle = len(indices) // 2
        indices = indices[(x if np.ptp(x) > np.ptp(y) else y).argpartition(middle)]
        yield from split_spatial_blocks(points, indices[:middle])
        yield from split_spatial_blocks(points, indices[middle:])
    elif len(indices):
        yield indices


def squared_box_distances(
    query_min: np.ndarray,
    query_max: np.ndarray,
    box_mins: np.ndarray,
    box_maxs: np.ndarray,
) -> np.ndarray:
    """Return minimum squared distances between bounding boxes. A point is a box with equal min and max corners."""
    dx, dy = np.maximum(0, np.maximum(box_mins - query_max, query_min - box_maxs))
    return dx * dx + dy * dy


def _squared_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    dx = points_a[0] - points_b[0]
    dy = points_a[1] - points_b[1]
    dx *= dx
    dy *= dy
    dx += dy
    return dx


def _k_smallest(sq_dists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` smallest entries, in ascending order."""
    kth_smallest = np.partition(sq_dists, k - 1)[:, k - 1, None]
    is_selected = sq_dists <= kth_smallest
    if np.count_nonzero(is_selected) > k * len(sq_dists):
        is_closer = sq_dists < kth_smallest
        is_tied = sq_dists == kth_smallest
        is_selected = is_closer | is_tied & (
            is_tied.cumsum(axis=1) <= k - is_closer.sum(axis=1, keepdims=True)
        )
    flat_indices = np.flatnonzero(is_selected).reshape(-1, k)
    flat_indices = np.take_along_axis(
        flat_indices, sq_dists.take(flat_indices).argsort(kind="stable"), axis=1
    )
    return flat_indices % sq_dists.shape[1], sq_dists.take(flat_indices)
