"""Nearest-neighbour search primitives: k-d partitioning into cells of equal row count, and search within a cell."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from priceband.operators.arrays import squared_distances

# Search radii are scaled by this factor so that floating-point rounding never excludes a neighbour.
_TOLERANCE_FACTOR = 1 + 1e-9
_QUERY_BATCH_SIZE = 48


@dataclass(frozen=True)
class Cells:
    """A k-d tree that partitions space into ``2 ** depth`` cells, with nodes stored in 1-based heap order.

    Ties on a split value are broken by the next axis, so a frequent price cannot skew the cell sizes.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    tie_cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Split a random sample at the median ``depth`` times, each time along the axis with the highest variance."""
        depth = min(depth, max(len(sample), 1).bit_length() - 1)
        axes, cuts, tie_cuts = np.zeros(1 << depth, np.int64), *np.zeros(
            (2, 1 << depth)
        )
        groups = sample[None, : len(sample) >> depth << depth]
        for level in range(depth):
            n_groups, group_size, n_dims = groups.shape
            group_idx = np.arange(n_groups)
            nodes = slice(1 << level, 2 << level)
            axis = groups.std(axis=1).argmax(axis=1)
            split_values = groups[group_idx, :, axis]
            tie_values = groups[group_idx, :, (axis + 1) % n_dims]
            order = np.lexsort((tie_values, split_values))
            median_idx = order[:, group_size // 2]
            axes[nodes], cuts[nodes], tie_cuts[nodes] = (
                axis,
                split_values[group_idx, median_idx],
                tie_values[group_idx, median_idx],
            )
            groups = groups[group_idx[:, None], order].reshape(
                2 * n_groups, group_size // 2, n_dims
            )
        return cls(depth, axes, cuts, tie_cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            axis, cut = self.axes[node], self.cuts[node]
            split_values = points[point_idx, axis]
            tie_values = points[point_idx, (axis + 1) % points.shape[1]]
            node = 2 * node + (
                (split_values > cut)
                | ((split_values == cut) & (tie_values >= self.tie_cuts[node]))
            )
        return node - (1 << self.depth)

    def reached(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired arrays of point indices and cell ids, one entry per cell within a point's search radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        sq_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            axis = self.axes[node]
            offset = points[point_idx, axis] - self.cuts[node]
            near_child = 2 * node + (offset > 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(node)), axis] = offset**2
            crosses_split = (
                far_sq_offsets.sum(axis=1)
                <= squared_radii[point_idx] * _TOLERANCE_FACTOR
            )
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        return point_idx, node - (1 << self.depth)


def squared_radius_bounds(points: np.ndarray, k: int) -> np.ndarray:
    """Return a cheap upper bound on the squared distance from each point to its ``k``-th nearest neighbour.

    The points are partitioned into small cells. In a cell with more than ``k`` points, each point's bound is
    its squared distance to the farthest corner of their bounding box.
    """
    cells = Cells.fit(points, max(len(points) // (k + 1), 1).bit_length() - 1)
    cell_ids = cells.locate(points)
    bounds = np.full(len(points), np.inf)
    for _ in range(cells.depth + 1):
        box_min = np.full((1 << cells.depth, points.shape[1]), np.inf)
        box_max = -box_min
        np.minimum.at(box_min, cell_ids, points)
        np.maximum.at(box_max, cell_ids, points)
        corner_sq_dists = (
            np.maximum(points - box_min[cell_ids], box_max[cell_ids] - points) ** 2
        ).sum(axis=1)
        bounds = np.where(
            np.bincount(cell_ids)[cell_ids] > k,
            np.minimum(bounds, corner_sq_dists),
            bounds,
        )
        if np.isfinite(bounds).all():
            break
        cell_ids >>= 1
    return bounds


def find_nearest_neighbours(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    self_indices: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the ``k`` nearest points to each query, breaking ties by lowest point index.

    Yields query indices, neighbour indices and squared distances for one batch of queries at a time.
    ``self_indices`` gives each query's index in ``points`` and is used to exclude self-matches.

    The queries are split in half recursively, and each half prunes its candidate points using the
    triangle inequality.
    """
    # Store coordinates axis-major so that every step operates on contiguous memory.
    query_coords = np.ascontiguousarray(queries.T)
    point_coords = np.ascontiguousarray(points.T)
    stack = (
        [(np.arange(len(queries)), np.arange(len(points)), point_coords)]
        if len(queries) and k
        else []
    )
    while stack:
        batch, candidates, candidate_coords = stack.pop()
        batch_coords = query_coords.take(batch, axis=1)
        box_min = batch_coords.min(axis=1, keepdims=True)
        box_max = batch_coords.max(axis=1, keepdims=True)
        if len(candidates) > k + 1:
            keep_idx = _find_candidate_indices(
                batch_coords, box_min, box_max, candidate_coords, k
            )
            candidates = candidates.take(keep_idx)
            candidate_coords = candidate_coords.take(keep_idx, axis=1)
        is_small_batch = (
            len(batch) <= _QUERY_BATCH_SIZE and len(batch) * len(candidates) <= 1 << 16
        )
        if not is_small_batch and len(batch) > 1:
            mid = len(batch) // 2
            partitioned = batch.take(
                batch_coords[(box_max - box_min).argmax()].argpartition(mid)
            )
            stack += [
                (partitioned[:mid], candidates, candidate_coords),
                (partitioned[mid:], candidates, candidate_coords),
            ]
            continue
        sq_dists = squared_distances(batch_coords.T, candidate_coords.T)
        if self_indices is not None:
            sq_dists[
                np.arange(len(batch)), candidates.searchsorted(self_indices[batch])
            ] = np.nan
        nearest_idx = np.flatnonzero(_smallest_k_mask(sq_dists, k)).reshape(-1, k)
        row_starts = np.arange(0, sq_dists.size, len(candidates))[:, None]
        yield batch, candidates.take(nearest_idx - row_starts), sq_dists.take(
            nearest_idx
        )


def _find_candidate_indices(
    queries: np.ndarray,
    box_min: np.ndarray,
    box_max: np.ndarray,
    points: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the indices of the points that may be among the ``k + 1`` nearest to any query in the bounding box."""
    centre = box_min / 2 + box_max / 2
    centre_sq_dists = ((points - centre) ** 2).sum(axis=0)
    query_radius = np.sqrt(((queries - centre) ** 2).sum(axis=0).max())
    search_radius = np.sqrt(np.partition(centre_sq_dists, k)[k]) + 2 * query_radius
    return np.flatnonzero(centre_sq_dists <= search_radius**2 * _TOLERANCE_FACTOR)


def _smallest_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` smallest values per row. Ties go to the leftmost, and NaNs are never selected."""
    kth_value = np.partition(values, k - 1, axis=1)[:, k - 1 : k]
    mask = values <= kth_value
    if np.count_nonzero(mask) == k * len(values):
        return mask
    is_smaller = values < kth_value
    is_tied = values == kth_value
    return is_smaller | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_smaller.sum(axis=1, keepdims=True))
    )
