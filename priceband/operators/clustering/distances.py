"""Per-cluster sums of Euclidean distances, computed without materializing the full distance matrix."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceband.operators.arrays import to_matrix

# Maximum points per patch, chosen so that the distance matrix of two patches fits in the CPU cache.
_TILE_SIZE = 320

# Squared distances below this fraction of the squared norm are recomputed from coordinate differences,
# because the matrix product loses precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True)
class ClusterIndex:
    """A global cluster index across labelings, holding each labeling's sorted ``labels`` and the weighted ``sizes``."""

    labels: list[np.ndarray]
    sizes: np.ndarray

    def numbers(self, labels: np.ndarray) -> np.ndarray:
        """Map a label matrix of shape (n_points, n_labelings) to global cluster ids."""
        offsets = np.cumsum([0, *map(len, self.labels)])
        return np.column_stack(
            [
                offset + sorted_labels.searchsorted(column)
                for offset, sorted_labels, column in zip(offsets, self.labels, labels.T)
            ]
        )

    def mean_distances(
        self, labels: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean intra-cluster and nearest-cluster distances per point and labeling, NaN where undefined."""
        cluster_ids = self.numbers(labels)
        size_excluding_self = self.sizes[cluster_ids] - 1
        intra = np.take_along_axis(sums, cluster_ids, axis=1) / np.where(
            size_excluding_self > 0, size_excluding_self, np.nan
        )
        means = sums / self.sizes
        np.put_along_axis(means, cluster_ids, np.nan, axis=1)
        return intra, np.fmin.reduceat(
            means, np.cumsum([0, *map(len, self.labels[:-1])]), axis=1
        )


def label_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(points["labels"])
        .to_numpy()
        .astype(np.int64)
        .reshape(len(points), -1)
    )


@dataclass(frozen=True)
class Patch:
    """A small batch of points with few distinct label combinations, so distances can be pre-aggregated by combination.

    ``weights`` has shape (n_points, n_combinations), and ``clusters`` is the combination-to-cluster membership matrix.
    """

    rows: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    weights: np.ndarray
    clusters: np.ndarray

    @classmethod
    def cut(
        cls,
        points: pa.Table | pa.RecordBatch,
        columns: Sequence[str],
        clusters: ClusterIndex,
    ) -> Iterator["Patch"]:
        values = to_matrix(points, columns)
        weights = points["weight"].to_numpy()
        cluster_ids = clusters.numbers(label_matrix(points))
        order = np.lexsort(cluster_ids.T[::-1])
        for rows in np.array_split(order, -(-len(order) // _TILE_SIZE)):
            is_new_combination = np.append(
                True, (np.diff(cluster_ids[rows], axis=0) != 0).any(axis=1)
            )
            membership = np.zeros((is_new_combination.sum(), len(clusters.sizes)))
            np.put_along_axis(
                membership, cluster_ids[rows[is_new_combination]], 1, axis=1
            )
            combination_weights = (
                np.eye(len(membership))[is_new_combination.cumsum() - 1]
                * weights[rows, None]
            )
            yield cls(
                rows,
                values[rows],
                (values[rows] ** 2).sum(axis=1),
                combination_weights,
                membership,
            )

    @staticmethod
    def workspace() -> np.ndarray:
        """Allocate a buffer for the distance matrix of any two patches. Reusing it keeps it in the CPU cache."""
        return np.empty(_TILE_SIZE * _TILE_SIZE)

    @cached_property
    def _as_left(self) -> np.ndarray:
        return np.column_stack([self.values, self.norms, np.ones(len(self.rows))])

    @cached_property
    def _as_right(self) -> np.ndarray:
        return np.ascontiguousarray(
            np.vstack([-2 * self.values.T, np.ones(len(self.rows)), self.norms])
        )

    def squared_distances(self, other: "Patch", workspace: np.ndarray) -> np.ndarray:
        """Return pairwise squared distances to ``other`` using one matrix product. Identical points give exactly 0."""
        sq_dists = workspace[: len(self.rows) * len(other.rows)].reshape(
            len(self.rows), -1
        )
        np.matmul(self._as_left, other._as_right, out=sq_dists)
        thresholds = _CANCELLATION_THRESHOLD * self.norms
        recompute_idx = np.flatnonzero(sq_dists < thresholds.max())
        recompute_idx = recompute_idx[
            workspace[recompute_idx] < thresholds[recompute_idx // len(other.rows)]
        ]
        if len(recompute_idx):
            left_idx, right_idx = np.divmod(recompute_idx, len(other.rows))
            workspace[recompute_idx] = (
                (self.values[left_idx] - other.values[right_idx]) ** 2
            ).sum(axis=1)
        return sq_dists

    def cluster_sums(self, distances: np.ndarray) -> np.ndarray:
        """Aggregate a matrix of distances to this patch's points into weighted sums per cluster."""
        return distances @ self.weights @ self.clusters
