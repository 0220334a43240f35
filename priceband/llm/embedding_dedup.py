"""Embedding deduplication using the epsilon grid order join (Boehm, Braunmueller, Krebs and Kriegel, 2001).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, epsilon. Vectors are
projected onto their leading principal axes, which never increases a distance, and sorted by cell in a grid of width
epsilon. Intervals of the sorted sequence are joined recursively, pruning pairs whose bounding boxes are more than
epsilon apart.

The upper levels of the recursion are Spark joins on bounding boxes, down to blocks of vectors. Tasks continue it
within each candidate block pair. The join is exact; pruning efficiency depends on the variance along the leading axes.

Each task buffers a band of consecutive blocks as the build side and streams the probe blocks against it, so a block
is shuffled once per nearby band, regardless of how many blocks it is paired with in that band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.llm.components import label_connected_components, union_edges
from priceband.llm.rows import content_hash
from priceband.llm.tables import (
    Store,
    scratch_tables,
    get_shuffle_partitions,
    materialize,
)
from priceband.operators.joins import Lookup
from priceband.operators.ranks import add_exclusive_cumsum

# Branching factor for intervals of blocks, and the number of vectors at which tasks stop splitting an interval.
_FAN_OUT = 16
_LEAF_SIZE = 256

# Maximum number of vector components in a multi-block band.
_BAND_COMPONENTS = 8 << 20

# Tolerance, well above the floating-point error in a distance or cosine of unit vectors.
_SLACK = 1e-9


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    n_axes: int = 8,
    block_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors by linking all pairs whose double-precision cosine similarity is at least ``min_cosine``.

    Returns each row's id, ``n_links`` (number of directly linked rows), ``component_id`` (smallest id in its connected
    component) and ``kept`` (whether the row has that id). ``n_axes`` and ``block_size`` affect only performance.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Duplicate rows are linked to each other. Null ids are ignored when labelling, so a
    component has a null label only if all of its ids are null.
    """
    vector = F.col(vector_col)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = vectors.select(id_col, F.when(is_valid, content_hash(vector)), vector).toDF(
        "id", "key", "vector"
    )
    epsilon = math.sqrt(max(2 - 2 * min_cosine, 0) + _SLACK)

    with scratch_tables(vectors.sparkSession, "embeddings") as store:
        aggregates = [
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("smallest_id"),
        ]
        distinct_vectors = store(
            rows.dropna(subset="key").groupBy("key").agg(*aggregates)
        )
        axes = _principal_axes(distinct_vectors, n_axes)
        ordered_vectors = store(_add_grid_order(distinct_vectors, axes, epsilon))
        blocks = store(_build_blocks(ordered_vectors, block_size, axes.shape[1]))
        edges = store(_join_blocks(blocks, axes.shape[1], min_cosine, epsilon, store))

        nodes = label_connected_components(
            ordered_vectors.select("node", "smallest_id", "key", "copies"), edges
        )
        nodes = nodes.join(
            edges.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        labels = Lookup.of(
            nodes.selectExpr(
                "key", "copies - 1 + zeroifnull(partners) AS n", "smallest_id"
            ),
            ["key"],
        )

    component_id = F.when(F.isnull("key"), F.col("id")).otherwise(F.col("smallest_id"))
    return labels.attach(materialize(rows.drop("vector"), "embeddings"), "id").select(
        F.col("id").alias(id_col),
        F.zeroifnull("n").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and matrix of the vectors of each dimension.

    Each vector is scaled by a power of two to avoid overflow when squaring.
    """
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        positions = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(positions)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield positions, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(distinct_vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes, as columns, of the normalized vectors with the most common dimension."""
    most_common = (
        distinct_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.eye(1)
    size = most_common.length + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, matrix in _group_by_dimension(batch["vector"]):
                augmented = np.column_stack(
                    [_l2_normalize(matrix), np.ones(len(matrix))]
                )
                total += augmented.T @ augmented
        entries = np.flatnonzero(total)
        yield pa.record_batch({"entry": entries, "value": total.ravel()[entries]})

    vectors = distinct_vectors.select("vector").filter(
        F.size("vector") == most_common.length
    )
    sums = (
        vectors.mapInArrow(compute_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    means = (
        np.bincount(sums[0], sums[1], size * size).reshape(size, size)
        / most_common["count"]
    )
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]


def _add_grid_order(
    distinct_vectors: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's projection (``point``) and its position in the grid order (``node``)."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = np.empty((len(vectors), axes.shape[1]))
        for positions, matrix in _group_by_dimension(vectors):
            points[positions] = (
                _l2_normalize(matrix)[:, : len(axes)] @ axes[: matrix.shape[1]]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    projected = distinct_vectors.withColumn("point", project("vector"))
    projected = projected.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / epsilon))
    )
    return add_exclusive_cumsum(projected, "node", F.lit(1), ["cell", "key"]).drop(
        "cell"
    )


def _bounding_box_aggregates(low: str, high: str, n_axes: int) -> list:
    """Return aggregates for the bounding box of all boxes with corner columns ``low`` and ``high``."""
    return [
        F.array(*(F.min(F.col(low)[axis]) for axis in range(n_axes))).alias("low"),
        F.array(*(F.max(F.col(high)[axis]) for axis in range(n_axes))).alias("high"),
    ]


def _build_blocks(
    ordered_vectors: DataFrame, block_size: int, n_axes: int
) -> DataFrame:
    members = F.sort_array(
        F.collect_list(F.struct("node", "copies", "point", "vector"))
    ).alias("members")
    blocks = ordered_vectors.groupBy(F.expr(f"node div {block_size}").alias("block"))
    return blocks.agg(
        members,
        F.sum(F.size("vector")).alias("components"),
        *_bounding_box_aggregates("point", "point", n_axes),
    )


def find_candidate_block_pairs(
    boxes: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs ``left <= right`` whose bounding boxes are within ``epsilon``. Block ids must be consecutive."""
    n_blocks, span = boxes.count(), _FAN_OUT
    while span < n_blocks:
        span *= _FAN_OUT
    gaps = (
        f"greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0)"
        for i in range(n_axes)
    )
    is_close = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2

    pairs = boxes.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    while span > 1:
        span //= _FAN_OUT
        intervals = boxes.groupBy(F.expr(f"block div {span}")).agg(
            *_bounding_box_aggregates("low", "high", n_axes)
        )
        for side in ("left", "right"):
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_close).select(
            "left", "right"
        )
    return pairs


def _join_blocks(
    blocks: DataFrame, n_axes: int, min_cosine: float, epsilon: float, store: Store
) -> DataFrame:
    """Return the linked nodes of each block pair, with their neighbour count (``partners``) and root (``other``)."""
    pairs = store(find_candidate_block_pairs(blocks.drop("members"), n_axes, epsilon))
    # Alternate the sides to balance the load across blocks, regardless of their position in the grid order.
    should_swap = "(left + right) % 2 = 0"
    pairs = pairs.selectExpr(
        f"if({should_swap}, right, left) AS left",
        f"if({should_swap}, left, right) AS right",
    )
    n_blocks, max_components = blocks.agg(F.count("*"), F.max("components")).first()
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    band_width = max(
        min(n_blocks // n_partitions, _BAND_COMPONENTS // (max_components or 1)), 1
    )

    members = blocks.select("block", "members")
    probe_side = pairs.selectExpr(
        "left AS block", f"int(right div {band_width}) AS band", "right"
    )
    probe_side = probe_side.repartition(n_partitions, "block").groupBy("block", "band")
    probe_side = probe_side.agg(F.collect_list("right").alias("hosts")).join(
        members.hint("merge"), "block"
    )
    build_side = members.withColumn("band", F.expr(f"int(block div {band_width})"))
    bands = build_side.unionByName(probe_side, allowMissingColumns=True)
    bands = bands.repartitionById(max(math.ceil(n_blocks / band_width), 1), "band")

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_blocks = {}
        for batch in batches:
            for block, vectors, build_ids in zip(
                batch["block"].to_pylist(), batch["members"], batch["hosts"].to_pylist()
            ):
                intervals = _Interval.by_length(vectors.values)
                if build_ids is None:
                    build_blocks[block] = intervals
                for build_intervals in map(build_blocks.get, build_ids or ()):
                    for dim in intervals.keys() & build_intervals.keys():
                        yield _summarize_edges(
                            intervals[dim], build_intervals[dim], min_cosine, epsilon
                        )

    build_side_first = bands.sortWithinPartitions(F.isnotnull("hosts"))
    return build_side_first.mapInArrow(
        join_partition, "node long, other long, partners long"
    )


@dataclass(frozen=True)
class _Interval:
    """Vectors of the same dimension in grid order. ``units`` holds the L2-normalized vectors as float32."""

    nodes: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    vectors: np.ndarray
    units: np.ndarray

    @classmethod
    def by_length(cls, members: pa.StructArray) -> dict[int, "_Interval"]:
        nodes, copies, points, vectors = members.flatten()
        columns = (
            nodes.to_numpy(),
            copies.to_numpy(),
            points.flatten().to_numpy().reshape(len(nodes), -1),
        )
        return {
            matrix.shape[1]: cls(
                *(column[positions] for column in columns),
                matrix,
                _l2_normalize(matrix).astype(np.float32),
            )
            for positions, matrix in _group_by_dimension(vectors)
        }

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self.points.min(axis=0), self.points.max(axis=0)

    @cached_property
    def halves(self) -> tuple["_Interval", "_Interval"]:
        middle = len(self.nodes) // 2
        return self.part(slice(middle)), self.part(slice(middle, None))

    def part(self, rows: slice | np.ndarray) -> "_Interval":
        return _Interval(
            self.nodes[rows],
            self.copies[rows],
            self.points[rows],
            self.vectors[rows],
            self.units[rows],
        )

    def distance(self, other: "_Interval") -> float:
        """Return the minimum Euclidean distance between the two bounding boxes."""
        (low, high), (other_low, other_high) = self.box, other.box
        return math.hypot(
            *np.maximum(np.maximum(low - other_high, other_low - high), 0).tolist()
        )


def _find_similar_pairs(
    left: _Interval, right: _Interval, min_cosine: float, epsilon: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield left nodes, right nodes and their adjacency matrix, marking only pairs whose left node is smaller."""
    if left.nodes[0] >= right.nodes[-1] or left.distance(right) > epsilon:
        return
    if max(len(left.nodes), len(right.nodes)) > _LEAF_SIZE:
        split_left = len(left.nodes) >= len(right.nodes)
        for half in (left if split_left else right).halves:
            yield from _find_similar_pairs(
                *((half, right) if split_left else (left, half)), min_cosine, epsilon
            )
        return

    # Use float32 only as a prefilter, with a margin of twice its worst-case rounding error in a cosine.
    prefilter_threshold = min_cosine - (left.units.shape[1] + 3) * float(
        np.finfo(np.float32).eps
    )
    approx_cosines = left.units @ right.units.T
    if approx_cosines.max() < prefilter_threshold:
        return
    left = left.part(approx_cosines.max(axis=1) >= prefilter_threshold)
    right = right.part(approx_cosines.max(axis=0) >= prefilter_threshold)
    cosines = _l2_normalize(left.vectors) @ _l2_normalize(right.vectors).T
    adjacency = (cosines >= min_cosine - _SLACK) & (left.nodes[:, None] < right.nodes)
    # Recompute pairs near the threshold individually, so the result does not depend on the matrix product's shape.
    for i, j in np.argwhere(adjacency & (cosines < min_cosine + _SLACK)):
        x, y = left.vectors[i], right.vectors[j]
        adjacency[i, j] = (
            math.fsum(x * y) / math.sqrt(math.fsum(x * x) * math.fsum(y * y))
            >= min_cosine
        )
    yield left.nodes, right.nodes, adjacency


def _summarize_edges(
    left: _Interval, right: _Interval, min_cosine: float, epsilon: float
) -> pa.RecordBatch:
    left, right = sorted((left, right), key=lambda interval: interval.nodes[0])
    nodes, positions = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_index=True
    )
    copies = np.concatenate([left.copies, right.copies])[positions]
    roots = np.arange(len(nodes))
    neighbour_counts = np.zeros(len(nodes), np.int64)
    for left_nodes, right_nodes, adjacency in _find_similar_pairs(
        left, right, min_cosine, epsilon
    ):
        rows = nodes.searchsorted(left_nodes)
        columns = nodes.searchsorted(right_nodes)
        neighbour_counts[rows] += adjacency @ copies[columns]
        neighbour_counts[columns] += copies[rows] @ adjacency
        # Skip edges whose endpoints already share a root, which is nearly all of them in a dense component.
        left_indices, right_indices = np.nonzero(
            adjacency & (roots[rows, None] != roots[columns])
        )
        union_edges(roots, rows[left_indices], columns[right_indices])
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "partners": neighbour_counts}
    ).filter(neighbour_counts > 0)
