"""Exact, bounded and estimated Euclidean silhouette scores (Rousseeuw, 1987) for multiple labelings at once.

Spark's built-in evaluator uses squared distances and gives different results. Euclidean distance sums cannot
be derived from moments, so the exact score takes quadratic time. It is computed tile by tile within tasks,
which emit only sums per point and cluster. The bounds and the estimate take linear time.

Input points need a unique ``key``, centred ``columns``, and a ``labels`` array with their cluster in each labeling.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.draws import uniform
from priceband.operators.cells import Cells
from priceband.operators.clustering.distances import ClusterIndex, Patch, label_matrix
from priceband.operators.joins import Lookup
from priceband.operators.sampling import sample_matrix
from priceband.operators.skew import ensure_min_partitions
from priceband.schema import SEED
from priceband.storage import materialize

# A tile compares two blocks of up to this many points.
BLOCK_POINTS = 65_536

# Limit on the total number of clusters across all labelings, since every point stores one sum per cluster.
MAX_CLUSTERS = 1_024

_MIN_BLOCK_POINTS = 1_024


def silhouettes(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Compute ``label``, ``own_distance``, ``other_distance`` and the exact ``silhouette`` per point and ``labeling``.

    Points in singleton clusters score 0, and all scores are null if there is only one cluster. Each
    unordered pair of blocks forms one tile, whose distances are computed once and used for both blocks.
    """
    weighted_points = materialize(
        points.select(key, *columns, "labels", F.lit(1.0).alias("weight"))
    )
    clusters = _build_cluster_index(weighted_points)
    n_points = weighted_points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_blocks = int(
        max(
            1,
            math.ceil(n_points / block_points),
            min(math.isqrt(4 * parallelism), n_points // _MIN_BLOCK_POINTS),
        )
    )

    def sum_tile(tile: pa.Table) -> pa.Table:
        blocks = [
            tile.filter(pc.equal(tile["block"], block_id))
            for block_id in tile["block"].unique()
        ]
        sums = np.vstack(_tile_distance_sums(blocks, columns, clusters))
        sums_array = pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
        )
        return (
            pa.concat_tables(blocks)
            .select([key, "labels", "weight"])
            .append_column("sums", sums_array)
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        partial_sums = partial_sums.sort_by(key)
        key_offsets = np.unique(partial_sums[key].to_numpy(), return_index=True)[1]
        sums = np.add.reduceat(
            pc.list_flatten(partial_sums["sums"])
            .to_numpy()
            .reshape(len(partial_sums), -1),
            key_offsets,
        )
        return pa.table(
            _mean_distances(partial_sums.take(key_offsets), key, clusters, sums)
        )

    # The tile id for blocks a <= b is b * (b + 1) / 2 + a.
    replicated = weighted_points.withColumn(
        "block", F.pmod(F.xxhash64(key), F.lit(n_blocks))
    )
    replicated = replicated.withColumn(
        "other", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    min_block = F.least("block", "other")
    max_block = F.greatest("block", "other")
    replicated = replicated.withColumn(
        "tile", (max_block * (max_block + 1) / 2 + min_block).cast("int")
    )
    tiles = replicated.repartitionById(n_blocks * (n_blocks + 1) // 2, "tile").groupBy(
        "tile"
    )
    point_schema = weighted_points.select(key, "labels", "weight").schema.toDDL()
    partial_sums = tiles.applyInArrow(sum_tile, f"{point_schema}, sums array<double>")
    groups = partial_sums.withColumn(
        "group", F.pmod(F.hash(key), F.lit(n_blocks * n_blocks))
    ).groupBy("group")
    return _with_silhouette(groups.applyInArrow(merge_partial_sums, _score_schema(key)))


def silhouette_bounds(
    points: DataFrame, key: str, columns: Sequence[str], depth: int
) -> list[tuple[float, float]]:
    """Return guaranteed lower and upper bounds on the exact mean silhouette score of each labeling.

    ``points`` should be materialized. They are partitioned into ``2 ** depth`` cells, grouped by cell and
    labels, and summarized by centroid and variance. By Jensen's inequality, a point's mean distance to a group
    lies between its distance ``d`` to the centroid and ``sqrt(d ** 2 + variance)``. More cells give tighter
    bounds. The sample used to fit the cells affects only that tightness, and the size of the summary depends
    on the number of cells and clusters, not on the number of points.
    """
    cells = Cells.fit(
        sample_matrix(
            points, columns, points.count(), 4 << depth, "summary cells", key=key
        ),
        depth,
    )

    @F.pandas_udf("bigint")
    def assign_cell(coords: pd.DataFrame) -> pd.Series:
        return pd.Series(cells.locate(coords.to_numpy()))

    groups = points.groupBy(assign_cell(F.struct(*columns)), "labels").agg(
        F.count("*").cast("double").alias("weight"),
        sum(F.var_pop(column) for column in columns).alias("variance"),
        *(F.avg(column).alias(column) for column in columns),
    )
    summary = groups.toArrow()
    clusters = _build_cluster_index(groups)
    reference_patches = list(Patch.cut(summary, columns, clusters))
    variances = summary["variance"].to_numpy()

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower_sums, upper_sums = _distance_sums_by_cluster(
                batch, reference_patches, columns, clusters, variances
            )
            intra_lower, inter_lower = clusters.mean_distances(
                label_matrix(batch), lower_sums
            )
            intra_upper, inter_upper = clusters.mean_distances(
                label_matrix(batch), upper_sums
            )
            lower = _silhouette_scores(intra_upper, inter_lower).sum(axis=0)
            upper = _silhouette_scores(intra_lower, inter_upper).sum(axis=0)
            yield pa.record_batch(
                {"labeling": np.arange(len(lower)), "low": lower, "high": upper}
            )

    weighted_points = points.select(*columns, "labels", F.lit(1.0).alias("weight"))
    totals = (
        weighted_points.mapInArrow(
            compute_bounds, "labeling long, low double, high double"
        )
        .groupBy("labeling")
        .sum("low", "high")
    )
    n_points = pc.sum(summary["weight"]).as_py()
    return [
        (lower / n_points, upper / n_points)
        for _, lower, upper in sorted(totals.collect())
    ]


def sampled_silhouettes(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    per_cluster: int = 8192,
    seed: int = SEED,
) -> DataFrame:
    """Estimate ``silhouettes`` by scoring a weighted sample of each cluster against a second such sample.

    Outliers dominate mean distances, so half of the sampling probability is allocated by squared norm, and
    sampled points get inverse-probability weights. Clusters with at most ``per_cluster / 2`` points are
    included in full. Aggregate the result with ``mean_silhouette``.
    """
    cluster_keys = ["labeling", "label"]
    members = points.select(
        key, *columns, "labels", F.posexplode("labels").alias(*cluster_keys)
    )
    squared_norm = sum(F.col(column) * F.col(column) for column in columns)
    cluster_totals = members.groupBy(*cluster_keys).agg(
        F.count("*").alias("size"), F.sum(squared_norm).alias("norms")
    )
    draw_probability = 0.5 / F.col("size") + 0.5 * F.coalesce(
        F.try_divide(squared_norm, "norms"), 1 / F.col("size")
    )
    members = Lookup.of(cluster_totals, cluster_keys).attach(members, row_key=key)
    members = members.withColumn(
        "chance", F.least(draw_probability * per_cluster, F.lit(1.0))
    )

    def draw_sample(salt: str) -> DataFrame:
        sampled = members.where(uniform(seed, salt, key) < F.col("chance"))
        return materialize(
            sampled.groupBy(key, *columns, "labels").agg(
                (1 / F.max("chance")).alias("weight")
            )
        )

    reference_sample = draw_sample("partner points")
    clusters = _build_cluster_index(reference_sample)
    reference_patches = (
        list(Patch.cut(reference_sample.toArrow(), columns, clusters))
        if clusters.labels
        else []
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _mean_distances(
                batch,
                key,
                clusters,
                *_distance_sums_by_cluster(batch, reference_patches, columns, clusters),
            )

    return _with_silhouette(
        ensure_min_partitions(draw_sample("scored points")).mapInArrow(
            score_batches, _score_schema(key)
        )
    )


def mean_silhouette() -> Column:
    """Return an aggregate expression for the weighted mean silhouette score."""
    return F.sum(F.col("silhouette") * F.col("weight")) / F.sum("weight")


def _build_cluster_index(points: DataFrame) -> ClusterIndex:
    members = points.select("weight", F.posexplode("labels").alias("labeling", "label"))
    sizes = sorted(
        members.groupBy("labeling", "label").sum("weight").take(MAX_CLUSTERS + 1)
    )
    if len(sizes) > MAX_CLUSTERS:
        raise ValueError(
            f"Silhouettes can be computed for at most {MAX_CLUSTERS} clusters at once."
        )
    labelings = sorted({labeling for labeling, _, _ in sizes})
    labels = [
        np.array(
            [label for row_labeling, label, _ in sizes if row_labeling == labeling]
        )
        for labeling in labelings
    ]
    return ClusterIndex(labels, np.array([size for _, _, size in sizes]))


def _tile_distance_sums(
    blocks: Sequence[pa.Table], columns: Sequence[str], clusters: ClusterIndex
) -> list[np.ndarray]:
    """Return each block's per-cluster distance sums to the other block, or to itself if there is only one."""
    patches = [list(Patch.cut(block, columns, clusters)) for block in blocks]
    sums = [np.zeros((len(block), len(clusters.sizes))) for block in blocks]
    workspace = Patch.workspace()
    for i, left in enumerate(patches[0]):
        for right in patches[1] if len(blocks) > 1 else patches[0][i:]:
            sq_dists = left.squared_distances(right, workspace)
            distances = np.sqrt(sq_dists, out=sq_dists)
            sums[0][left.rows] += right.cluster_sums(distances)
            if right is not left:
                sums[-1][right.rows] += left.cluster_sums(distances.T)
    return sums


def _distance_sums_by_cluster(
    points: pa.RecordBatch,
    reference_patches: Sequence[Patch],
    columns: Sequence[str],
    clusters: ClusterIndex,
    variances: np.ndarray | None = None,
) -> np.ndarray:
    """Return each point's per-cluster distance sums, plus sums of ``sqrt(d ** 2 + variance)`` given ``variances``."""
    sums = np.zeros((1 if variances is None else 2, len(points), len(clusters.sizes)))
    workspace = Patch.workspace()
    upper_workspace = Patch.workspace()
    for patch in Patch.cut(points, columns, clusters):
        for reference in reference_patches:
            sq_dists = patch.squared_distances(reference, workspace)
            if variances is not None:
                upper_sq_dists = np.add(
                    sq_dists,
                    variances[reference.rows],
                    out=upper_workspace[: sq_dists.size].reshape(sq_dists.shape),
                )
                sums[1, patch.rows] += reference.cluster_sums(
                    np.sqrt(upper_sq_dists, out=upper_sq_dists)
                )
            sums[0, patch.rows] += reference.cluster_sums(
                np.sqrt(sq_dists, out=sq_dists)
            )
    return sums


def _score_schema(key: str) -> str:
    return f"`{key}` bigint, labeling bigint, label bigint, weight double, own_distance double, other_distance double"


def _mean_distances(
    points: pa.Table | pa.RecordBatch,
    key: str,
    clusters: ClusterIndex,
    sums: np.ndarray,
) -> pa.RecordBatch:
    labels = label_matrix(points)
    row_idx, labeling_idx = np.indices(labels.shape).reshape(2, -1)
    intra, inter = (
        pa.array(means.ravel(), from_pandas=True)
        for means in clusters.mean_distances(labels, sums)
    )
    id_columns = {
        key: points[key].to_numpy()[row_idx],
        "labeling": labeling_idx,
        "label": labels.ravel(),
    }
    weights = points["weight"].to_numpy()[row_idx]
    return pa.record_batch(
        id_columns | {"weight": weights, "own_distance": intra, "other_distance": inter}
    )


def _silhouette_scores(intra: np.ndarray, inter: np.ndarray) -> np.ndarray:
    """Compute silhouette scores from mean distances, returning 0 where either is NaN or both are 0."""
    denominator = np.maximum(intra, inter)
    return np.divide(
        inter - intra,
        denominator,
        out=np.zeros_like(denominator),
        where=denominator > 0,
    )


def _with_silhouette(mean_distances: DataFrame) -> DataFrame:
    intra = F.col("own_distance")
    inter = F.col("other_distance")
    score = F.coalesce(
        F.try_divide(inter - intra, F.greatest(intra, inter)), F.lit(0.0)
    )
    return mean_distances.withColumn("silhouette", F.when(inter.isNotNull(), score))
