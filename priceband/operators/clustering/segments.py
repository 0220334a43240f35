"""Product segmentation: k-means on standardized profiles, with the cluster count selected by silhouette score."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.operators.clustering.kmeans import (
    Clustering,
    best_clusterings,
    cluster_labels,
)
from priceband.operators.clustering.silhouette import (
    mean_silhouette,
    sampled_silhouettes,
    silhouette_bounds,
    silhouettes,
)
from priceband.operators.missing import fill_constant
from priceband.operators.scaling import Scaler
from priceband.operators.skew import ensure_min_partitions
from priceband.schema import SEED
from priceband.storage import materialize

log = logging.getLogger(__name__)

MEASURES = (
    "price_p05_mean",
    "price_p95_mean",
    "price_range_mean",
    "price_stability",
    "n_stores_mean",
)
AXES = tuple(f"{measure}_z" for measure in MEASURES)

# Bounds cost two square roots per (point, cell) pair and exact scores cost one per pair of points,
# so bounds save little when cells hold fewer points than this.
_MIN_CELL_POINTS = 16


@dataclass(frozen=True)
class SegmentSettings:
    """Settings for selecting the cluster count with the highest exact silhouette score.

    Progressively tighter ``silhouette_bounds`` at ``bound_depths`` prune candidate counts in linear time until
    one remains. If several remain, they are scored exactly, which is quadratic in the number of products, or
    estimated if ``exact_silhouette`` is False. Bounds that cost about as much as exact scoring are skipped.
    """

    counts: Sequence[int] = tuple(range(5, 15))
    search_starts: int = 10
    final_starts: int = 20
    bound_depths: Sequence[int] = (9, 12, 15, 18)
    exact_silhouette: bool = True
    seed: int = SEED


def standardize_profile_points(profiles: DataFrame, *kept: str) -> DataFrame:
    """Return ``product_id``, the ``kept`` passthrough columns and the standardized measures as ``AXES``."""
    measures = materialize(
        fill_constant(profiles.select("product_id", *kept, *MEASURES), MEASURES, 0.0)
    )
    return Scaler.fit(measures, MEASURES).transform(measures).drop(*MEASURES)


def count_distinct_points(points: DataFrame, limit: int) -> int:
    """Return the number of distinct points, capped at ``limit``."""
    return points.select(*AXES).distinct().limit(limit).count()


def search_cluster_counts(
    points: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> list[Clustering]:
    """Return the best clustering for each cluster count below the number of distinct points, in ascending order."""
    n_distinct = count_distinct_points(points, max(settings.counts) + 1)
    cluster_counts = sorted(k for k in settings.counts if k < n_distinct)
    if not cluster_counts:
        return []
    return best_clusterings(
        points, AXES, cluster_counts, range(settings.search_starts), settings.seed
    )


def mean_silhouettes(
    points: DataFrame, clusterings: Sequence[Clustering], exact: bool = True
) -> list[float]:
    """Return the mean silhouette score of each clustering, computing the distances once for all of them."""
    if not clusterings:
        return []
    labelled = points.withColumn("labels", cluster_labels(clusterings, AXES))
    scores = (silhouettes if exact else sampled_silhouettes)(
        labelled, "product_id", AXES
    )
    return [
        mean
        for _, mean in sorted(
            scores.groupBy("labeling").agg(mean_silhouette()).collect()
        )
    ]


def select_best_by_silhouette(
    points: DataFrame,
    candidates: Sequence[Clustering],
    settings: SegmentSettings = SegmentSettings(),
) -> Clustering:
    """Return the candidate with the highest mean silhouette score. Ties go to the first candidate."""
    n_points, depths = points.count(), settings.bound_depths
    if settings.exact_silhouette:
        depths = [
            *depths[:1],
            *(depth for depth in depths[1:] if _MIN_CELL_POINTS << depth <= n_points),
        ]
    for depth in depths:
        if len(candidates) > 1:
            labels = cluster_labels(candidates, AXES).alias("labels")
            labelled = materialize(
                ensure_min_partitions(points).select("product_id", *AXES, labels)
            )
            bounds = silhouette_bounds(labelled, "product_id", AXES, depth)
            best_lower_bound = max(lower for lower, _ in bounds) - 1e-9
            candidates = [
                candidate
                for candidate, (_, upper) in zip(candidates, bounds)
                if upper >= best_lower_bound
            ]
    if len(candidates) == 1:
        return candidates[0]
    scores = mean_silhouettes(points, candidates, settings.exact_silhouette)
    best = candidates[scores.index(max(scores))]
    return replace(best, silhouette=max(scores)) if settings.exact_silhouette else best


def fit_segments(
    points: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> Clustering:
    """Select the cluster count, then return the lowest-inertia fit of ``final_starts`` runs, search runs included."""
    candidates = search_cluster_counts(points, settings)
    if not candidates:
        raise ValueError(
            "There are too few distinct product profiles to form segments."
        )
    best = select_best_by_silhouette(points, candidates, settings)
    log.info("Chose %d product clusters", best.k)
    extra_starts = range(settings.search_starts, settings.final_starts)
    extra_fits = (
        best_clusterings(points, AXES, [best.k], extra_starts, settings.seed)
        if extra_starts
        else []
    )
    return min([best, *extra_fits], key=lambda clustering: clustering.inertia)


def assign_clusters(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Add ``product_cluster`` and each point's ``squared_distance`` to that cluster's centroid."""
    assigned = points.withColumn(
        "product_cluster", cluster_labels([clustering], AXES)[0]
    )
    centroid = F.lit(clustering.means.tolist())[F.col("product_cluster")]
    return assigned.withColumn(
        "squared_distance",
        sum((F.col(axis) - centroid[i]) ** 2 for i, axis in enumerate(AXES)),
    )
