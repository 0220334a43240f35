import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from priceband.operators.clustering import segments
from priceband.operators.clustering.distances import ClusterIndex, Patch
from priceband.operators.clustering.segments import (
    AXES,
    SegmentSettings,
    assign_clusters,
    fit_segments,
)
from priceband.operators.clustering.silhouette import (
    mean_silhouette,
    sampled_silhouettes,
    silhouette_bounds,
    silhouettes,
)
from priceband.storage import materialize
from tests import brute_force
from tests.support import to_indexed_pandas


def create_points_df(spark, values, *labelings):
    pdf = pd.DataFrame(values, columns=AXES[: values.shape[1]]).assign(
        product_id=range(len(values))
    )
    label_cols = [f"labeling_{i}" for i in range(len(labelings))]
    points_df = spark.createDataFrame(pdf.assign(**dict(zip(label_cols, labelings))))
    return materialize(
        points_df.withColumn("labels", F.array(*label_cols))
        if label_cols
        else points_df
    )


@pytest.fixture(scope="module")
def planted():
    """Return synthetic points from seven imbalanced clusters and their ground-truth labels."""
    rng = np.random.default_rng(3)
    labels = np.repeat(range(7), [1500, 900, 600, 400, 300, 200, 100])
    values = rng.normal(size=(7, 5))[labels] * 8 + rng.normal(size=(len(labels), 5))
    return values - values.mean(axis=0), labels


def assert_converged(values, assignments):
    labels = assignments["product_cluster"].to_numpy()
    centroids = np.array(
        [values[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    sq_distances = brute_force.squared_distances(values, centroids)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    return sq_distances[np.arange(len(values)), labels]


def test_silhouettes_use_unsquared_euclidean_distance(spark):
    points_df = create_points_df(spark, np.array([[0.0], [1], [4], [6]]), [0, 0, 1, 1])
    assert silhouettes(points_df, "product_id", AXES[:1]).agg(
        mean_silhouette()
    ).first()[0] == pytest.approx(0.653734)


@pytest.mark.parametrize("block_points", [40, 9, 1000])
def test_silhouettes_match_brute_force_for_any_block_size(spark, block_points):
    rng = np.random.default_rng(0)
    values = np.vstack([np.zeros((4, 5)), rng.normal(size=(76, 5))])
    edge_case_labels = np.array([5, 5, 6, 6, 2**40, *rng.integers(0, 3, 75)])
    labelings = [edge_case_labels, np.zeros(80, int)]
    points_df = create_points_df(spark, values, *labelings)
    actual = to_indexed_pandas(
        silhouettes(points_df, "product_id", AXES, block_points),
        "labeling",
        "product_id",
    )
    for i, labels in enumerate(labelings):
        columns = (
            actual.loc[i][["own_distance", "other_distance", "silhouette"]].to_numpy().T
        )
        np.testing.assert_allclose(
            columns, brute_force.compute_silhouettes(values, labels), atol=1e-12
        )


def test_patches_of_any_size_reuse_workspace_buffer():
    values = np.random.default_rng(0).normal(size=(500, 2)).round(1) * np.repeat(
        [[1e-3], [1e3]], 250, axis=0
    )
    points = pa.table(
        {
            "x": values[:, 0],
            "y": values[:, 1],
            "weight": np.ones(500),
            "labels": [[0]] * 500,
        }
    )
    clusters = ClusterIndex([np.array([0])], np.array([500.0]))
    workspace = Patch.workspace()
    patches = [
        patch
        for table in (points, points[240:257])
        for patch in Patch.cut(table, ["x", "y"], clusters)
    ]
    for left in patches:
        for right in patches:
            sq_distances = left.squared_distances(right, workspace)
            assert np.shares_memory(sq_distances, workspace)
            np.testing.assert_allclose(
                sq_distances,
                brute_force.squared_distances(left.values, right.values),
                rtol=1e-10,
            )


def test_silhouette_bounds_contain_exact_mean_and_tighten_with_depth(spark, planted):
    values, labels = planted
    labelings = [labels, labels // 2, np.arange(len(labels)) % 3]
    points_df = create_points_df(spark, values, *labelings)
    coarse, fine = (
        silhouette_bounds(points_df, "product_id", AXES, depth) for depth in (3, 8)
    )
    for labeling, (low, high), (fine_low, fine_high) in zip(labelings, coarse, fine):
        exact = brute_force.compute_silhouettes(values, labeling)[2].mean()
        assert max(low, fine_low) <= exact <= min(high, fine_high)
        assert fine_high - fine_low < high - low


def test_sampled_silhouettes_approximate_per_cluster_means(spark, planted):
    values, labels = planted[0], planted[1] % 3
    scores_df = sampled_silhouettes(
        create_points_df(spark, values, labels), "product_id", AXES, per_cluster=800
    )
    assert scores_df.count() < 0.7 * len(values)
    exact = (
        pd.Series(brute_force.compute_silhouettes(values, labels)[2])
        .groupby(labels)
        .mean()
    )
    estimated = to_indexed_pandas(
        scores_df.groupBy("label").agg(mean_silhouette().alias("mean")), "label"
    )["mean"]
    np.testing.assert_allclose(estimated, exact, atol=0.05)


def test_default_sample_size_is_within_tolerance_for_large_clusters(spark):
    rng = np.random.default_rng(5)
    labels = np.repeat(range(3), [25_000, 15_000, 12_000])
    values = rng.normal(size=(3, 5))[labels] + rng.standard_t(3, (len(labels), 5))
    points_df = create_points_df(spark, values - values.mean(axis=0), labels)
    sampled_df, exact_df = (
        score_fn(points_df, "product_id", AXES)
        for score_fn in (sampled_silhouettes, silhouettes)
    )
    assert sampled_df.count() < len(labels) / 2
    means = [
        to_indexed_pandas(df.groupBy("label").agg(mean_silhouette()), "label")
        for df in (sampled_df, exact_df)
    ]
    np.testing.assert_allclose(*means, atol=0.02)


def test_recovers_ground_truth_clusters(spark, planted):
    values, labels = planted
    points_df = create_points_df(spark, values)
    predicted = to_indexed_pandas(
        assign_clusters(points_df, fit_segments(points_df)), "product_id"
    )["product_cluster"]
    assert len(set(zip(predicted, labels))) == predicted.nunique() == 7


def test_bound_pruning_selects_same_k_with_fewer_exact_evaluations(
    spark, planted, monkeypatch
):
    scored_candidates = []
    original_fn = segments.mean_silhouettes
    monkeypatch.setattr(
        segments,
        "mean_silhouettes",
        lambda *args: scored_candidates.extend(args[1]) or original_fn(*args),
    )
    assert (
        fit_segments(
            create_points_df(spark, planted[0]), SegmentSettings(bound_depths=[6])
        ).k
        == 7
    )
    assert len(scored_candidates) <= 4
