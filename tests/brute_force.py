"""Brute-force reference implementations of the algorithms, for small inputs."""

import math

import numpy as np


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def local_outlier_factor(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k-distance and local outlier factor. Ties are broken by input order."""
    sq_distances = squared_distances(points, points)
    np.fill_diagonal(sq_distances, np.inf)
    neighbours = sq_distances.argsort(axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    distances = np.sqrt(np.take_along_axis(sq_distances, neighbours, axis=1))
    k_distance = distances[:, -1]
    density = 1 / (np.maximum(distances, k_distance[neighbours]).mean(axis=1) + 1e-10)
    return k_distance, density[neighbours].mean(axis=1) / density


def compute_isolation_scores(
    points: np.ndarray, n_trees: int, rng: np.random.Generator
) -> np.ndarray:
    def average_path_length(n: int) -> float:
        return (
            max(n - 1, 0)
            if n <= 2
            else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        grow_tree(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))
    for _ in range(n_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def compute_silhouettes(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return mean intra-cluster distance, mean nearest-cluster distance and silhouette; NaN where undefined."""
    intra_dist, nearest_dist = np.full((2, len(points)), np.nan)
    cluster_masks = {label: labels == label for label in np.unique(labels)}
    for i, label in enumerate(labels):
        distances = np.linalg.norm(points - points[i], axis=1)
        if cluster_masks[label].sum() > 1:
            intra_dist[i] = distances[cluster_masks[label]].sum() / (
                cluster_masks[label].sum() - 1
            )
        nearest_dist[i] = min(
            (
                distances[mask].mean()
                for key, mask in cluster_masks.items()
                if key != label
            ),
            default=np.nan,
        )
    with np.errstate(invalid="ignore"):
        scores = np.nan_to_num(
            (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist)
        )
    return intra_dist, nearest_dist, np.where(np.isnan(nearest_dist), np.nan, scores)


def compute_min_inertia(
    points: np.ndarray, k: int, n_init: int, rng: np.random.Generator
) -> float:
    inertias = []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            cost = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack([centroids, rng.choice(points, p=cost / cost.sum())])
        for _ in range(50):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def pinball_loss(
    actual: np.ndarray, predicted: np.ndarray | float, alpha: float
) -> float:
    return np.maximum(
        alpha * (actual - predicted), (alpha - 1) * (actual - predicted)
    ).mean()


def fit_predict_quantile_boosting(
    features: np.ndarray,
    label: np.ndarray,
    alpha: float,
    n_rounds: int,
    learning_rate: float,
    max_depth: int,
    min_samples_leaf: int,
) -> np.ndarray:
    """Return training predictions from sequential boosting with exhaustive split search and L1 = L2 = 1."""

    def score_leaf(gradients: np.ndarray) -> float:
        return max(abs(gradients.sum()) - 1, 0) ** 2 / (len(gradients) + 1)

    def grow_tree(
        indices: np.ndarray, residual: np.ndarray, remaining_depth: int
    ) -> None:
        gradient = np.where(residual[indices] > 0, -alpha, 1 - alpha)
        best_mask = None
        best_score = score_leaf(gradient) + 1e-5
        for values in features[indices].T if remaining_depth else []:
            for threshold in [-np.inf, *np.unique(values[~np.isnan(values)])]:
                for right_mask in (values > threshold, ~(values <= threshold)):
                    split_score = score_leaf(gradient[right_mask]) + score_leaf(
                        gradient[~right_mask]
                    )
                    if (
                        min_samples_leaf
                        <= right_mask.sum()
                        <= len(indices) - min_samples_leaf
                        and split_score > best_score
                    ):
                        best_mask, best_score = right_mask, split_score
        if best_mask is None:
            prediction[indices] += learning_rate * np.quantile(residual[indices], alpha)
        else:
            grow_tree(indices[~best_mask], residual, remaining_depth - 1)
            grow_tree(indices[best_mask], residual, remaining_depth - 1)

    prediction = np.full(len(label), np.quantile(label, alpha))
    for _ in range(n_rounds):
        grow_tree(np.arange(len(label)), label - prediction, max_depth)
    return prediction
