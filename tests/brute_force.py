"""NumPy reference implementations used to verify the Spark statistical methods."""

import numpy as np
from pyspark.sql import DataFrame

from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS


def feature_matrix(features: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the customer IDs in ascending order and the matrix of their seven features."""
    rows = sorted(features.select(CUSTOMER_COL, *FEATURE_COLUMNS).collect())
    return [row[0] for row in rows], np.array([row[1:] for row in rows], dtype=float)


def safe_std(points: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1.0)


def standardized(points: np.ndarray) -> np.ndarray:
    return (points - points.mean(axis=0)) / safe_std(points)


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers and the iteration count."""
    for iteration in range(1, 301):
        labels = distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else old
                for i, old in enumerate(centers)
            ]
        )
        shift, centers = np.square(new_centers - centers).sum(), new_centers
        if shift <= 1e-4:
            break
    return centers, iteration


def best_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten k-means++ initializations."""
    rng = np.random.default_rng(1)
    costs = []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            weights = distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(
            np.square(distances(points, lloyd(points, centers)[0]).min(axis=1)).sum()
        )
    return min(costs)


def evaluate_clustering(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the within-cluster sum of squares and the fraction of points assigned to their nearest centroid."""
    dists = distances(
        points,
        np.array([points[labels == i].mean(axis=0) for i in range(labels.max() + 1)]),
    )
    return np.square(dists[np.arange(len(points)), labels]).sum(), np.mean(
        dists.argmin(axis=1) == labels
    )


def softmax_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize mean log loss plus `penalty` times the squared weights, and return the class probabilities."""
    design = np.column_stack([np.ones(len(features)), features])
    one_hot = np.eye(labels.max() + 1)[labels]
    weights = np.zeros((design.shape[1], one_hot.shape[1]))
    penalty_mask = np.arange(design.shape[1])[:, None] > 0
    for _ in range(5_000):
        logits = design @ weights
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        weights -= 0.4 * (
            design.T @ (probabilities - one_hot) / len(design)
            + 2 * penalty * weights * penalty_mask
        )
    return probabilities
