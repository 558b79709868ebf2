"""Naive single-machine reference implementations used to validate the distributed models."""

import numpy as np
import pandas as pd


def bucket(rank: int, n_rows: int, n_buckets: int) -> int:
    """Return the quantile bucket for a rank, using exact integer arithmetic."""
    return max(1, -(-n_buckets * (rank - 1) // max(n_rows - 1, 1)))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every churner with every non-churner."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, fitted with Newton's method."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.mean = features.mean(axis=0)
        self.std = features.std(axis=0)
        design = self._design(features)
        penalty = np.diag([1.0] * features.shape[1] + [0.0])
        self.weights = np.zeros(design.shape[1])
        for _ in range(50):
            p = sigmoid(design @ self.weights)
            gradient = design.T @ (p - labels) + penalty @ self.weights
            self.weights -= np.linalg.solve(
                design.T * (p * (1 - p)) @ design + penalty, gradient
            )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._design(features) @ self.weights)

    def _design(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.mean) / np.where(self.std > 0, self.std, np.inf)
        return np.column_stack([scaled, np.ones(len(features))])


def boosted_probabilities(
    features, labels, test_features, n_trees=200, max_depth=4, learning_rate=0.05
) -> np.ndarray:
    """Predict test probabilities using second-order boosting (exact splits, L2 leaf penalty 1)."""
    all_features = np.vstack([features, test_features])
    n_train = len(features)
    margin = np.full(len(all_features), np.log(labels.mean() / (1 - labels.mean())))

    def grow_tree(node_indices, remaining_depth, gradient, hessian):
        train_indices = node_indices[node_indices < n_train]
        g = gradient[train_indices].sum()
        h = hessian[train_indices].sum()
        if remaining_depth and len(train_indices) > 1:
            order = train_indices[np.argsort(features[train_indices], axis=0)]
            values = np.take_along_axis(features, order, axis=0)
            left_g = gradient[order].cumsum(0)[:-1]
            left_h = hessian[order].cumsum(0)[:-1]
            gain = (
                left_g**2 / (left_h + 1)
                + (g - left_g) ** 2 / (h - left_h + 1)
                - g**2 / (h + 1)
            )
            gain[(values[1:] == values[:-1]) | (left_h < 1) | (h - left_h < 1)] = 0
            if gain.max() > 0:
                position, feature = np.unravel_index(gain.argmax(), gain.shape)
                left_mask = (
                    all_features[node_indices, feature]
                    < values[position : position + 2, feature].mean()
                )
                grow_tree(
                    node_indices[left_mask], remaining_depth - 1, gradient, hessian
                )
                grow_tree(
                    node_indices[~left_mask], remaining_depth - 1, gradient, hessian
                )
                return
        margin[node_indices] -= learning_rate * g / (h + 1)

    for _ in range(n_trees):
        p = sigmoid(margin[:n_train])
        grow_tree(np.arange(len(all_features)), max_depth, p - labels, p * (1 - p))
    return sigmoid(margin[n_train:])


def distances_to_centroids(points: np.ndarray, assignments: np.ndarray) -> pd.DataFrame:
    """Return the Euclidean distance from each point to each cluster centroid."""
    centroids = {
        cluster_id: points[assignments == cluster_id].mean(axis=0)
        for cluster_id in np.unique(assignments)
    }
    return pd.DataFrame(
        {
            cluster_id: np.linalg.norm(points - centroid, axis=1)
            for cluster_id, centroid in centroids.items()
        }
    )


def run_lloyd(points: np.ndarray, assignments: np.ndarray, passes: int) -> np.ndarray:
    """Run Lloyd's algorithm until the assignments converge, for at most ``passes`` iterations."""
    for _ in range(passes):
        distances = distances_to_centroids(points, assignments)
        new_assignments = distances.columns.to_numpy()[
            distances.to_numpy().argmin(axis=1)
        ]
        if (new_assignments == assignments).all():
            break
        assignments = new_assignments
    return assignments


def inertia(points: np.ndarray, assignments: np.ndarray) -> float:
    clusters = [
        points[assignments == cluster_id] for cluster_id in np.unique(assignments)
    ]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest k-means inertia over ``n_init`` random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        initial_centroids = points[rng.choice(len(points), k, replace=False)]
        assignments = np.linalg.norm(
            points[:, None] - initial_centroids, axis=2
        ).argmin(axis=1)
        inertias.append(inertia(points, run_lloyd(points, assignments, passes=300)))
    return min(inertias)


def silhouettes(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, cluster_indices, sizes = np.unique(
        assignments, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for i, cluster in enumerate(cluster_indices):
        distance_sums = np.bincount(
            cluster_indices, np.linalg.norm(points - points[i], axis=1)
        )
        if sizes[cluster] > 1:
            a = distance_sums[cluster] / (sizes[cluster] - 1)
            b = np.delete(distance_sums / sizes, cluster).min()
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores
