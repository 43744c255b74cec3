"""Naive NumPy reference implementations used to verify the Spark jobs."""

import hashlib

import numpy as np
import pandas as pd

from tillwise.schemas import MODEL_FEATURES, SEGMENT_FEATURES


def z_scores(values: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = values if reference is None else reference
    return (values - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def scale_customer_features(customers: pd.DataFrame) -> np.ndarray:
    """Return the standardized segmentation features, ordered by customer ID."""
    return z_scores(
        customers.sort_values("customer_id")[list(SEGMENT_FEATURES)].to_numpy(float)
    )


def train_test_split(customers: pd.DataFrame, target: str) -> tuple[np.ndarray, ...]:
    """Return (x_train, y_train, x_test, y_test), with training rows shuffled and test rows ordered by customer ID."""
    digests = [
        hashlib.md5(f"42:{key}".encode()).hexdigest() for key in customers.customer_id
    ]
    shuffled = customers.iloc[np.argsort(digests)]
    test_size = -(-len(customers) // 5)
    train = shuffled[test_size:]
    test = shuffled[:test_size].sort_values("customer_id")
    x_train, x_test = (
        split[list(MODEL_FEATURES)].to_numpy(float) for split in (train, test)
    )
    return (
        z_scores(x_train),
        train[target].to_numpy(float),
        z_scores(x_test, x_train),
        test[target].to_numpy(float),
    )


def distances(points: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    others = points if others is None else others
    return np.sqrt(sum((a[:, None] - b[None]) ** 2 for a, b in zip(points.T, others.T)))


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def r2(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels != 1]) + 1) / 2


def dbscan(
    points: np.ndarray, radius: float, min_points: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    is_neighbor = distances(points) <= radius
    is_core = is_neighbor.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        cluster = labels.max() + 1
        stack = [start] if labels[start] < 0 else []
        while stack:
            neighbors = np.flatnonzero(is_neighbor[stack.pop()] & (labels < 0))
            labels[neighbors] = cluster
            stack += list(neighbors[is_core[neighbors]])
    return labels, is_core


def ward_linkage(points: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Return the Ward merges as (right, left, height, size), greedily merging the closest pair at each step."""
    centroids = points.astype(float)
    sizes = np.ones(len(points))
    merges = []
    heights = distances(points) + np.diag(np.full(len(points), np.inf))
    for _ in range(len(points) - 1):
        left, right = divmod(int(heights.argmin()), len(points))
        sizes[left] += sizes[right]
        merges.append((right, left, float(heights[left, right]), int(sizes[left])))
        centroids[left] += (centroids[right] - centroids[left]) * (
            sizes[right] / sizes[left]
        )
        sizes[right] = 0
        new_heights = distances(centroids[[left]], centroids)[0] * np.sqrt(
            2 * sizes * sizes[left] / (sizes + sizes[left])
        )
        heights[left] = heights[:, left] = np.where(sizes > 0, new_heights, np.inf)
        heights[right] = heights[:, right] = heights[left, left] = np.inf
    return merges


def ward_cut(merges: list[tuple], k: int) -> np.ndarray:
    cluster_ids = np.arange(len(merges) + 1)
    max_height = merges[-k][2] if len(merges) >= k else 0
    for right, left, height, _ in merges:
        if height <= max_height:
            cluster_ids[cluster_ids == right] = left
    return np.unique(cluster_ids, return_inverse=True)[1] + 1


def silhouette_scores(pairwise_distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    return _silhouettes_from_sums(pairwise_distances @ membership, membership)


def batched_silhouette_scores(
    points: np.ndarray, labelings: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute silhouette scores for each labeling without materializing the full distance matrix."""
    memberships = [labels[:, None] == np.unique(labels) for labels in labelings]
    sq_norms = (points**2).sum(axis=1)
    weights = np.hstack(memberships).astype(float)
    batches = np.array_split(np.arange(len(points)), len(points) // 100)
    sums = [
        np.sqrt(np.abs(sq_norms[rows, None] + sq_norms - 2 * points[rows] @ points.T))
        @ weights
        for rows in batches
    ]
    return list(
        map(
            _silhouettes_from_sums,
            np.hsplit(
                np.vstack(sums), np.cumsum([mask.shape[1] for mask in memberships])
            ),
            memberships,
        )
    )


def _silhouettes_from_sums(sums: np.ndarray, membership: np.ndarray) -> np.ndarray:
    sizes = membership.sum(axis=0)
    peer_counts = membership @ sizes - 1
    within = sums[membership] / np.maximum(peer_counts, 1)
    between = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        peer_counts > 0,
        (between - within) / np.maximum(np.maximum(within, between), 1e-300),
        0,
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten k-means++ runs."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            sq_distances = distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(60):
            labels = distances(points, centers).argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(inertia(points, labels))
    return min(inertias)


def ridge(x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    centered = x_train - x_train.mean(axis=0)
    weights = np.linalg.solve(
        centered.T @ centered + np.eye(x_train.shape[1]), centered.T @ y_train
    )
    return (x_test - x_train.mean(axis=0)) @ weights + y_train.mean()


def lasso(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, alpha: float
) -> np.ndarray:
    """Fit a lasso model by proximal gradient descent and return its test predictions."""
    centered = x_train - x_train.mean(axis=0)
    gram = centered.T @ centered / len(x_train)
    xty = centered.T @ y_train / len(x_train)
    weights = np.zeros(len(gram))
    step_size = 1 / np.linalg.eigvalsh(gram).max()
    while True:
        updated = weights - step_size * (gram @ weights - xty)
        weights, prev_weights = (
            np.sign(updated) * np.maximum(np.abs(updated) - step_size * alpha, 0),
            weights,
        )
        if np.abs(weights - prev_weights).max() < 1e-11:
            return (x_test - x_train.mean(axis=0)) @ weights + y_train.mean()


def fit_predict_tree(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    depth: int,
    gains: np.ndarray,
) -> np.ndarray:
    """Fit a regression tree with exact splits and return its test predictions. Adds each split's gain to ``gains``."""
    if depth == 0 or np.ptp(y_train) == 0 or not np.ptp(x_train, axis=0).any():
        return np.full(len(x_test), y_train.mean())
    order = np.argsort(x_train, axis=0)
    counts = np.arange(1, len(y_train))[:, None]
    x_sorted = np.take_along_axis(x_train, order, axis=0)
    scores = (
        np.cumsum(y_train[order] - y_train.mean(), axis=0)[:-1] ** 2
        / (counts * counts[::-1])
        * len(y_train)
    )
    split_idx, feature = np.unravel_index(
        np.argmax(np.where(x_sorted[1:] > x_sorted[:-1], scores, -1)), scores.shape
    )
    gains[feature] += scores[split_idx, feature]
    train_left = x_train[:, feature] <= x_sorted[split_idx, feature]
    test_left = (
        x_test[:, feature] <= x_sorted[split_idx : split_idx + 2, feature].mean()
    )
    predictions = np.empty(len(x_test))
    for train_mask, test_mask in ((train_left, test_left), (~train_left, ~test_left)):
        predictions[test_mask] = fit_predict_tree(
            x_train[train_mask],
            y_train[train_mask],
            x_test[test_mask],
            depth - 1,
            gains,
        )
    return predictions


def fit_predict_forest(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, num_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a random forest and return its test predictions and feature importances."""
    resamples = np.random.default_rng(0).integers(
        len(x_train), size=(num_trees, len(x_train))
    )
    gains = np.zeros((num_trees, x_train.shape[1]))
    predictions = [
        fit_predict_tree(x_train[rows], y_train[rows], x_test, 10, tree_gains)
        for rows, tree_gains in zip(resamples, gains)
    ]
    return np.mean(predictions, axis=0), (
        gains / gains.sum(axis=1, keepdims=True)
    ).mean(axis=0)


def fit_predict_boosting(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    x_all = np.vstack([x_train, x_test])
    predictions = np.full(len(x_all), y_train.mean())
    for _ in range(200):
        predictions += 0.1 * fit_predict_tree(
            x_train,
            y_train - predictions[: len(x_train)],
            x_all,
            4,
            np.zeros(x_train.shape[1]),
        )
    return predictions[len(x_train) :]


def svm_margins(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Return decision values of an exact RBF SVM (C = 1), solving the dual by SMO with maximal violating pairs."""
    gamma = 1 / (x_train.shape[1] * x_train.var())
    signs = 2 * y_train - 1
    kernel = np.exp(-gamma * distances(x_train) ** 2)
    duals = np.zeros(len(signs))
    grad = signs.copy()
    upper = np.maximum(signs, 0)
    lower = np.minimum(signs, 0)
    while True:
        i = np.where(duals < upper, grad, -np.inf).argmax()
        j = np.where(duals > lower, grad, np.inf).argmin()
        if grad[i] - grad[j] < 1e-3:
            return (
                np.exp(-gamma * distances(x_test, x_train) ** 2) @ duals
                + (grad[i] + grad[j]) / 2
            )
        unclipped_step = (grad[i] - grad[j]) / max(2 - 2 * kernel[i, j], 1e-12)
        step = min(upper[i] - duals[i], duals[j] - lower[j], unclipped_step)
        duals[[i, j]] += [step, -step]
        grad -= step * (kernel[i] - kernel[j])


def logistic(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression (C = 1) by gradient descent and return positive-class probabilities."""
    design = np.column_stack([x_train, np.ones(len(x_train))])
    weights = np.zeros(x_train.shape[1] + 1)
    step_size = 1 / (np.linalg.eigvalsh(design.T @ design).max() / 4 + 1)
    for _ in range(5000):
        weights -= step_size * (
            design.T @ (_sigmoid(design @ weights) - y_train) + [*weights[:-1], 0]
        )
    return _sigmoid(x_test @ weights[:-1] + weights[-1])


def knn_predict_proba(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Return the positive-class fraction among the five nearest neighbors, breaking ties by lowest index."""
    return y_train[
        np.argsort(distances(x_test, x_train), axis=1, kind="stable")[:, :5]
    ].mean(axis=1)


def network(x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    """Return positive-class probabilities of a (64, 32) ReLU MLP fit with Adam and early stopping on a 10% holdout."""
    rng = np.random.default_rng(0)
    sizes = (x_train.shape[1], 64, 32, 1)
    val_size = len(x_train) // 10
    layers = [
        rng.uniform(-1, 1, (a + 1, b)) * np.sqrt(6 / (a + b))
        for a, b in zip(sizes, sizes[1:])
    ]
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    step = 0
    accuracies = []
    outputs = []

    def forward(values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        inputs = []
        for layer in layers:
            inputs.append(
                np.column_stack(
                    [np.maximum(values, 0) if inputs else values, np.ones(len(values))]
                )
            )
            values = inputs[-1] @ layer
        return inputs, _sigmoid(values[:, 0])

    while not accuracies or len(accuracies) - np.argmax(accuracies) <= 11:
        for batch in np.array_split(
            val_size + rng.permutation(len(x_train) - val_size), -(-len(x_train) // 200)
        ):
            (inputs, scores), step = forward(x_train[batch]), step + 1
            error = (scores - y_train[batch])[:, None] / len(batch)
            for layer, values, (first_moment, second_moment) in reversed(
                list(zip(layers, inputs, moments))
            ):
                grad = values.T @ error
                error = (error @ layer.T * (values > 0))[:, :-1]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                layer -= (
                    1e-3
                    * np.sqrt(1 - 0.999**step)
                    / (1 - 0.9**step)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
        accuracies.append(
            np.mean((forward(x_train[:val_size])[1] > 0.5) == y_train[:val_size])
        )
        outputs.append(forward(x_test)[1])
    return outputs[np.argmax(accuracies)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
