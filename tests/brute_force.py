"""Brute-force reference implementations of the library's algorithms, written directly from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(
        ((score_diffs > 0).sum() + (score_diffs == 0).sum() / 2) / score_diffs.size
    )


def standardize(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Median-impute and standardize `df` using statistics from `train_df`. Columns with no training values become 0."""
    df = df.astype(float)
    train_df = train_df.astype(float)
    imputed = train_df.fillna(train_df.median())
    scale = imputed.std(ddof=0).where(imputed.nunique() > 1, 1)
    return (
        ((df.fillna(train_df.median()) - imputed.mean()) / scale).fillna(0).to_numpy()
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit class-weighted logistic regression using a fixed Hessian bound and return the coefficients and intercept."""
    inputs = np.column_stack((features, np.ones(len(features))))
    labels = np.asarray(labels, int)
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    inverse_bound = np.linalg.inv(inputs.T @ (inputs * weights[:, None]) / 4 + penalty)
    params, step = np.zeros(inputs.shape[1]), np.inf
    while np.abs(step).max() > 1e-10:
        step = inverse_bound @ (
            inputs.T @ (weights * (sigmoid(inputs @ params) - labels))
            + penalty @ params
        )
        params -= step
    return params


def logistic_scores(features: np.ndarray, params: np.ndarray) -> np.ndarray:
    return sigmoid(features @ params[:-1] + params[-1])


def find_leaf(tree: list[dict], vector: np.ndarray) -> int:
    node = 0
    while tree[node]["leaf"] is None:
        node = tree[node][
            (
                "low"
                if vector[tree[node]["feature"]] <= tree[node]["threshold"]
                else "high"
            )
        ]
    return node


def score_saved_model(model: dict, vector: np.ndarray) -> float:
    """Score one scaled feature vector with a model row from the `saved_models` table."""
    if model["layers"]:
        for layer in model["layers"]:
            margin = np.array(layer["weights"]) @ vector + layer["bias"]
            vector = np.maximum(margin, 0)
        return float(sigmoid(margin[0]))
    leaves = [tree[find_leaf(tree, vector)]["leaf"] for tree in model["trees"]]
    return float(
        np.mean(leaves)
        if model["model"] == "random_forest"
        else sigmoid(model["base_margin"] + sum(leaves))
    )


def enumerate_binary_splits(
    features: np.ndarray, rows: np.ndarray, min_leaf_size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """List all single-feature threshold splits of `rows` with at least `min_leaf_size` rows on each side."""
    masks = (
        column <= threshold
        for column in features[rows].T
        for threshold in np.unique(column)
    )
    return [
        (rows[mask], rows[~mask])
        for mask in masks
        if min_leaf_size <= mask.sum() <= len(rows) - min_leaf_size
    ]


def nearest_neighbors(
    ids: np.ndarray, points: np.ndarray, k: int
) -> dict[int, list[tuple[int, float]]]:
    """Map each id to its `k` nearest neighbors, excluding itself, as (id, distance) pairs."""
    knn = {}
    for row_id, point in zip(ids.tolist(), points, strict=True):
        distances = np.linalg.norm(points - point, axis=1)
        order = np.lexsort((ids, distances.round(9)))
        knn[row_id] = [
            (int(ids[i]), float(distances[i])) for i in order[ids[order] != row_id][:k]
        ]
    return knn


def fuzzy_weights(
    knn: dict[int, list[tuple[int, float]]], num_neighbors: int
) -> dict[tuple[int, int], float]:
    weights = {}
    for row_id, neighbors in knn.items():
        distances = np.array([distance for _, distance in neighbors])
        excess = np.maximum(distances - min(distances[distances > 0], default=0), 0)
        low = max(0.001 * distances.sum() / num_neighbors, 1e-12)
        high = 1e6
        for _ in range(80 if len(neighbors) > math.log2(num_neighbors) else 0):
            mid = (low + high) / 2
            low, high = (
                (low, mid)
                if np.exp(-excess / mid).sum() > math.log2(num_neighbors)
                else (mid, high)
            )
        for (neighbor_id, _), strength in zip(
            neighbors, np.exp(-excess / low), strict=True
        ):
            edge = min(row_id, neighbor_id), max(row_id, neighbor_id)
            weights[edge] = 1 - (1 - weights.get(edge, 0)) * (1 - strength)
    return weights
