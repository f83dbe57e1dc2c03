"""Modularity and classic greedy community detection on dense weight matrices."""

import numpy as np


def modularity(weights: np.ndarray, labels) -> float:
    normalized = weights / weights.sum()
    labels = np.asarray(labels)
    strengths = normalized.sum(axis=1)
    return (normalized - np.outer(strengths, strengths))[
        labels[:, None] == labels
    ].sum()


def greedy_communities(weights: np.ndarray) -> np.ndarray:
    """Repeatedly merge the two communities with the largest positive modularity gain."""
    normalized = weights / weights.sum()
    labels = np.arange(len(weights))
    gains = normalized - np.outer(normalized.sum(axis=1), normalized.sum(axis=1))
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
        labels[labels == source] = target
    return labels
