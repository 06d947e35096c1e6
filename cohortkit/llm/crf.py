"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """A CRF that scores a label sequence as the sum of its emission and transition scores.

    Each position labelled 1 adds `features @ weights`, and each transition from a to b adds `transitions[a, b]`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded labels of each sequence delimited by `offsets`. Ties resolve to 1."""
        scores = (features @ self.weights).tolist()
        labels = [
            label
            for start, end in pairwise(offsets)
            for label in self._viterbi(scores[start:end])
        ]
        return np.array(labels, bool)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> LinearChainCRF:
        """Compute gradients of the mean negative log-likelihood per position with the forward-backward algorithm.

        Inputs are time-major: indexed by position, then by sequence.
        """
        emissions = (features @ self.weights)[..., None] * np.arange(2)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step in range(1, len(labels)):
            forward[step] += np.logaddexp.reduce(
                forward[step - 1, :, :, None] + self.transitions, axis=1
            )
            next_scores = (emissions[-step] + backward[-step])[:, None]
            backward[-step - 1] = np.logaddexp.reduce(
                next_scores + self.transitions, axis=2
            )
        forward -= np.logaddexp.reduce(forward[-1], axis=1, keepdims=True)
        expected = np.exp(
            forward[:-1, :, :, None]
            + self.transitions
            + (emissions + backward)[1:, :, None]
        )
        observed = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        ).reshape(2, 2)
        weight_grad = np.tensordot(
            np.exp(forward + backward)[..., 1] - labels, features, 2
        )
        return LinearChainCRF(
            weight_grad / labels.size,
            (expected.sum(axis=(0, 1)) - observed) / labels.size,
        )

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        path = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]
