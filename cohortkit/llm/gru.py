"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labeling.

The input is a time-major matrix of byte values, with one row per position and one column per sequence, so each
recurrent step takes only a few vectorized operations. The activation function is softsign, which NumPy computes
several times faster than tanh.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Token that pads a sequence past the end of its text.
PADDING = 256
# Indexes into the leading axis of a direction's weights: update gate, reset gate and candidate state.
UPDATE, RESET, CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class ByteTagger(NamedTuple):
    """GRU weights for both directions. Gradients use the same structure."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label

    @classmethod
    def random(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> ByteTagger:
        shapes = (
            (2, 3, PADDING + 1, units),
            (2, 3, units, units),
            (2, num_labels, units),
            num_labels,
        )
        scales = (0.1, units**-0.5, units**-0.5, 0.0)
        return cls(
            *(
                rng.normal(0, *init_args).astype(np.float32)
                for init_args in zip(scales, shapes, strict=True)
            )
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (label, position, sequence), with zeros at padded positions."""
        states = [
            _forward_pass(self.inputs[d], self.recurrent[d], tokens, order)
            for d, order in enumerate(_DIRECTIONS)
        ]
        return self._label(states, tokens)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> ByteTagger:
        """Backpropagate the mean per-position cross-entropy through time, given one label per sequence."""
        tapes = ([], [])
        states = [
            _forward_pass(
                self.inputs[d], self.recurrent[d], tokens, _DIRECTIONS[d], tapes[d]
            )
            for d in range(2)
        ]
        valid_mask = tokens != PADDING
        grad_logits = self._label(states, tokens)
        grad_logits[labels, :, np.arange(len(labels))] -= valid_mask.T
        grad_logits /= valid_mask.sum()
        direction_grads = []
        for d, order in enumerate(_DIRECTIONS):
            grad_states = np.tensordot(grad_logits, self.outputs[d], (0, 0))
            grad_inputs, grad_recurrent = _backward_pass(
                self.recurrent[d], tokens[order], grad_states[order], tapes[d]
            )
            direction_grads.append(
                (grad_inputs, grad_recurrent, np.tensordot(grad_logits, states[d], 2))
            )
        return ByteTagger(
            *map(np.stack, zip(*direction_grads, strict=True)),
            grad_logits.sum(axis=(1, 2)),
        )

    def _label(self, states: list[np.ndarray], tokens: np.ndarray) -> np.ndarray:
        forward, backward = (hidden.reshape(tokens.size, -1).T for hidden in states)
        logits = (
            self.outputs[0] @ forward + self.outputs[1] @ backward + self.bias[:, None]
        )
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs *= (tokens.ravel() != PADDING) / probs.sum(axis=0)
        return probs.reshape(-1, *tokens.shape)


def _forward_pass(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    tokens: np.ndarray,
    order: slice,
    tape: list | None = None,
) -> np.ndarray:
    """Compute each position's hidden state in the given order, saving activations to `tape` for `_backward_pass`."""
    states = np.empty((*tokens.shape, recurrent_weights.shape[-1]), input_weights.dtype)
    state = np.zeros_like(states[0])
    for step_tokens, next_state in zip(tokens[order], states[order], strict=True):
        input_proj = input_weights.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent_weights
        gates = _softsign(input_proj[:CANDIDATE] + hidden_proj[:CANDIDATE])
        gates += 1
        gates *= 0.5
        candidate = _softsign(
            input_proj[CANDIDATE] + gates[RESET] * hidden_proj[CANDIDATE]
        )
        if tape is not None:
            tape.append((state, gates, hidden_proj[CANDIDATE], candidate))
        state = np.add(candidate, gates[UPDATE] * (state - candidate), out=next_state)
    return states


def _backward_pass(
    recurrent_weights: np.ndarray,
    tokens: np.ndarray,
    grad_states: np.ndarray,
    tape: list,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from its hidden state gradients."""
    grad_input_proj = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_from_next = 0
    for position in reversed(range(len(tape))):
        state, (update, reset), hidden_proj, candidate = tape[position]
        grad_state = grad_from_next + grad_states[position]
        grad_step = grad_input_proj[:, position]
        grad_step[CANDIDATE] = (
            grad_state * (1 - update) * _softsign_derivative(candidate)
        )
        grad_step[UPDATE] = (
            grad_state * (state - candidate) * _softsign_derivative(2 * update - 1) / 2
        )
        grad_step[RESET] = (
            grad_step[CANDIDATE] * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
        )
        grad_hidden_proj = np.stack(
            [grad_step[UPDATE], grad_step[RESET], grad_step[CANDIDATE] * reset]
        )
        grad_recurrent += state.T @ grad_hidden_proj
        grad_from_next = grad_state * update + (
            grad_hidden_proj @ recurrent_weights.mT
        ).sum(axis=0)
    grads_by_unit = np.moveaxis(grad_input_proj, -1, 1).reshape(3, -1, tokens.size)
    grad_inputs = [
        [np.bincount(tokens.ravel(), unit, PADDING + 1) for unit in gate]
        for gate in grads_by_unit
    ]
    return np.array(grad_inputs, recurrent_weights.dtype).mT, grad_recurrent


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2
