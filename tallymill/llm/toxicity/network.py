"""Forward and backward passes of a bidirectional GRU with attention pooling.

Array axes, where present, are ordered as time step, gate (update, reset, candidate), direction, window and unit.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallymill.llm.learning import scatter_add_rows

# Word ID used to pad short windows.
PADDING = -1

_GATE_MASK_BIAS = 1e4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _flip_backward_direction(sequence: np.ndarray) -> np.ndarray:
    """Reverse the time axis of the backward direction, converting between step order and word order."""
    return np.stack([sequence[:, 0], sequence[::-1, 1]], axis=1)


class Network(NamedTuple):
    """GRU, attention and output weights. Gradients use the same structure."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_key: np.ndarray
    query: np.ndarray
    to_logit: np.ndarray
    logit_bias: np.ndarray

    @classmethod
    def at_random(
        cls, num_inputs: int, units: int, rng: np.random.Generator
    ) -> "Network":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / units**0.5, shape).astype(np.float32)

        gates = (
            init_weights(3, 2, num_inputs, units),
            init_weights(3, 2, units, units),
            np.zeros((3, 2, 1, units), np.float32),
        )
        return cls(
            *gates,
            init_weights(2, units, units),
            init_weights(units),
            init_weights(2, units),
            np.zeros(1, np.float32)
        )

    def _projected(
        self, inputs: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's gate input projections, and the index into them for each step, direction and window.

        The padding row saturates the update gate, so the hidden state passes through unchanged.
        """
        padding = np.zeros_like(self.gate_bias)
        padding[0] = _GATE_MASK_BIAS
        projections = np.concatenate(
            [padding, inputs @ self.from_input + self.gate_bias], axis=2
        )
        indices = (
            np.stack([windows, windows[::-1] + projections.shape[2]], axis=1) - PADDING
        )
        return projections.reshape(3, -1, projections.shape[3]), indices

    def _recur(
        self, projections: np.ndarray, indices: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden states of both directions at each word, appending activations to ``cache`` if given."""
        states = np.empty((*indices.shape, projections.shape[2]), projections.dtype)
        state = np.zeros_like(states[0])
        for step, step_indices in enumerate(indices):
            input_proj = projections.take(step_indices, axis=1)
            hidden_proj = state @ self.from_state
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if cache is not None:
                cache.append((state, update, reset, candidate, hidden_proj[2]))
            state = candidate + update * (state - candidate)
            states[step, 0], states[-1 - step, 1] = state
        return states

    def _attend(
        self, states: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply attention pooling and return the keys, attention weights, per-word logits and per-window logits."""
        keys = np.tanh(states[:, 0] @ self.to_key[0] + states[:, 1] @ self.to_key[1])
        attn_scores = np.where(windows == PADDING, -_GATE_MASK_BIAS, keys @ self.query)
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        word_logits = states[:, 0] @ self.to_logit[0] + states[:, 1] @ self.to_logit[1]
        return (
            keys,
            attn_weights,
            word_logits,
            (attn_weights * word_logits).sum(axis=0) + self.logit_bias,
        )

    def logits(
        self, inputs: np.ndarray, windows: np.ndarray, batch_size: int = 512
    ) -> np.ndarray:
        """Return one logit per column of ``windows``, whose word IDs index the rows of ``inputs``."""
        projections, indices = self._projected(inputs, windows)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, windows.shape[1], batch_size)
        )
        outputs = (
            self._attend(
                self._recur(projections, indices[..., batch]), windows[:, batch]
            )
            for batch in batches
        )
        return np.concatenate([logits for *_, logits in outputs])

    def traced_logits(
        self, inputs: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the ``logits`` and a backward function that maps their gradient to weight and input gradients."""
        projections, indices = self._projected(inputs, windows)
        cache = []
        states = self._recur(projections, indices, cache)
        keys, attn_weights, word_logits, logits = self._attend(states, windows)

        def backward(d_logits: np.ndarray) -> tuple[Network, np.ndarray]:
            d_word_logits = d_logits * attn_weights
            d_attn_scores = d_word_logits * (word_logits - (logits - self.logit_bias))
            d_keys = (d_attn_scores[..., None] * self.query * (1 - keys * keys))[
                :, None
            ]
            d_states = (
                d_keys @ self.to_key.mT
                + d_word_logits[:, None, :, None] * self.to_logit[:, None]
            )
            d_input_proj, d_from_state = self._back_through_time(
                _flip_backward_direction(d_states), cache
            )
            d_projections = [
                scatter_add_rows(
                    gate.reshape(indices.size, -1),
                    indices.ravel(),
                    projections.shape[1],
                )
                for gate in d_input_proj
            ]
            d_words = np.stack(d_projections).reshape(3, 2, len(inputs) + 1, -1)[
                :, :, 1:
            ]
            gradients = Network(
                from_input=inputs.T @ d_words,
                from_state=d_from_state,
                gate_bias=d_words.sum(axis=2, keepdims=True),
                to_key=(states.mT @ d_keys).sum(axis=0),
                query=np.tensordot(d_attn_scores, keys),
                to_logit=np.einsum("tn,tdnu->du", d_word_logits, states),
                logit_bias=d_logits.sum(keepdims=True),
            )
            return gradients, (d_words @ self.from_input.mT).sum(axis=(0, 1))

        return logits, backward

    def _back_through_time(
        self, d_states: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time; return gradients for input projections (by gate and step) and ``from_state``."""
        d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
        d_from_state = 0
        d_state = 0
        for step in reversed(range(len(cache))):
            prev_state, update, reset, candidate, hidden_proj = cache[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.array([d_update, d_reset, d_candidate * reset])
            d_from_state = d_from_state + prev_state.mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.from_state.mT).sum(
                axis=0
            )
        return d_input_proj, d_from_state
