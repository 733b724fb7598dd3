"""A bidirectional GRU that classifies every byte of a window.

The input is a token array of shape (position, window). A token is a byte, or `PAD_TOKEN` past the
end of a text. Both directions are computed together, along an extra axis of each array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PAD_TOKEN = 256
_VOCAB_SIZE = 257


class ByteGru(NamedTuple):
    """Model weights. Gate order is reset, update, candidate; the first two use (1 + tanh) / 2."""

    inputs: np.ndarray
    """Shape (gate, token, unit), with the forward vocabulary followed by the backward one."""
    recurrent: np.ndarray
    """Shape (gate, direction, unit, unit)."""
    outputs: np.ndarray
    """Shape (direction, class, unit)."""
    bias: np.ndarray
    """Shape (class, 1)."""

    @classmethod
    def random(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Vary the update gate bias so that units start with different memory timescales.
        inputs[1] += np.linspace(-1.5, 0.5, hidden_size)
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 0.5 / hidden_size**0.5, (2, num_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((num_classes, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with 0 at padding."""
        return self._read_out(self._run(_bidirectional_inputs(windows)), windows)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
        tokens, cache = _bidirectional_inputs(windows), []
        states = self._run(tokens, cache)
        is_byte = windows != PAD_TOKEN
        d_logits = self._read_out(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= is_byte
        d_logits /= max(np.count_nonzero(is_byte), 1)
        d_directional_logits = np.stack((d_logits, d_logits[::-1]), axis=1)
        d_states = d_directional_logits.swapaxes(-1, -2) @ self.outputs

        d_inputs = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_carry = 0
        recurrent_t = np.ascontiguousarray(self.recurrent.swapaxes(-1, -2))
        for position in reversed(range(len(windows))):
            (reset, update, candidate), gated_proj = cache[position]
            prev_state = states[position]
            d_gates = d_inputs[position]
            d_state = d_states[position] + d_carry
            d_gates[2] = d_state * update * (1 - candidate * candidate)
            d_gates[1] = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_gates[0] = d_gates[2] * gated_proj * 2 * (1 - reset)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(-1, -2) @ d_hidden_proj
            d_carry = d_state * (1 - update) + (d_hidden_proj @ recurrent_t).sum(axis=0)

        d_embeddings = [
            [
                np.bincount(tokens.ravel(), unit.ravel(), 2 * _VOCAB_SIZE)
                for unit in gate
            ]
            for gate in d_inputs.transpose(1, 4, 0, 2, 3)
        ]
        return ByteGru(
            np.array(d_embeddings, states.dtype).swapaxes(1, 2),
            d_recurrent,
            (d_directional_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(self, tokens: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass, returning the initial zero state and the state after each token.

        The result has shape (position, direction, window, unit).
        """
        shape = (len(tokens) + 1, *tokens.shape[1:], self.inputs.shape[-1])
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0
        for token, prev_state, next_state in zip(tokens, states, states[1:]):
            gates = self.inputs.take(token, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (reset, update, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            hidden_proj[2] *= reset
            candidate += hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= update
            next_state += prev_state
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        directional_logits = self.outputs @ states[1:].swapaxes(-1, -2)
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PAD_TOKEN) / exp_logits.sum(axis=1))[:, None]


def train(
    model: ByteGru,
    windows: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 48,
    learning_rate: float = 0.04,
) -> None:
    """Train the model in place with Adam, randomly truncating windows to simulate short texts."""
    first_moments = [np.zeros_like(weights) for weights in model]
    second_moments = [np.zeros_like(weights) for weights in model]
    positions = np.arange(len(windows))[:, None]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        lengths = rng.integers(1, 3 * len(windows), batch_size)
        batch = np.where(positions < lengths, windows[:, batch_indices], PAD_TOKEN)
        step_size = learning_rate * (1 - step / (num_steps + 1))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        grads = model.gradient(batch, labels[batch_indices])
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    return np.stack((windows, windows[::-1] + _VOCAB_SIZE), axis=1).astype(np.intp)
