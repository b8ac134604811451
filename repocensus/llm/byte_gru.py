"""NumPy training and inference for a bidirectional GRU that classifies each byte.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014), with the reset
gate applied after the recurrent product. Arrays have shape (time, direction, unit, window), so each time step
processes both directions and many windows in a few operations on contiguous memory.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256


class Network(NamedTuple):
    embedding: np.ndarray
    """Embedding table, shape (symbol, feature). Symbols are the byte values and ``PADDING``."""
    entering: np.ndarray
    """Input weights for the update gate, reset gate and candidate state, shape (direction, 3 * unit, feature)."""
    recurrent: np.ndarray
    """Recurrent weights, shape (direction, 3 * unit, unit)."""
    leaving: np.ndarray
    """Output weights, shape (direction, label, unit)."""
    prior: np.ndarray
    """Output bias, shape (label, 1)."""


def init_network(
    num_labels: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Network:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return Network(
        embedding=init_weights(PADDING + 1, embedding_dim),
        entering=init_weights(2, 3 * hidden_size, embedding_dim),
        recurrent=init_weights(2, 3 * hidden_size, hidden_size),
        leaving=init_weights(2, num_labels, hidden_size),
        prior=np.zeros((num_labels, 1), np.float32),
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def predict_probabilities(
    network: Network, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Map (time, window) symbols to (time, label, window) probabilities, saving backprop activations in ``cache``."""
    _, num_labels, hidden_size = network.leaving.shape
    state = np.zeros((2, hidden_size, symbols.shape[1]), network.prior.dtype)
    scores = np.empty((len(symbols), 2, num_labels, symbols.shape[1]), state.dtype)
    for step, step_symbols in enumerate(_stack_bidirectional(symbols)):
        features = network.embedding.take(step_symbols, axis=0)
        input_proj = network.entering @ features.swapaxes(1, 2)
        hidden_proj = network.recurrent @ state
        # Compute the sigmoid via tanh, which is much faster in NumPy than exp and a division.
        gates = input_proj[:, : 2 * hidden_size]
        gates += hidden_proj[:, : 2 * hidden_size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        hidden_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = reset * hidden_proj
        candidate += input_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= update
        state += candidate
        np.matmul(network.leaving, state, out=scores[step])
        if cache is not None:
            cache.append(
                (features, prev_state, update, reset, hidden_proj, candidate, state)
            )

    logits = scores[:, 0] + scores[::-1, 1]
    logits += network.prior
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def compute_gradient(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean per-byte cross-entropy loss using backpropagation through time."""
    cache = []
    d_logits = predict_probabilities(network, symbols, cache)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    is_byte = symbols != PADDING
    d_logits *= (is_byte / max(is_byte.sum(), 1)).astype(d_logits.dtype)[:, None]

    d_embedding, d_w_input, d_w_recurrent, d_w_output, _ = (
        np.zeros_like(weights) for weights in network
    )
    d_state, d_features = 0, []
    for d_scores, activations in zip(
        _stack_bidirectional(d_logits)[::-1], reversed(cache)
    ):
        features, prev_state, update, reset, hidden_proj, candidate, state = activations
        d_state = d_state + network.leaving.swapaxes(1, 2) @ d_scores
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_w_output += d_scores @ state.swapaxes(1, 2)
        d_w_input += d_input_proj @ features
        d_w_recurrent += d_hidden_proj @ prev_state.swapaxes(1, 2)
        d_features.append(network.entering.swapaxes(1, 2) @ d_input_proj)
        d_state = d_state * update + network.recurrent.swapaxes(1, 2) @ d_hidden_proj

    flat_symbols = _stack_bidirectional(symbols)[::-1].ravel()
    d_features = np.stack(d_features)
    for feature in range(d_embedding.shape[1]):
        d_embedding[:, feature] = np.bincount(
            flat_symbols, d_features[:, :, feature].ravel(), len(d_embedding)
        )
    return Network(
        d_embedding,
        d_w_input,
        d_w_recurrent,
        d_w_output,
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    lr: float = 0.03,
) -> None:
    """Train the network in place using Adam, with gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, num_steps + 1), batches):
        grads = compute_gradient(network, symbols, labels)
        norm = max(1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5)
        step_size = (
            lr
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * (np.square(grad / norm) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
