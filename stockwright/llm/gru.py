"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a text.

Implements Cho et al. (2014) in NumPy, trained with backpropagation through time and Adam. Texts are
split into fixed-width windows so that a thousand can be batched into one matrix multiplication.
Both directions are also computed together: arrays have axes (gate, direction, window, unit), where
the gates are reset, update and candidate.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from stockwright.llm.words import lengths_to_offsets

WINDOW_BYTES = 96

# Token that pads the last window of a text.
PADDING = 256
_VOCAB_SIZE = 257

# Windows per batch, chosen so that the hidden states fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.03

# Model parameters, keyed by ``embedding``, ``recurrent``, ``output`` and ``bias``.
Weights = dict[str, np.ndarray]


class _Step(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    carried: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_weights(units: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Return small random weights. Padding saturates the update gate, preserving the state."""
    embedding = rng.normal(0, 0.1, (3, 2, _VOCAB_SIZE, units))
    embedding[1] += 1
    embedding[1, :, PADDING] = 1000
    weights = {
        "embedding": embedding.reshape(3, -1, units),
        "recurrent": rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units)),
        "output": rng.normal(0, 1 / np.sqrt(units), (2, units, n_classes)),
        "bias": np.zeros(n_classes),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded byte window per row, and the row offsets of the texts."""
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(np.maximum(-(-lengths // WINDOW_BYTES), 1))
    tokens = np.full(offsets[-1] * WINDOW_BYTES, PADDING, np.int16)
    for text, start in zip(texts, (offsets * WINDOW_BYTES).tolist()):
        tokens[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return tokens.reshape(-1, WINDOW_BYTES), offsets


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding lookup indices, with axes (step, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _forward_steps(weights: Weights, windows: np.ndarray) -> Iterator[_Step]:
    embedding = weights["embedding"]
    recurrent = weights["recurrent"]
    state = np.zeros((2, len(windows), embedding.shape[-1]), embedding.dtype)
    for indices in _embedding_indices(windows):
        input_proj = embedding.take(indices, axis=1)
        hidden_proj = state @ recurrent
        # Equivalent to sigmoid(2x), but cheaper to compute with tanh.
        reset, update = np.tanh(input_proj[:2] + hidden_proj[:2]) * 0.5 + 0.5
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _Step(prev_state, reset, update, hidden_proj[2], candidate, state)


def _output_probabilities(
    weights: Weights, windows: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Return softmax probabilities with axes (position, class, window); 0 at padded positions."""
    direction_logits = weights["output"].mT @ states.mT
    logits = (
        direction_logits[:, 0] + direction_logits[::-1, 1] + weights["bias"][:, None]
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows.T != PADDING) / exp_logits.sum(axis=1))[:, None]


def position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each byte, with axes (position, class, window)."""
    return _output_probabilities(
        weights,
        windows,
        np.stack([step.after for step in _forward_steps(weights, windows)]),
    )


def pooled_probabilities(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's class probabilities, averaged over its bytes; 0 for an empty text."""
    windows, offsets = split_into_windows(texts)
    window_sums = [
        position_probabilities(weights, windows[start : start + _INFERENCE_BATCH_SIZE])
        .sum(axis=0)
        .T
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE)
    ]
    text_sums = np.add.reduceat(np.concatenate(window_sums, dtype=float), offsets[:-1])
    return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 0.5)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy, giving each byte its window's label."""
    steps = list(_forward_steps(weights, windows))
    states = np.stack([step.after for step in steps])
    valid_mask = windows.T != PADDING
    grad_logits = _output_probabilities(weights, windows, states)
    grad_logits[:, labels, np.arange(len(windows))] -= valid_mask
    grad_logits /= valid_mask.sum()
    grad_step_logits = np.stack([grad_logits.mT, grad_logits.mT[::-1]], axis=1)
    grad_from_output = grad_step_logits @ weights["output"].mT

    grad_input_proj = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
    grad_recurrent = np.zeros_like(weights["recurrent"])
    grad_state = np.zeros_like(states[0])
    for t, step in reversed(list(enumerate(steps))):
        grad_state += grad_from_output[t]
        grad_candidate_out = grad_state * (1 - step.update)
        grad_candidate = grad_candidate_out * (1 - step.candidate**2)
        grad_update = (
            grad_candidate_out * (step.before - step.candidate) * 2 * step.update
        )
        grad_through_reset = grad_candidate * step.reset
        grad_reset = grad_through_reset * step.carried * 2 * (1 - step.reset)
        grad_input_proj[t] = grad_reset, grad_update, grad_candidate
        grad_hidden_proj = np.array([grad_reset, grad_update, grad_through_reset])
        grad_recurrent += step.before.mT @ grad_hidden_proj
        grad_state = grad_state * step.update + (
            grad_hidden_proj @ weights["recurrent"].mT
        ).sum(axis=0)

    indices = _embedding_indices(windows).ravel()
    grad_embedding = [
        [np.bincount(indices, unit.ravel(), 2 * _VOCAB_SIZE) for unit in gate]
        for gate in grad_input_proj.transpose(1, 4, 0, 2, 3)
    ]
    return {
        "embedding": np.array(grad_embedding, states.dtype).mT,
        "recurrent": grad_recurrent,
        "output": (states.mT @ grad_step_logits).sum(axis=0),
        "bias": grad_logits.sum(axis=(0, 2)),
    }


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> Weights:
    """Train on windows with zero-based labels, using Adam with a learning rate that decays to 0."""
    rng = np.random.default_rng(seed)
    weights = init_weights(units, labels.max() + 1, rng)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_TRAIN_BATCH_SIZE)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for name, gradient in compute_gradients(
            weights, windows[batch], labels[batch]
        ).items():
            gradient = gradient / max(1, np.linalg.norm(gradient))
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            weights[name] -= learning_rate * first_moments[name] / (1 - 0.9**step) / rms
    return weights
