"""A small character-level CNN over a string and its surrounding context.

Characters are embedded, convolved, then max- and mean-pooled over each of three segments: the left
context, the string and the right context. A hidden layer then produces a single logit. Examples are
concatenated into one array, so variable-length strings need neither truncation nor padding to a
common length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kitchenstars.llm.characters import to_code_points
from kitchenstars.llm.training import sigmoid

Example = tuple[str, str, str]
Weights = dict[str, np.ndarray]

VOCAB_SIZE = 128
NUM_SEGMENTS = 3
EMBEDDING_DIM = 12
KERNEL_SIZE = 5
NUM_FILTERS = 32
HIDDEN_DIM = 24
BATCH_SIZE = 32
MAX_CHUNK_LENGTH = 1000
# Prevents the convolution kernel from reading the text of adjacent examples.
PADDING = "\0" * (KERNEL_SIZE // 2)


def init_weights(rng: np.random.Generator) -> Weights:
    """Create weights with He initialization to avoid vanishing or exploding activations."""

    def he_normal(rows: int, columns: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, np.sqrt(2 / fan_in), (rows, columns)).astype(np.float32)

    return {
        "symbol": he_normal(VOCAB_SIZE, EMBEDDING_DIM, EMBEDDING_DIM),
        "part": he_normal(NUM_SEGMENTS, EMBEDDING_DIM, EMBEDDING_DIM),
        "filter": he_normal(
            EMBEDDING_DIM * KERNEL_SIZE, NUM_FILTERS, EMBEDDING_DIM * KERNEL_SIZE
        ),
        "hidden": he_normal(
            2 * NUM_SEGMENTS * NUM_FILTERS, HIDDEN_DIM, 2 * NUM_SEGMENTS * NUM_FILTERS
        ),
        "hidden_bias": np.zeros(HIDDEN_DIM, np.float32),
        "output": he_normal(HIDDEN_DIM, 1, HIDDEN_DIM)[:, 0],
    }


def forward(
    weights: Weights, examples: Sequence[Example]
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return the logits and a function that backpropagates their gradient to the weights."""
    segments = [
        (PADDING + before, value or "\0", after + PADDING)
        for before, value, after in examples
    ]
    code_points, offsets = to_code_points(
        [segment for example in segments for segment in example]
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    char_ids = np.minimum(code_points, VOCAB_SIZE - 1)
    segment_ids = np.repeat(np.arange(len(lengths)) % NUM_SEGMENTS, lengths)

    embedded = weights["symbol"][char_ids] + weights["part"][segment_ids]
    padded = np.pad(
        embedded, ((KERNEL_SIZE // 2, KERNEL_SIZE // 2), (0, 0)), mode="wrap"
    )
    windows = sliding_window_view(padded, KERNEL_SIZE, axis=0).reshape(
        len(code_points), -1
    )
    conv_out = np.maximum(windows @ weights["filter"], 0)
    sizes = lengths.astype(conv_out.dtype)[:, None]
    maxima = np.maximum.reduceat(conv_out, starts)
    means = np.add.reduceat(conv_out, starts) / sizes
    pooled = np.hstack([maxima, means]).reshape(len(examples), -1)
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(grad_logits: np.ndarray) -> Weights:
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_max, grad_mean = np.hsplit(
            (grad_hidden @ weights["hidden"].T).reshape(len(starts), -1), 2
        )
        is_max = conv_out == maxima.repeat(lengths, axis=0)
        grad_max = grad_max / np.add.reduceat(is_max, starts, dtype=conv_out.dtype)
        grad_conv = is_max * grad_max.repeat(lengths, 0) + (grad_mean / sizes).repeat(
            lengths, 0
        )
        grad_conv *= conv_out > 0
        grad_windows = (grad_conv @ weights["filter"].T).reshape(
            -1, EMBEDDING_DIM, KERNEL_SIZE
        )
        grad_embedded = sum(
            np.roll(grad_windows[..., k], k - KERNEL_SIZE // 2, 0)
            for k in range(KERNEL_SIZE)
        )
        return {
            "symbol": np.eye(VOCAB_SIZE, dtype=conv_out.dtype)[char_ids].T
            @ grad_embedded,
            "part": np.eye(NUM_SEGMENTS, dtype=conv_out.dtype)[segment_ids].T
            @ grad_embedded,
            "filter": windows.T @ grad_conv,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
        }

    return hidden @ weights["output"], backward


def predict_logits(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    """Predict one logit per example. Long strings are chunked and take the maximum chunk logit."""
    chunk_rows, chunks = [], []
    for row, (before, value, after) in enumerate(examples):
        for start in range(0, len(value) or 1, MAX_CHUNK_LENGTH):
            chunk_rows.append(row)
            chunks.append((before, value[start : start + MAX_CHUNK_LENGTH], after))
    max_logits = np.full(len(examples), -np.inf)
    for start in range(0, len(chunks), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        np.maximum.at(max_logits, chunk_rows[batch], forward(weights, chunks[batch])[0])
    return max_logits


def fit(
    examples: Sequence[Example],
    labels: np.ndarray,
    epochs: int = 3,
    learning_rate: float = 0.01,
) -> Weights:
    """Minimize the logistic loss with Adam, using a fixed seed and linear learning rate decay to 0."""
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(array) for name, array in weights.items()} for _ in "12"
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(order), BATCH_SIZE), 1):
        rows = order[start : start + BATCH_SIZE]
        logits, backward = forward(weights, [examples[row] for row in rows])
        step_size = (
            learning_rate
            * (1 - start / len(order))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in backward(
            (sigmoid(logits) - labels[rows]) / BATCH_SIZE
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return weights
