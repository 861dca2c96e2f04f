"""Shared classifier training utilities: holdout split, bounded sampling and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from kitchenstars.workspace import materialized

NUM_FOLDS = 5
LBFGS_HISTORY_SIZE = 8


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null key are always held out."""
    return coalesce(crc32(col(key).cast("string")) % NUM_FOLDS == 0, lit(True))


def sample_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_characters: int
) -> pa.Table:
    """Collect a deterministic stratified sample of labeled texts that fits on the driver.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Both limits are
    split evenly across labels. Texts are never truncated; any longer than a fifth of their label's
    character budget are excluded. The result has ``text``, ``label`` and ``label_rows``, the total
    number of documents with that label. Duplicate rows count once.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    valid_labels = (
        labels.select("doc_id", "label", sample_key.alias("draw")).dropna().distinct()
    )
    with materialized(valid_labels) as valid_labels:
        label_counts = valid_labels.groupBy("label").agg(count("*").alias("label_rows"))
        num_labels = max(label_counts.count(), 1)
        if num_labels > max_rows:
            raise ValueError(
                f"{num_labels} labels need a sample of more than {max_rows} rows"
            )
        rows_per_label = max_rows // num_labels
        chars_per_label = max_characters // num_labels
        # Prefilter to rank fewer rows: each label's lowest sample keys fall well below this cutoff.
        is_candidate = col("draw") * col("label_rows") <= 2 * rows_per_label + 50
        candidates = valid_labels.join(broadcast(label_counts), "label").filter(
            is_candidate
        )
        texts = (
            documents.select("doc_id", make_valid_utf8("text").alias("text"))
            .join(broadcast(candidates), "doc_id")
            .filter(length("text") <= chars_per_label // 5)
        )
        with materialized(texts.distinct()) as texts:
            return _limit_sample(texts, rows_per_label, chars_per_label)


def _limit_sample(
    texts: DataFrame, rows_per_label: int, chars_per_label: int
) -> pa.Table:
    """Collect each label's texts in ascending ``draw`` order, up to the row and character limits."""
    texts = texts.withColumn("key", xxhash64("doc_id", "label", "text"))
    window = Window.partitionBy("label").orderBy("draw", "key")
    within_limits = (row_number().over(window) <= rows_per_label) & (
        F.sum("size").over(window) <= chars_per_label
    )
    flagged_keys = texts.withColumn("size", length("text")).select(
        "key", within_limits.alias("fits")
    )
    sample = texts.join(broadcast(flagged_keys.filter("fits")), "key").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("label", "draw", "key")])
    return sample.select(["text", "label", "label_rows"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS. It must return the loss and gradient for given parameters."""
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = _descent_direction(gradient, history)
        while (expected_decrease := -gradient @ step) > 1e-7 * abs(loss) + 1e-12:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 3
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
