"""Detect and redact secrets using regex rules, plus a character-level CNN for cases they miss."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    right,
    row_number,
    when,
    xxhash64,
)

from kitchenstars.llm import char_cnn
from kitchenstars.llm.secret_rules import (
    BASE_RULES,
    CANDIDATE_RULES,
    CONTEXT_CHARS,
    Finding,
    find_all,
)
from kitchenstars.llm.tasks import map_texts, ship_library, sanitize_text
from kitchenstars.llm.training import is_held_out, minimize, sigmoid
from kitchenstars.workspace import materialized

MASK = "[REDACTED]"
SPANS_DDL = "array<struct<kind: string, start: long, end: long, probability: double>>"
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
# Bin width and clipping bound for the histogram of held-out logits.
LOGIT_STEP = 0.05
LOGIT_RANGE = 50


@dataclass(frozen=True)
class SecretModel:
    """CNN weights, Platt scaling parameters and the probability threshold for each finding kind."""

    weights: char_cnn.Weights
    slope: float
    intercept: float
    thresholds: dict[str, float]


def train_secret_model(
    findings: DataFrame, recall: float = 0.98, max_rows: int = 6000
) -> SecretModel:
    """Train on findings with ``kind``, ``before``, ``value``, ``after`` and the label ``secret``.

    20% of the values are held out. The CNN is trained on a random sample of at most ``max_rows``
    remaining rows, up to half per label, with values of at most 1000 characters. Platt scaling and
    the thresholds are then fitted on all held-out findings: each kind's threshold starts at 0.5 and
    is lowered as needed to reach the target ``recall``. Findings are deduplicated, null strings are
    treated as empty, and unlabelled rows are ignored.
    """
    text_cols = {name: sanitize_text(name) for name in ("before", "value", "after")}
    findings = findings.withColumns(text_cols).select(
        when(col("kind").isin(*CANDIDATE_RULES), col("kind")).alias("kind"),
        right("before", lit(CONTEXT_CHARS)).alias("before"),
        "value",
        left("after", lit(CONTEXT_CHARS)).alias("after"),
        col("secret").cast("boolean"),
    )
    with materialized(findings.dropna(subset="secret").distinct()) as findings:
        sample_window = Window.partitionBy("secret").orderBy("draw")
        sample = (
            findings.filter(~is_held_out("value"))
            .filter(length("value") <= char_cnn.MAX_CHUNK_LENGTH)
            .withColumn("draw", xxhash64(*findings.columns))
            .withColumn("place", row_number().over(sample_window))
            .filter(col("place") <= max_rows // 2)
            .toArrow()
            .sort_by("draw")
        )
        weights = char_cnn.fit(_to_examples(sample), sample["secret"].to_numpy())
        histogram = _logit_histogram(findings.filter(is_held_out("value")), weights)

    kinds, is_secret, logits, counts = (
        column.to_numpy() for column in histogram.columns
    )
    slope, intercept = _fit_platt_scaling(logits, is_secret, counts)
    probabilities = sigmoid(slope * logits + intercept)
    thresholds = dict.fromkeys(BASE_RULES, 0.0)
    for kind in CANDIDATE_RULES:
        positive_counts = counts * (is_secret & (kinds == kind))
        below_target_recall = (
            np.cumsum(positive_counts) > (1 - recall) * positive_counts.sum()
        )
        thresholds[kind] = float(probabilities[below_target_recall].min(initial=0.5))
    return SecretModel(weights, slope, intercept, thresholds)


def with_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column listing the secrets detected in ``text``.

    Each entry has ``kind``, ``start``, ``end`` and ``probability``. Spans are 0-based,
    end-exclusive character offsets, sorted by start and then by rule order. An assignment's span
    runs from its keyword to the end of its value. Base rule findings are always included;
    candidates must reach their threshold. Null or empty texts have no findings, and long texts are
    scanned in full.

    All rows, including duplicates, and all other columns are preserved. An existing ``secrets``
    column is overwritten. No shuffle is required.
    """
    return documents.withColumn(
        "secrets", map_texts(documents.sparkSession, _scan, model, SPANS_DDL)
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans.

    All rows are preserved. Texts without secrets, including nulls, and all other columns are
    unchanged. Runtime is linear in text length regardless of the number of secrets. For
    assignments, only the value is masked.
    """
    redacted = map_texts(documents.sparkSession, _redact, (model, mask), "string")
    return documents.withColumn("text", coalesce(redacted, "text"))


def _scan(model: SecretModel, texts: pa.Array) -> pa.Array:
    spans = [
        [
            (finding.kind, finding.start, finding.end, probability)
            for finding, probability in secrets
        ]
        for secrets in _detect_secrets(model, texts)
    ]
    return pa.array(spans, pa.list_(SPAN_TYPE))


def _redact(settings: tuple[SecretModel, str], texts: pa.Array) -> pa.Array:
    """Redact a batch of texts, returning null for those without secrets."""
    model, mask = settings
    value_spans = (
        [finding.value_span for finding, _ in secrets]
        for secrets in _detect_secrets(model, texts)
    )
    pairs = zip(texts, value_spans)
    masked = [
        _mask_spans(text.as_py(), spans, mask) if spans else None
        for text, spans in pairs
    ]
    return pa.array(masked, pa.string())


def _mask_spans(text: str, spans: list[slice], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span.start, span.stop) for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])


def _detect_secrets(
    model: SecretModel, texts: pa.Array
) -> list[list[tuple[Finding, float]]]:
    matches = [
        (row, finding)
        for row, findings in enumerate(find_all(texts))
        for finding in findings
    ]
    logits = char_cnn.predict_logits(
        model.weights,
        [(finding.before, finding.value, finding.after) for _, finding in matches],
    )
    secrets: list[list[tuple[Finding, float]]] = [[] for _ in range(len(texts))]
    for (row, finding), probability in zip(
        matches, sigmoid(model.slope * logits + model.intercept)
    ):
        if probability >= model.thresholds[finding.kind]:
            secrets[row].append((finding, probability))
    return secrets


def _to_examples(findings: pa.Table | pa.RecordBatch) -> list[char_cnn.Example]:
    return list(
        zip(*(findings[name].to_pylist() for name in ("before", "value", "after")))
    )


def _logit_histogram(findings: DataFrame, weights: char_cnn.Weights) -> pa.Table:
    """Return a bounded histogram of ``count`` by ``kind``, ``secret`` and ascending ``logit``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = char_cnn.predict_logits(weights, _to_examples(batch)).clip(
                -LOGIT_RANGE, LOGIT_RANGE
            )
            binned_logits = pa.array(np.floor(logits / LOGIT_STEP) * LOGIT_STEP)
            yield batch.select(["kind", "secret"]).append_column("logit", binned_logits)

    ship_library(findings.sparkSession)
    scored = findings.mapInArrow(
        score_batches, "kind string, secret boolean, logit double"
    )
    counts = scored.groupBy(*scored.columns).count().toArrow()
    return counts.sort_by([(name, "ascending") for name in ("logit", "kind", "secret")])


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps both finite."""
    num_positive = counts[is_secret].sum()
    num_negative = counts[~is_secret].sum()
    targets = np.where(
        is_secret, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled = inputs @ params
        loss = counts @ (np.logaddexp(0, scaled) - targets * scaled)
        return loss, (counts * (sigmoid(scaled) - targets)) @ inputs

    return tuple(minimize(objective, np.array([1.0, 0.0]), steps=100).tolist())
