"""Toxicity detection with multiple-instance learning: a document is toxic if any sentence is.

A logistic model over words and word prefixes (stems) scores each sentence, and noisy-OR pools the
scores: ``P(document) = 1 - prod(1 - P(sentence))``. Only document-level labels are required.
A toxic document's gradient flows mostly to its highest-scoring sentences, so the model learns
to locate the offending ones.

Sentence scores do not depend on text length. A sentence's hazard, ``-log(1 - P(sentence))``, is a
shared baseline plus the contribution of its words. A text counts the baseline once and sums all
word contributions, so length alone neither raises its score nor dilutes a toxic sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kitchenstars.llm.characters import (
    SpanHasher,
    character_mask,
    to_code_points,
    letter_mask,
    lowercase_table,
    sizes_to_offsets,
    find_runs,
)
from kitchenstars.llm.tasks import (
    iter_batches,
    map_texts,
    release_memory,
    with_struct_fields,
)
from kitchenstars.llm.training import minimize, sample_texts, sigmoid

SENTENCE_TERMINATORS = ".!?\n。！？"
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
SCORE_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected word and stem features in ascending order, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Sentences:
    """Sentence spans and word features for a batch of texts."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_sentence: np.ndarray
    word_form: np.ndarray
    form_features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        code_points, offsets = to_code_points(
            [text + "\n" for text in texts.to_pylist()]
        )
        starts, ends = find_runs(letter_mask().take(code_points))
        terminator_counts = np.cumsum(
            character_mask(SENTENCE_TERMINATORS).take(code_points), dtype=np.int32
        )[starts]
        is_first_word = np.diff(terminator_counts, prepend=-1) > 0
        is_last_word = np.roll(is_first_word, -1)
        text_idx = np.searchsorted(offsets, starts[is_first_word], side="right") - 1

        hasher = SpanHasher(lowercase_table().take(code_points))
        encoded = pa.array(hasher(starts, ends)).dictionary_encode()
        form_idx = encoded.indices.to_numpy()
        example_idx = np.empty(len(encoded.dictionary), np.int64)
        example_idx[form_idx] = np.arange(len(form_idx))
        form_starts = starts[example_idx, None]
        form_ends = ends[example_idx, None]
        stem_ends = form_starts + STEM_LENGTHS
        stems = np.where(
            stem_ends <= form_ends,
            hasher(form_starts, np.minimum(stem_ends, form_ends)),
            0,
        )
        features = np.column_stack([~encoded.dictionary.to_numpy(), stems])
        spans = (
            starts[is_first_word] - offsets[text_idx],
            ends[is_last_word] - offsets[text_idx],
        )
        return cls(text_idx, *spans, np.cumsum(is_first_word) - 1, form_idx, features)

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of ``features``."""
        matches = pc.index_in(self.form_features.ravel(), pa.array(features)).fill_null(
            -1
        )
        feature_idx = matches.to_numpy().reshape(self.form_features.shape)
        matched_words = np.flatnonzero((feature_idx >= 0).any(axis=1)[self.word_form])
        feature_idx = feature_idx[self.word_form[matched_words]]
        match_idx, _ = np.nonzero(feature_idx >= 0)
        return (
            self.word_sentence[matched_words[match_idx]],
            feature_idx[feature_idx >= 0],
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_characters: int = 24_000_000,
    max_features: int = 300,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Uses a random sample of at most ``max_rows`` whole texts and ``max_characters`` characters,
    with each limit split evenly between the classes, reweighted to the true class distribution.
    Selects the ``max_features`` words and stems most associated with toxic documents; ``penalty``
    is the L1 regularization strength. Null IDs and labels are ignored, and an ID with conflicting
    labels counts as toxic. If either class is missing, the model classifies nothing as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("label")
    )
    sample = sample_texts(documents, doc_labels, max_rows, max_characters)
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    release_memory()
    model = fit_toxicity(sample, max_features, penalty)
    del sample
    release_memory()
    return model


def fit_toxicity(sample: pa.Table, max_features: int, penalty: float) -> ToxicityModel:
    """Maximize the noisy-OR likelihood of the sample's labels, with a margin for toxic texts.

    Clean texts are scored as at inference time. In toxic texts, each sentence's odds are divided
    by the number of sentences. Without this margin, the evidence would be spread across offending
    sentences, and a word could get too little weight to flag a text on its own.
    """
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    sample_weights = sample["label_rows"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    sample_weights /= sample_weights.mean()
    features = _select_features(texts, is_toxic, max_features)
    text_idx, sentence_idx, feature_idx = _training_sentences(texts, features)
    sentence_counts = np.maximum(np.bincount(text_idx, minlength=len(is_toxic)), 1)
    margin = np.where(is_toxic, np.log(sentence_counts), 0)[text_idx]
    # In toxic texts, the margin already reduces the summed baseline hazards to a single baseline.
    extra_baselines = np.where(is_toxic, 0, sentence_counts - 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # Squaring keeps weights non-negative, so words cannot cancel out; L1 prunes useless ones.
        sqrt_weights, bias = params[:-1], params[-1]
        logits = (
            bias
            - margin
            + np.bincount(sentence_idx, (sqrt_weights**2)[feature_idx], len(margin))
        )
        hazard = np.bincount(text_idx, np.logaddexp(0, logits), len(is_toxic)) + 1e-9
        hazard -= extra_baselines * np.logaddexp(0, bias)
        losses = np.where(is_toxic, -np.log(-np.expm1(-hazard)), hazard)
        hazard_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        logit_grad = hazard_grad[text_idx] * sigmoid(logits)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(sqrt_weights))
            + penalty
        )
        bias_grad = logit_grad.sum() - hazard_grad @ extra_baselines * sigmoid(bias)
        loss = sample_weights @ losses + penalty * sqrt_weights @ sqrt_weights
        return loss, np.append(2 * sqrt_weights * weight_grad, bias_grad)

    params = minimize(objective, np.append(np.full(len(features), 0.5), -4), steps=150)
    return ToxicityModel(features, params[:-1] ** 2, float(params[-1]))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its ``offending`` sentences.

    ``offending`` holds the character span and score of each sentence scoring at least 0.5. If the
    text reaches 0.5 but no single sentence does, it holds the highest-scoring ones. Null texts and
    texts without letters score 0; long texts are not truncated. All rows (including duplicates) and
    other columns are preserved; existing columns with either name are overwritten. Does not shuffle.
    """
    return with_struct_fields(
        documents, map_texts(documents.sparkSession, score_texts, model, SCORE_SCHEMA)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicates."""
    scores = map_texts(documents.sparkSession, score_texts, model, SCORE_SCHEMA)
    return documents.filter(scores["score"] < threshold)


def score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    """Return the toxicity score and offending sentences for each text in a batch."""
    sentences = Sentences.of(texts)
    sentence_idx, feature_idx = sentences.occurrences(model.features)
    weight_sums = np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.text)
    )
    logits = model.bias + weight_sums
    baseline = np.logaddexp(0, model.bias)
    excess_hazard = np.bincount(
        sentences.text, np.logaddexp(0, logits) - baseline, len(texts)
    )
    has_sentences = np.bincount(sentences.text, minlength=len(texts)) > 0
    scores = 1 - np.exp(-(baseline * has_sentences + excess_hazard))

    max_logits = np.full(len(texts), -np.inf)
    np.maximum.at(max_logits, sentences.text, logits)
    is_flagged = (
        logits
        >= np.where(scores >= 0.5, np.minimum(max_logits, 0), np.inf)[sentences.text]
    )
    spans = pa.StructArray.from_arrays(
        [
            sentences.start[is_flagged],
            sentences.end[is_flagged],
            sigmoid(logits[is_flagged]),
        ],
        ["start", "end", "score"],
    )
    offsets = sizes_to_offsets(
        np.bincount(sentences.text[is_flagged], minlength=len(texts))
    )
    offending = pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
    return pa.StructArray.from_arrays(
        [pa.array(scores), offending], ["score", "offending"]
    )


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most overrepresented in toxic texts, ranked by likelihood ratio."""
    features = np.zeros(1, np.uint64)
    toxic_counts = np.zeros(1, np.int32)
    for batch in iter_batches(texts.filter(is_toxic)):
        batch_features, counts = np.unique(_features_by_text(batch), return_counts=True)
        insert_idx = np.searchsorted(features, batch_features, side="right")
        is_new = features[insert_idx - 1] != batch_features
        toxic_counts[insert_idx[~is_new] - 1] += counts[~is_new]
        features = np.insert(features, insert_idx[is_new], batch_features[is_new])
        toxic_counts = np.insert(toxic_counts, insert_idx[is_new], counts[is_new])
    toxic_counts[0] = (
        0  # Feature 0 is a sentinel for a stem that is longer than its word.
    )
    features = features[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    clean_counts = np.zeros(len(features))
    for batch in iter_batches(texts.filter(~is_toxic)):
        matches = pc.index_in(_features_by_text(batch), pa.array(features)).drop_null()
        clean_counts += np.bincount(matches.to_numpy(), minlength=len(features))
    expected = (clean_counts + 1) * is_toxic.sum() / ((~is_toxic).sum() + 1)
    log_likelihood_ratio = (
        toxic_counts * np.log(toxic_counts / expected) - toxic_counts + expected
    )
    ranked_idx = np.argsort(
        -np.where(toxic_counts > expected, log_likelihood_ratio, 0), kind="stable"
    )
    return np.sort(features[ranked_idx[:max_features]])


def _features_by_text(texts: pa.Array) -> np.ndarray:
    """Return a flat array of features, deduplicated within each text."""
    sentences = Sentences.of(texts)
    encoded = pa.array(sentences.form_features.ravel()).dictionary_encode()
    feature_idx = encoded.indices.to_numpy().reshape(sentences.form_features.shape)[
        sentences.word_form
    ]
    pairs = np.sort(
        (sentences.text[sentences.word_sentence, None] << 32 | feature_idx).ravel()
    )
    return encoded.dictionary.to_numpy()[
        pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF
    ]


def _training_sentences(texts: pa.Array, features: np.ndarray) -> list[np.ndarray]:
    """Return each sentence's text index, and each occurrence's sentence and feature indices."""
    batch_results = []
    text_offset = 0
    sentence_offset = 0
    for batch in iter_batches(texts):
        sentences = Sentences.of(batch)
        sentence_idx, feature_idx = sentences.occurrences(features)
        batch_results.append(
            (sentences.text + text_offset, sentence_idx + sentence_offset, feature_idx)
        )
        text_offset += len(batch)
        sentence_offset += len(sentences.text)
    return [np.concatenate(column) for column in zip(*batch_results)]
