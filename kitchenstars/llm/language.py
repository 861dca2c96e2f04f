"""Hierarchical language identification: predict the family, then the language within it.

Families are easy to separate, so each has a one-vs-rest linear support vector machine (SVM).
Closely related languages differ in only a few n-grams, whose signal is lost in a model of all
languages. Each pair of languages in a family therefore has a one-vs-one SVM, and the language with
the most votes is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kitchenstars.llm.characters import (
    HASH_BASE,
    to_code_points,
    letter_mask,
    lowercase_table,
)
from kitchenstars.llm.tasks import iter_batches, map_texts, with_struct_fields
from kitchenstars.llm.training import minimize, sample_texts, sigmoid

# ISO 639-1 codes of languages that are easily confused with one another.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
UNDETERMINED = "und"
FEATURE_BITS = 12
LONGEST_NGRAM = 4
EXCERPT_WORDS = 6
PREDICTION_SCHEMA = "struct<family: string, lang_pred: string, score: double>"


@dataclass(frozen=True)
class Family:
    """Related languages and a weight column per pair, where a positive margin favours the first."""

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its smallest pairwise margin."""
        n_languages = len(self.languages)
        margins = np.full((len(profiles), n_languages, n_languages), np.inf)
        first, second = np.triu_indices(n_languages, 1)
        margins[:, first, second] = profiles @ self.duels
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        best = ((margins > 0).sum(axis=2) + sigmoid(min_margins) / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[best],
            min_margins[np.arange(len(best)), best],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language families and a one-vs-rest weight column for each."""

    families: tuple[Family, ...]
    weights: np.ndarray


def train_languages(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = 4000,
    max_characters: int = 12_000_000,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Training uses a random sample of at most ``max_rows`` texts and ``max_characters`` characters,
    split equally among the languages, and needs 32 KiB per row. Each text is used in full and again
    as an excerpt of a few words, so the model also handles short texts. Rows with a null
    ``doc_id``, ``text`` or ``lang`` are ignored. A language not listed in ``families`` forms its
    own family.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    sample = sample_texts(documents, labels, max_rows, max_characters)
    texts, rng = sample["text"].to_pylist(), np.random.default_rng(0)
    texts = pa.array(
        texts + [_sample_excerpt(text, rng) for text in texts], pa.string()
    )
    language = np.array(sample["label"].to_pylist() * 2, object)
    profiles = np.empty((len(texts), 1 << FEATURE_BITS), np.float32)
    offset = 0
    for batch in iter_batches(texts):
        profiles[offset : offset + len(batch)] = ngram_profiles(batch)
        offset += len(batch)

    family_by_code = {code: name for name, codes in families.items() for code in codes}
    family = np.array([family_by_code.get(code, code) for code in language], object)
    family_names = sorted(set(family))
    family_models = []
    for name in family_names:
        members = tuple(sorted(set(language[family == name])))
        one_vs_one = [
            (language == a) * 1 - (language == b) for a, b in combinations(members, 2)
        ]
        family_models.append(Family(name, members, _fit_svms(profiles, one_vs_one)))
    one_vs_rest = [np.where(family == name, 1, -1) for name in family_names]
    return LanguageModel(tuple(family_models), _fit_svms(profiles, one_vs_rest))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a confidence ``score`` from 0 to 1.

    The score increases with both the family and language margins. ``text`` is never truncated. A
    text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Exact ties are broken alphabetically. All rows, including duplicates, and all
    columns are preserved, except that existing columns with the three output names are replaced.
    No shuffle is needed.
    """
    return with_struct_fields(
        documents, map_texts(documents.sparkSession, _predict, model, PREDICTION_SCHEMA)
    )


def ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed n-grams.

    N-grams consist of letters and word boundaries. Each row has unit L2 norm, or is all zeros for a
    text without letters.
    """
    padding = " " * (LONGEST_NGRAM - 1)
    codes, offsets = to_code_points(
        [padding + text + padding for text in texts.to_pylist()]
    )
    symbols = lowercase_table().take(codes) * letter_mask().take(codes)
    row_offsets = np.repeat(np.arange(len(texts)) << FEATURE_BITS, np.diff(offsets))
    counts = np.zeros(len(texts) << FEATURE_BITS, np.float32)
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes[1:] + symbols[: len(symbols) - shift]) * np.uint32(
            HASH_BASE >> 32
        )
        buckets = (hashes * np.uint32(2 * shift + 1)) >> (32 - FEATURE_BITS)
        counts += np.bincount(
            row_offsets[: len(hashes)] + buckets, minlength=len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    counts[:, 0] = 0  # N-grams without a letter hash to zero.
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(len(words) - EXCERPT_WORDS, 1))
    return " ".join(words[start : start + rng.integers(1, EXCERPT_WORDS + 1)])


def _fit_svms(profiles: np.ndarray, label_vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Fit one weight column per label vector. Labels are 1, -1, or 0 to exclude the row."""
    weights = np.zeros((profiles.shape[1], len(label_vectors)), np.float32)
    for column, labels in enumerate(label_vectors):
        rows = slice(None) if labels.all() else labels != 0
        weights[:, column] = _fit_svm(profiles[rows], labels[rows].astype(np.float32))
    return weights


def _fit_svm(profiles: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, solved in the primal."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - labels * (profiles @ weights), 0)
        return (
            weights @ weights / 2 + slack @ slack,
            weights - 2 * (labels * slack) @ profiles,
        )

    return minimize(objective, np.zeros(profiles.shape[1], np.float32), steps=30)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    profiles = ngram_profiles(texts)
    margins = profiles @ model.weights
    families, languages = np.full((2, len(texts)), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    for index, family in enumerate(model.families):
        mask = (margins.argmax(axis=1) == index) & profiles.any(axis=1)
        gap = margins[mask, index] - np.delete(margins[mask], index, 1).max(
            1, initial=-np.inf
        )
        families[mask] = family.name
        languages[mask], min_margins = family.decide(profiles[mask])
        scores[mask] = sigmoid(2 * gap) * sigmoid(4 * min_margins)
    columns = [
        pa.array(families, pa.string()),
        pa.array(languages, pa.string()),
        pa.array(scores),
    ]
    return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])
