"""Normalization and tokenization of names and tags, so that spelling variants compare equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    flatten,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

_WORD_OR_EMOJI = r"[\p{L}\p{N}']+|\p{So}"


def normalize_case_and_spaces(text: Column) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def strip_accents(text: Column) -> Column:
    """Apply Unicode NFD decomposition and remove combining marks.

    Spark has no built-in Unicode normalization, so this uses an Arrow UDF. Apply it to distinct
    values to limit the cost.
    """

    @pandas_udf("string")
    def remove_combining_marks(texts: pd.Series) -> pd.Series:
        decomposed = texts.str.normalize("NFD")
        characters = set().union(*decomposed.dropna())
        marks = {
            ord(c): None for c in characters if unicodedata.category(c).startswith("M")
        }
        return decomposed.str.translate(marks)

    return remove_combining_marks(text)


def normalize_text(text: Column) -> Column:
    """Strip accents and normalize case and spacing."""
    return normalize_case_and_spaces(strip_accents(text))


def words(text: Column) -> Column:
    """Tokenize the text into words and emoji, preserving order."""
    return regexp_extract_all(text, lit(_WORD_OR_EMOJI), 0)


def phrases(tokens: Column, max_length: int = 3) -> Column:
    """Return the distinct n-grams of up to ``max_length`` tokens."""

    def build_ngrams_at(_: Column, index: Column) -> Column:
        ngrams = (
            F.slice(tokens, index + 1, length) for length in range(1, max_length + 1)
        )
        return array(*(array_join(ngram, " ") for ngram in ngrams))

    return array_distinct(flatten(transform(tokens, build_ngrams_at)))
