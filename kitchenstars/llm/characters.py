"""Flat code point arrays for vectorized slicing and hashing of text batches with NumPy."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits: the golden ratio constant and a SplitMix64 constant.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIXER = 0xBF58476D1CE4E5B9


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets([len(text) for text in texts])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def letter_mask() -> np.ndarray:
    """Return a boolean mask of letters, indexed by code point."""
    return np.strings.isalpha(_all_characters())


@cache
def whitespace_mask() -> np.ndarray:
    """Return a boolean mask of whitespace, indexed by code point."""
    return np.strings.isspace(_all_characters())


@cache
def lowercase_table() -> np.ndarray:
    """Return a lowercase lookup table by code point. Unlike ``str.lower``, it preserves offsets."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    upper = np.flatnonzero(np.strings.isupper(_all_characters()))
    table[upper] = [ord(chr(code_point).lower()[0]) for code_point in upper]
    return table


@cache
def character_mask(characters: str) -> np.ndarray:
    """Return a boolean mask of the given characters, indexed by code point."""
    table = np.zeros(sys.maxunicode + 1, bool)
    table[[ord(character) for character in characters]] = True
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> 31)) * np.uint64(HASH_MIXER)
    values = (values ^ (values >> 29)) * np.uint64(HASH_BASE)
    return values ^ (values >> 32)


class SpanHasher:
    """Constant-time rolling hash of any array span, for features that tolerate some collisions."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(HASH_BASE, len(values)) * values, out=self._sums[1:])
        self._inverses = _powers(pow(HASH_BASE, -1, 1 << 64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
