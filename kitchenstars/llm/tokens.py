"""Cached tokenization that produces the same token IDs as the ``tokenizers`` library.

Tokens never cross the end of a word, and words repeat. Texts are therefore split into chunks at
word ends, and each task encodes a chunk on first use and caches the result.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kitchenstars.llm.characters import (
    character_mask,
    to_code_points,
    letter_mask,
    flatten_bytes,
    whitespace_mask,
)

REMEMBERED_CHUNKS = 300_000
LONGEST_REMEMBERED = 32
# Letters below this code point are letters in every Unicode version, even after lowercasing.
LATIN_END = 0x100
# Normalizer and pre-tokenizer settings for vocabularies with end-of-word markers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
PLAIN_WORD = re.compile(r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map bytes with no visible Latin-1 glyph to code points starting at U+0100.
INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = {byte: 0x100 + index for index, byte in enumerate(INVISIBLE_BYTES)}


def read_tokenizer_definition(name: str) -> str:
    """Read a tokenizer's JSON file, resolving relative names against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_byte_level(config: dict) -> bool:
    """Return whether ``config`` is byte-level BPE with the standard pre-tokenizer and no normalizer."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")))
        and _has_plain_added_tokens(config)
    )


def _is_word_level(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_SPLITS
        and _has_plain_added_tokens(config)
    )


def _has_plain_added_tokens(config: dict) -> bool:
    """Return whether every added token fits in one chunk and matches regardless of context."""
    added_tokens = config["added_tokens"]
    chunks, _ = split_chunks(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return len(chunks) == len(added_tokens) and not any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks and return it with each text's offset.

    A chunk ends before a run of whitespace, or between a letter and a punctuation mark.
    """
    code_points, offsets = to_code_points(texts.to_pylist())
    is_boundary = np.zeros(len(code_points) + 1, bool)
    positions = np.flatnonzero(character_mask(" \n.,;:!?").take(code_points[1:]))
    previous = code_points[positions]
    delimiter = code_points[positions + 1]
    is_latin_letter = letter_mask()[previous] & (previous < LATIN_END)
    is_boundary[positions + 1] = np.where(
        whitespace_mask()[delimiter], ~whitespace_mask()[previous], is_latin_letter
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    content, _ = flatten_bytes(texts)
    character_starts = np.flatnonzero(np.append(content & 0xC0 != 0x80, True))
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(character_starts[boundaries]),
        pa.py_buffer(content),
    )
    return chunks, np.searchsorted(boundaries, offsets)


class ChunkCache(dict):
    """Memoizes a function that maps a chunk to integers, and applies it to whole texts."""

    def __init__(self, compute: Callable[[str], list[int]], type_code: str) -> None:
        self._compute = compute
        self._type_code = type_code

    def __missing__(self, chunk: str) -> bytes:
        result = array(self._type_code, self._compute(chunk)).tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = result
        return result

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all texts and each text's offset into them."""
        if len(self) > REMEMBERED_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            for _ in range(len(self) // 4):
                self.popitem()
        chunks, text_offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(self.__getitem__, unique_chunks)), pa.large_binary()
        )
        content, byte_offsets = flatten_bytes(results.take(encoded.indices))
        values = content.view(self._type_code)
        return values, byte_offsets[text_offsets] // values.itemsize


class Encoder:
    """Encodes batches of texts, skipping chunking for unrecognized tokenizer configurations."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._tokenizer = load_tokenizer(definition)
        self._merge = self._tokenizer.model.tokenize
        self._by_chunk = is_byte_level(config) or _is_word_level(config)
        self._memo = ChunkCache(
            self._word_ids if _is_word_level(config) else self._ids, "I"
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, chunk: str) -> list[int]:
        """Like ``_ids``, but plain words bypass the costly normalizer and pre-tokenizer."""
        if not PLAIN_WORD.fullmatch(chunk):
            return self._ids(chunk)
        symbols = (
            chunk.lstrip().lower().encode().decode("latin-1").translate(BYTE_SYMBOLS)
        )
        return [token.id for token in self._merge(symbols)]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._by_chunk:
            return [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        ids, offsets = self._memo.apply(texts)
        return np.split(ids, offsets[1:-1])


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, whose chunk cache is reused across tasks."""
    return Encoder(definition)
