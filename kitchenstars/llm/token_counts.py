"""Exact token counts for every prefix of a text, computed by dynamic programming over BPE.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself.
Of all vocabulary entries that end at a position, only one can therefore follow the last token of
the preceding prefix, and ``count[end] = count[start] + 1``. Once these counts are stored,
truncation and token budget queries are plain SQL lookups.

The counts are not monotonic: a single-token word may need several tokens without its last letter.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    lit,
    nullifzero,
    reverse,
    size,
    transform,
    when,
    zeroifnull,
)

from kitchenstars.llm.tasks import map_texts
from kitchenstars.llm.tokens import (
    ChunkCache,
    is_byte_level,
    load_tokenizer,
    read_tokenizer_definition,
)

PAIR_CACHE_SIZE = 1 << 17
# Contractions that the byte-level pre-tokenizer splits in two when their last letter is removed.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def with_prefix_counts(documents: DataFrame, tokenizer_name: str) -> DataFrame:
    """Add ``prefix_counts``, whose n-th element is the token count of the first n characters.

    ``tokenizer_name`` names a byte-level BPE file. Each prefix is counted as if encoded on its own
    without adding special tokens; a special token inside a text counts as one. A null or empty
    ``text`` yields an empty array, and long texts are not truncated. All rows (including duplicates)
    and other columns are preserved; an existing ``prefix_counts`` is overwritten. Does not shuffle.
    """
    definition = read_tokenizer_definition(tokenizer_name)
    if not is_byte_level(json.loads(definition)):
        raise ValueError(
            f"prefix counts need a byte-level BPE tokenizer, and {tokenizer_name} is none"
        )
    counts = map_texts(documents.sparkSession, _prefix_counts, definition, "array<int>")
    return documents.withColumn("prefix_counts", counts)


def token_count(characters: Column | int | None = None) -> Column:
    """Return the token count of the first ``characters`` characters (default: the whole text)."""
    length = size("prefix_counts")
    end = length if characters is None else least(length, lit(characters))
    return coalesce(get("prefix_counts", end.cast("int") - 1), lit(0)).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    length = size("prefix_counts").cast("long")
    within_budget = transform(reverse("prefix_counts"), lambda count: count <= budget)
    prefix_length = length + 1 - nullifzero(array_position(within_budget, True))
    return when(token_count() <= budget, length).otherwise(zeroifnull(prefix_length))


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget).cast("int"))


def _prefix_counts(definition: str, texts: pa.Array) -> pa.Array:
    deltas, offsets = _get_step_cache(definition).apply(texts)
    counts = np.empty(len(deltas), np.int32)
    for start, end in pairwise(offsets):
        np.cumsum(deltas[start:end], dtype=np.int32, out=counts[start:end])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


@lru_cache(maxsize=1)
def _get_step_cache(definition: str) -> ChunkCache:
    return ChunkCache(PrefixCounter(definition).steps, "h")


class PrefixCounter:
    """Computes prefix token counts for one vocabulary using dynamic programming."""

    def __init__(self, definition: str) -> None:
        tokenizer = load_tokenizer(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, token)
        self._vocabulary.make_automaton()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def steps(self, text: str) -> list[int]:
        """Return the change in the prefix token count at each character."""
        counts, start = [0], 0
        for match in self._special.finditer(text):
            # An incomplete special token is encoded as ordinary text.
            counts += self._ordinary_counts(text[start : match.end() - 1], counts[-1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        counts += self._ordinary_counts(text[start:], counts[-1])
        return [current - previous for previous, current in pairwise(counts)]

    def _ordinary_counts(self, text: str, total: int) -> list[int]:
        """Return the token count after each character, given ``total`` preceding tokens."""
        counts = []
        previous_start, previous_total = 0, total
        for piece, (start, end) in self._split(text):
            piece_counts = self._piece_counts(piece)
            if len(piece) > end - start:
                byte_widths = (len(character.encode()) for character in text[start:end])
                piece_counts = [
                    piece_counts[offset]
                    for offset in accumulate(byte_widths, initial=0)
                ]
            counts += [total + count for count in piece_counts[1:]]
            if piece in LONG_CONTRACTIONS:
                counts[start + 1] = total + 2
            elif start and text[start - 1 : start + 1].isspace():
                # The last character of a whitespace run is only split off when more text follows.
                pieces = self._split(text[previous_start : start + 1])
                counts[start] = previous_total + sum(
                    self._piece_counts(p)[-1] for p, _ in pieces
                )
            previous_start, previous_total = start, total
            total += piece_counts[-1]
        return counts

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token count of every prefix of a pre-tokenized piece (one symbol per byte)."""
        last_tokens, counts = [""], [0]
        for index, token in self._vocabulary.iter(piece):
            if index + 1 == len(counts):
                start = index + 1 - len(token)
                if self._can_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        tokens = [token.value for token in self._model.tokenize(left + right)]
        return tokens == ([left, right] if left else [right])
