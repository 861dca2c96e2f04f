"""Build word shingle sets for each distinct text, ordered by ascending document frequency.

Texts are hash-partitioned into blocks and shingles into shards, both of bounded size. Each block
sends each shard one packed row of shingles and local counts, and receives the global counts back.
This limits skew: even a shingle that occurs in a third of all texts costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from kitchenstars.llm.characters import (
    HASH_MIXER,
    SpanHasher,
    flatten_bytes,
    find_runs,
    mix64,
)
from kitchenstars.llm.tasks import iter_batches, ship_library

BLOCK_BYTES = 2 << 20
SHARD_BYTES = 6 << 20
# Longer words use a slower hash, as they could be crafted to collide under the fast polynomial one.
LONG_WORD = 32
BITMAP_WORDS = 4
REQUEST_SCHEMA = "shard long, asker long, keys binary, counts binary"
RESPONSE_SCHEMA = "asker long, shard long, counts binary"
SET_SCHEMA = (
    "digest binary, node long, size long, shared array<long>, bitmap array<long>"
)


def build_ordered_sets(
    texts: DataFrame, text_bytes: int, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return one shingle set per distinct ``digest``, given rows of ``digest`` and ``text``.

    ``node`` is a unique id, and ``size`` is the number of distinct shingles. ``shared`` holds the
    64-bit hashes of shingles that may also occur in another text, rarest first. It is empty if they
    make up less than ``threshold_pct`` percent of the set, since no other text can then reach that
    similarity. Each bit of ``bitmap`` is the parity of the shared shingles that hash to it.
    ``text_bytes`` is the total size of the input texts.
    """
    spark = texts.sparkSession
    ship_library(spark)
    cores = spark.sparkContext.defaultParallelism
    processor = _BlockProcessor(
        shingle_size, threshold_pct, shards=max(cores, text_bytes // SHARD_BYTES)
    )
    block_count = max(cores, text_bytes // BLOCK_BYTES)
    bucketed = texts.selectExpr(
        f"pmod(xxhash64(digest), {block_count}) AS block", "digest", "text"
    )
    blocks = (
        bucketed.mapInArrow(_deduplicate_partition, bucketed.schema)
        .repartition("block")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(lambda block: processor.ask(block), REQUEST_SCHEMA)
    responses = (
        requests.groupBy("shard")
        .applyInArrow(_aggregate_shingle_counts, RESPONSE_SCHEMA)
        .groupBy("asker")
    )
    return blocks.cogroup(responses).applyInArrow(
        lambda block, counts: processor.order(block, counts), SET_SCHEMA
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with at least one
    but fewer than ``shingle_size`` words produces a single shingle.
    """
    content, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    starts, ends = find_runs(
        (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    )
    hashes = SpanHasher(content)(starts, ends) + (ends - starts).astype(np.uint64)
    for word_idx in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            content[starts[word_idx] : ends[word_idx]]
        )

    word_offsets = np.searchsorted(starts, offsets)
    padded = np.insert(mix64(hashes), np.repeat(word_offsets[1:], shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for i in range(shingle_size):
        shingles = shingles * np.uint64(HASH_MIXER) + padded[i : i + len(shingles)]
    shingles = mix64(shingles)

    word_counts = np.diff(word_offsets)
    text_starts = word_offsets[:-1] + shingle_size * np.arange(len(texts))
    counts = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(text_starts, counts)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def _deduplicate_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts before the shuffle so that heavily repeated ones do not skew a block."""
    seen: set[bytes] = set()
    for batch in rows:
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        unseen_rows = [
            row for digest, row in row_by_digest.items() if digest not in seen
        ]
        seen.update(row_by_digest)
        yield batch.take(pa.array(unseen_rows, pa.int64()))


def _aggregate_shingle_counts(requests: pa.Table) -> pa.Table:
    """Return the global counts for each block's keys, in the order they were requested."""
    keys, offsets = flatten_bytes(requests["keys"].combine_chunks())
    counts, _ = flatten_bytes(requests["counts"].combine_chunks())
    _, key_ids = np.unique(keys.view(np.uint32), return_inverse=True)
    totals = (
        np.bincount(key_ids, counts.view(np.float32))
        .astype(np.float32)[key_ids]
        .tobytes()
    )
    responses = [totals[start:end] for start, end in zip(offsets, offsets[1:])]
    return pa.table(
        {"asker": requests["asker"], "shard": requests["shard"], "counts": responses}
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block processing before and after the global shingle count aggregation."""

    words: int
    percent: int
    shards: int

    def _sets(self, block: pa.Table) -> tuple[list[bytes], list[np.ndarray]]:
        row_by_digest = {
            digest: row for row, digest in enumerate(block["digest"].to_pylist())
        }
        digests = sorted(row_by_digest)
        texts = (
            block["text"]
            .take([row_by_digest[digest] for digest in digests])
            .combine_chunks()
        )
        sets = [
            hashes
            for batch in iter_batches(texts)
            for hashes in shingle_sets(batch, self.words)
        ]
        return digests, sets

    def ask(self, block: pa.Table) -> pa.Table:
        """Build per-shard requests containing the block's shingle keys and local counts.

        The high 32 bits of a hash select the shard, and the low 32 bits are the key within it. Key
        collisions only overestimate frequencies, so no matches are lost.
        """
        hashes, counts = np.unique(
            np.concatenate(self._sets(block)[1]), return_counts=True
        )
        shards, starts = np.unique(
            (hashes >> 32) * self.shards >> 32, return_index=True
        )

        def pack_by_shard(values: np.ndarray) -> pa.Array:
            return pa.array(
                [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
            )

        return pa.table(
            {
                "shard": shards.astype(np.int64),
                "asker": pa.repeat(block["block"][0], len(shards)),
                "keys": pack_by_shard(hashes.astype(np.uint32)),
                "counts": pack_by_shard(counts.astype(np.float32)),
            }
        )

    def order(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        digests, sets = self._sets(block)
        vocab = _distinct(np.concatenate(sets))
        counts = np.frombuffer(
            b"".join(responses.sort_by("shard")["counts"].to_pylist()), np.float32
        )
        is_shared = counts > 1
        # Append a sentinel so that searchsorted always returns a valid index.
        vocab, counts = np.append(vocab[is_shared], ~np.uint64(0)), np.append(
            counts[is_shared], 1
        )
        shared = [self._shared(hashes, vocab, counts) for hashes in sets]
        list_type = pa.list_(pa.int64())
        return pa.table(
            {
                "digest": digests,
                "node": block["block"][0].as_py() << 32 | np.arange(len(sets)),
                "size": [len(hashes) for hashes in sets],
                "shared": pa.array(shared, list_type),
                "bitmap": pa.array(
                    [_build_bitmap(hashes) for hashes in shared], list_type
                ),
            }
        )

    def _shared(
        self, hashes: np.ndarray, vocab: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        indices = np.searchsorted(vocab, hashes)
        indices = indices[vocab[indices] == hashes]
        if 100 * len(indices) < self.percent * len(hashes):
            return np.empty(0, np.int64)
        return vocab[indices[np.argsort(counts[indices], kind="stable")]].view(np.int64)


def _build_bitmap(hashes: np.ndarray) -> np.ndarray:
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(hashes % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )
