"""Test that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenstars.llm import jobs
from kitchenstars.llm.jobs import PACKING_TOKENIZER
from kitchenstars.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from kitchenstars.llm.packing_plan import (
    best_fit_decreasing,
    lower_bound,
    plan_sequences,
)
from tests.llm.corpus import (
    documents,
    encode,
    random_text,
    table,
    with_placeholder_columns,
)
from tests.rows import values


def histogram(capacity, counts):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def assert_gapless(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=60)
@given(st.lists(st.integers(0, 30) | st.just(10**10), min_size=1, max_size=20))
def test_plan_assigns_each_piece_exactly_once(counts):
    demand = np.array([0, *counts])
    plan = plan_sequences(demand)
    assigned_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert 0 < sum(configuration) <= len(counts)
        for length in configuration:
            assigned_counts[length] += n_sequences
    assert histogram(len(counts), assigned_counts).tolist() == demand.tolist()
    assert plan.total() >= lower_bound(demand)


@pytest.mark.parametrize(
    ("counts", "optimum"),
    [({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 9000), ({40: 6000, 30: 12000}, 6000)],
)
def test_linear_program_outperforms_best_fit_decreasing(counts, optimum):
    demand = histogram(100, counts)
    assert best_fit_decreasing(Counter(), demand.tolist()).total() > 1.15 * optimum
    assert plan_sequences(demand).total() <= 1.01 * optimum


def test_short_pieces_are_packed_with_long_pieces():
    assert plan_sequences(histogram(100, {70: 8000, 25: 8000})).total() <= 8080


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, random_text(n * n % 23, n)) for n in range(40)] + [
        (40, None),
        (41, random_text(3000)),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows, "piece", "ids"), PACKING_TOKENIZER, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    assert_gapless(packed_df, 64)
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = {doc_id: [] for doc_id, _ in rows}
    placements = values(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    for doc_id, piece, start, sequence_id, offset, length in placements:
        assert start == len(restored[doc_id]) == 64 * piece
        restored[doc_id] += np.frombuffer(sequences[sequence_id], ID_TYPE)[offset:][
            :length
        ].tolist()
    assert restored == {
        doc_id: [*encode(PACKING_TOKENIZER, text), 0] for doc_id, text in rows
    }


def test_packs_every_duplicate_row_and_preserves_columns(spark):
    pieces_df = table(
        spark, "doc_id long, length long", [(None, 3)] * 3000 + [(1, 4)] * 1500
    )
    packed_df = pack_pieces(
        with_placeholder_columns(pieces_df, "offset", "rank", "salt", "row", "first"),
        capacity=10,
    )
    assert assert_gapless(packed_df, 10) == 1500
    assert set(values(packed_df, "rank", "salt", "row", "first")) == {
        ("rank", "salt", "row", "first")
    }


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), PACKING_TOKENIZER)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, "length long", [(5,), (length,)]), capacity=10)


def test_job_packs_near_lower_bound_and_checksums_token_ids(spark, small):
    expected = []
    for doc_id, text in values(
        jobs.read_corpus_table(spark, small, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encode(PACKING_TOKENIZER, text), 0], ID_TYPE)
        for piece, piece_tokens in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (doc_id, piece, len(piece_tokens), zlib.crc32(piece_tokens.tobytes()))
            )
    packed_df = jobs.packed_pieces(spark, small)
    assert values(packed_df, "doc_id", "piece", "length", "ids_crc32") == expected
    demand = histogram(2048, Counter(row[2] for row in expected))
    assert assert_gapless(packed_df, 2048) <= lower_bound(demand) + 1
