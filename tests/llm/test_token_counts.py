"""Test token IDs and prefix token counts against the tokenizer library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenstars.llm import jobs, tokens
from kitchenstars.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from kitchenstars.llm.token_counts import (
    _prefix_counts,
    max_prefix_length,
    token_count,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.corpus import documents, encode, random_text
from tests.rows import values

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "re",
    "ll",
    "The",
    "É",
    "é",
    "ß",
    "İ",
    "Σ",
]
EDGE_CASE_FRAGMENTS += ["😀", "漢", ".", ",", "!", "--", "12", "<|", "<|endoftext|>"]
fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)
batches = st.lists(
    st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5
)


def count_tokens_per_prefix(text):
    return [
        len(encode(COUNTING_TOKENIZER, text[: end + 1])) for end in range(len(text))
    ]


@settings(max_examples=300)
@given(batches)
def test_prefix_counts_match_encoding_each_prefix_separately(texts):
    counts = _prefix_counts(
        tokens.read_tokenizer_definition(COUNTING_TOKENIZER), pa.array(texts)
    )
    assert counts.to_pylist() == [count_tokens_per_prefix(text) for text in texts]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300)
@given(batches)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = tokens.get_encoder(tokens.read_tokenizer_definition(name))(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encode(name, text) for text in texts]


def test_nonstandard_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(tokens.read_tokenizer_definition(COUNTING_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (ids,) = tokens.Encoder(json.dumps(definition))(pa.array(["one, two.\nthree"]))
    assert ids.tolist() == encode(COUNTING_TOKENIZER, " one, two.\nthree")


def test_chunk_cache_is_bounded_and_eviction_preserves_results(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 100)
    cache = tokens.ChunkCache(lambda chunk: [len(chunk)], "I")
    for seed in range(50):
        assert cache.apply(pa.array([random_text(20, seed)]))[0].sum() == len(
            random_text(20, seed)
        )
    assert len(cache) <= 120


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark):
    text = "Unbelievably, they're  international 😀"
    counts = [0, *count_tokens_per_prefix(text)]
    assert counts != sorted(counts)
    counts_df = with_prefix_counts(documents(spark, [(1, text)]), COUNTING_TOKENIZER)
    budgets = range(counts[-1] + 2)
    max_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    assert list(counts_df.select(*map(truncate_to_budget, budgets)).first()) == [
        text[:n] for n in max_lengths
    ]
    assert values(counts_df, *map(token_count, (0, 9, 999))) == [
        (0, counts[9], counts[-1])
    ]


def test_prefix_counts_handle_edge_case_rows_and_preserve_columns(spark):
    long_text = random_text(200_000) + "x" * 5000
    rows = [(1, None), (2, ""), (None, "a b"), (3, "a b"), (3, "a b"), (4, long_text)]
    counts_df = with_prefix_counts(
        documents(spark, rows, "prefix_counts", "n"), COUNTING_TOKENIZER
    )
    assert counts_df.columns == ["doc_id", "text", "prefix_counts", "n"]
    assert values(counts_df, "doc_id", token_count(), max_prefix_length(10**9)) == [
        (None, 2, 3),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 3),
        (3, 2, 3),
        (4, len(encode(COUNTING_TOKENIZER, long_text)), len(long_text)),
    ]
    assert with_prefix_counts(documents(spark, []), COUNTING_TOKENIZER).collect() == []


def test_prefix_counts_reject_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(documents(spark, []), PACKING_TOKENIZER)


def test_job_counts_tokens_for_every_document(spark, small):
    texts = values(jobs.read_corpus_table(spark, small, "documents"), "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(COUNTING_TOKENIZER, text)))
        for doc_id, text in texts
    ]
    counts_df = jobs.document_token_counts(spark, small).drop("chars_within_limit")
    assert values(counts_df) == [(*row, row[-1] > 1024) for row in expected_counts]
