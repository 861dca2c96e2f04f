"""Test benchmark contamination detection against a brute-force sliding-window search."""

import math
from collections import Counter
from random import Random

import pytest
import regex

from kitchenstars.llm import decontamination, jobs
from kitchenstars.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    join_within_hamming_radius,
)
from tests.llm.corpus import documents, random_text, table, words
from tests.rows import values


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def shingles(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def brute_force_matches(docs, items):
    items = {item_id: shingles(text) for item_id, text in items}
    item_freqs = Counter(shingle for item in items.values() for shingle in set(item))
    weights = {
        shingle: math.ceil(15 * (1 - math.log(n, len(items) + 2)))
        for shingle, n in item_freqs.items()
    }
    similarities = {}
    for doc_id, doc in docs:
        doc = shingles(doc)
        for item_id, item in items.items():
            if not (item_shingles := set(item)).isdisjoint(doc):
                overlaps = (
                    item_shingles.intersection(doc[i : i + len(item)])
                    for i in range(len(doc))
                )
                matched_weight = max(
                    sum(map(weights.get, overlap)) for overlap in overlaps
                )
                similarities[doc_id, item_id] = matched_weight / sum(
                    map(weights.get, item_shingles)
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


def collect_similarities(df):
    return {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity in values(df, "doc_id", "item_id", "similarity")
    }


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, blocks=4)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, matching):
    def to_int64(bits):
        return bits - (bits >> 63 << 64)

    rng = Random(0)
    items = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = [
        rng.sample(range(64), matching.radius + rng.randint(-2, 1)) for _ in range(400)
    ]
    bit_flips.append([64 * step // matching.radius for step in range(matching.radius)])
    probes = {rng.choice(items) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    matches_df = join_within_hamming_radius(
        table(
            spark,
            "size int, fingerprint long",
            [(1, to_int64(bits)) for bits in probes],
        ),
        table(
            spark,
            "size int, item_fingerprint long",
            [(1, to_int64(bits)) for bits in items],
        ),
        matching,
    )
    pairs = [
        (to_int64(a), to_int64(b), (a ^ b).bit_count()) for a in probes for b in items
    ]
    expected = sorted(pair for pair in pairs if pair[2] <= matching.radius)
    assert values(matches_df, "fingerprint", "item_fingerprint", "distance") == expected


def test_finds_near_duplicates_with_exact_similarity_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(
        decontamination, "broadcast_if_small", lambda df: df.hint("merge")
    )
    rng, template = Random(1), words(8, "template")
    items = [template * (n % 2) + words(20 + 3 * n, ("item", n)) for n in range(20)]
    docs = [" ".join(word for item in items for word in item)]
    for seed in range(200):
        edited_item = list(rng.choice(items))
        for i in rng.sample(range(len(edited_item)), rng.randint(0, 4)):
            edited_item[i : i + rng.randint(0, 2)] = ["edited"]
        docs.append(
            " ".join(
                [
                    random_text(seed % 7, seed),
                    *edited_item,
                    *template,
                    random_text(9, -seed),
                ]
            )
        )
    docs, items = list(enumerate(docs)), list(enumerate(map(" ".join, items)))
    actual = collect_similarities(
        find_contamination(documents(spark, docs), benchmark(spark, items))
    )
    expected = brute_force_matches(docs, items)
    assert 100 < len(expected) < 220
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected)


def test_decontamination_handles_edge_cases(spark):
    item = random_text(12)
    long_text = random_text(100_000, 1)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "yes"), (4, "")]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (3, "yes"),
        (4, long_text),
        (None, "no id"),
    ]
    rows = [
        *clean_rows,
        (4, f"{long_text} {item} {item}"),
        (None, item.upper().replace(" ", "!! ")),
    ]
    docs_df = documents(spark, rows, "document", "words", "position")
    assert values(find_contamination(docs_df, benchmark_df)) == [
        (None, None, 0, 12, 0, 1.0),
        (None, 1, 0, 12, 0, 1.0),
        (4, None, 100_000, 12, 0, 1.0),
        (4, 1, 100_000, 12, 0, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(values(clean_df, "doc_id", "text"), key=rows.index) == clean_rows


def test_empty_input_returns_no_matches(spark):
    rows = [(1, random_text(20))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert (
        values(drop_contaminated(documents(spark, rows), benchmark(spark, []))) == rows
    )


def test_job_matches_brute_force(spark, small):
    docs = values(jobs.read_corpus_table(spark, small, "documents"), "doc_id", "text")
    expected = brute_force_matches(
        docs, values(jobs.read_corpus_table(spark, small, "benchmark"))
    )
    assert (
        expected
        and collect_similarities(jobs.contaminated_documents(spark, small)) == expected
    )
