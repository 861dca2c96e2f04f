"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from kitchenstars.llm import jaccard, jobs
from kitchenstars.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from kitchenstars.llm.sql import NEAR_DUPLICATE_DOCUMENTS
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, random_text, compute_component_ids, words
from tests.rows import values


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            compute_component_ids(len(texts), edges),
        )
    )


def generate_near_duplicates(seed):
    """Generate texts by editing earlier ones, so many pairs lie near the similarity threshold."""
    rng, vocabulary = Random(seed), words(12, seed)
    texts = [words(length, (seed, length)) for length in (6, 12, 30, 60, 60, 400)]
    for _ in range(250):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2 + len(text) // 25)):
            position = rng.randrange(len(text) + 1)
            text[position : position + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(text)
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(("size", "percent", "likely"), [(5, 75, 2), (2, 85, 0)])
def test_clusters_match_brute_force_with_and_without_initial_candidate_join(
    spark, monkeypatch, size, percent, likely
):
    monkeypatch.setattr(jaccard, "LIKELY_PARTNERS", likely)
    texts = generate_near_duplicates(size)
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["ONE\ttwo\x0b", " one two", "É", "é", "one\xa0two", "one two three"]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), size, percent
    )
    assert values(clusters_df.drop("kept")) == brute_force_clusters(
        texts, size, percent
    )


def test_candidate_pair_count_is_linear_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    base = words(120)
    passage = random_text(60, "passage")
    pair_counts = []
    texts = [
        " ".join([*base[: n % 120], f"edit{n}", *base[n % 120 + 1 :]])
        for n in range(1000)
    ]
    texts += [f"{passage} {random_text(15, n)}" for n in range(1000)]
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert values(clusters_df, "doc_id", "component_id") == [
        (n, n * (n >= 1000)) for n in range(2000)
    ]
    assert sum(pair_counts) <= (jaccard.LIKELY_PARTNERS + 1) * len(texts)


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(200_000)
    short_text = random_text(30, 1)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (5, long_text + " end"),
        (4, long_text),
        (4, long_text),
    ]
    rows += [
        (None, short_text),
        (6, short_text),
        (6, "another text with this id"),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "digest", "kept", "node"))
    assert deduped_df.columns == ["doc_id", "text", "digest", "kept", "node"]
    assert sorted(values(deduped_df, "doc_id", "text"), key=rows.index) == [
        *rows[:3],
        rows[4],
        *rows[7:],
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small):
    assert_matches_sql(
        jobs.near_duplicate_documents(spark, small), small, NEAR_DUPLICATE_DOCUMENTS
    )
