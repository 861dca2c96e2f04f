"""Test spherical cap filters and embedding clustering against brute-force results."""

from itertools import product

import numpy as np
import pytest

from kitchenstars.llm import embeddings as operator
from kitchenstars.llm import jobs
from kitchenstars.llm.cap_filters import CapFilters
from kitchenstars.llm.embeddings import cluster_embeddings
from kitchenstars.llm.sql import NEAR_DUPLICATE_EMBEDDINGS
from kitchenstars.session import session_settings
from tests.compare import assert_matches_sql
from tests.llm.corpus import compute_component_ids, table, with_placeholder_columns
from tests.rows import values


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows)


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_list_decode_returns_exactly_the_directions_meeting_threshold():
    scores = np.random.default_rng(0).standard_normal((50, 3, 6))
    sums = [[sum(combo) for combo in product(*blocks)] for blocks in scores]
    filters = CapFilters(9, codes=1, blocks=3, block_size=6, threshold=3.5, seed=0)
    actual = filters.list_decode(scores)
    np.testing.assert_array_equal(actual, np.nonzero(np.array(sums) >= 3.5))


@pytest.mark.parametrize(("vectors", "dimension"), [(10**4, 64), (10**7, 32)])
def test_filters_meet_target_recall_at_threshold_with_few_false_positives(
    vectors, dimension
):
    anchors, noise = np.random.default_rng(1).standard_normal((2, 1500, dimension))
    anchors = units(anchors)
    orthogonal = units(noise - anchors * (noise * anchors).sum(axis=1, keepdims=True))
    filters = CapFilters.design(vectors, dimension, cosine=0.9, recall=0.99)

    def get_buckets(matrix):
        ids, offsets = filters.decode(matrix)
        return [set(part) for part in np.split(ids, offsets[1:-1])]

    anchor_buckets = get_buckets(anchors)
    neighbor_buckets = get_buckets(0.9 * anchors + 0.19**0.5 * orthogonal)
    assert (
        np.mean([bool(a & b) for a, b in zip(anchor_buckets, neighbor_buckets)])
        >= 0.985
    )
    assert (
        np.mean([bool(a & b) for a, b in zip(anchor_buckets, neighbor_buckets[1:])])
        <= 0.005
    )


def test_links_are_counted_once_across_cliques_filters_tiles_and_batches(spark):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((60, 32))[np.minimum(rng.integers(0, 90, 400), 59)]
    noise_scale = rng.choice([0.1, 0.2, 0.33, 0.4], (len(centroids), 1))
    vectors = centroids + noise_scale * rng.standard_normal(centroids.shape)
    vectors = np.vstack([vectors, vectors[:30], 5 * vectors[20:40]])
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    component_ids = compute_component_ids(len(vectors), zip(*np.nonzero(adjacency)))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = values(
            cluster_embeddings(embeddings_df, recall=1 - 1e-7, tile_side=16)
        )
    assert actual == [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in enumerate(component_ids)
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    vectors = np.random.default_rng(3).standard_normal((3000, 32))
    vectors[:1000] = vectors[0] + 0.05 * vectors[:1000]
    original_tiles = operator._tiles
    tiled_row_counts = []

    def spy_on_tiles(*args):
        tiled_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(operator, "_tiles", spy_on_tiles)
    result_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), tile_side=16
    )
    assert values(result_df.filter("n_links > 0")) == [
        (n, 999, 0, n == 0) for n in range(1000)
    ]
    # Pairwise comparison would replicate each near-duplicate to 1000 / 16 tiles per matched filter.
    assert tiled_row_counts[0] < 1000 * 1000 / 16


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_cluster_normally(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), *enumerate(invalid_vectors)]
    assert values(
        cluster_embeddings(
            with_placeholder_columns(embeddings(spark, rows), "node", "digest")
        )
    ) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small):
    result_df = jobs.near_duplicate_embeddings(spark, small)
    assert_matches_sql(result_df, small, NEAR_DUPLICATE_EMBEDDINGS)
