"""Near-duplicate embeddings: assign vectors to spherical-cap filters, join on those, and verify.

Exact duplicates are collapsed first. Near duplicates that all lie within half the threshold angle
of their centroid form a clique: by the triangle inequality every pair meets the threshold, so they
are never compared.

The remaining vectors in a filter are compared by matrix multiplication in tiles of bounded size, so
a skewed filter is spread over many tasks. Instead of emitting all pairs, a tile emits each vector's
local degree and one edge per vector that preserves the connected components. Similar vectors share
many filters, so a pair is counted only in the shared filter with the smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kitchenstars.llm.cap_filters import CapFilters, normalize_rows
from kitchenstars.llm.tasks import ship_library
from kitchenstars.operators.components import with_component
from kitchenstars.operators.joins import salted_join
from kitchenstars.workspace import materialize

TILE_SIDE = 512
DECODED_AT_ONCE = 4096
# Clique detection only considers filters with more than CROWD vectors. CLIQUE_MARGIN allows for
# floating-point rounding error.
CROWD = 3
CLIQUE_MARGIN = 1e-4
DECODED = "node long, unit array<float>, filters array<long>"
LINKS = "node long, links long, clique long, other long"
TILE_KEYS = ("filter", "low", "high")


def cluster_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``cosine``. Pairs below the threshold are never linked. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. ``n_links``
    counts the other directly linked rows, ``component_id`` is the smallest ``vec_id`` in the
    connected component, and ``kept`` flags the rows with that id.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked like any identical
    vectors. A row with a null id can be linked, but is never kept. Other columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    is_valid = expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x != 0)"
    )
    digest = struct(xxhash64("embedding"), xxhash64(size("embedding"), "embedding"))
    rows = embeddings.select(
        "vec_id", "embedding", when(is_valid, digest).alias("digest")
    )
    distinct = materialize(
        rows.filter(isnotnull("digest"))
        .groupBy("digest", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    dim_counts = distinct.groupBy(size("embedding")).count().collect()
    filters = {
        dim: CapFilters.design(count, dim, cosine, recall) for dim, count in dim_counts
    }
    vectors = distinct.select("node", "embedding")
    decoded = materialize(
        vectors.mapInArrow(partial(_assign_filters, filters), DECODED)
    )

    postings = decoded.select("node", explode("filters").alias("filter"))
    shared_filters = postings.groupBy("filter").count().filter("count > 1")
    postings = materialize(salted_join(postings, shared_filters, "filter"))
    cliques = _find_cliques(postings, decoded.join(distinct, "node"), cosine)
    singleton_defaults = {"clique": "node", "clique_rows": "copies"}
    nodes = materialize(
        distinct.join(cliques, "node", "left").withColumns(
            {
                name: coalesce(name, default)
                for name, default in singleton_defaults.items()
            }
        )
    )
    tiles = _tiles(postings, nodes, tile_side)
    edges = materialize(tiles.mapInArrow(partial(_verify_tiles, cosine), LINKS))

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(degrees, "node", "left").select(
        "digest",
        "first_id",
        col("clique").alias("node"),
        (zeroifnull("links") + col("clique_rows") - 1).alias("n_links"),
    )
    nodes = materialize(
        with_component(nodes, edges.select("clique", "other").toDF("node", "other"))
    )
    min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("smallest"))
    clusters = salted_join(nodes, min_ids, "component")
    component_id = coalesce("smallest", "vec_id")
    return salted_join(rows.drop("embedding"), clusters, "digest", how="left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _find_cliques(postings: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Return the clique id (its smallest node) and clique row count for each ``node`` in a clique.

    Vectors are grouped by their most populated filter and tested against that group's centroid.
    """
    largest_filter = F.max(struct("count", "filter"))["filter"].alias("home")
    assignments = (
        postings.filter(col("count") > CROWD).groupBy("node").agg(largest_filter)
    )
    candidates = materialize(
        assignments.join(vectors.select("node", "copies", "unit"), "node")
    )
    centroids = (
        candidates.select("home", posexplode("unit").alias("axis", "value"))
        .groupBy("home", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("home")
        .agg(
            sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"),
            sqrt(F.sum(col("value") ** 2)).alias("norm"),
        )
    )
    projection = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    min_cos = math.sqrt((1 + cosine) / 2) + CLIQUE_MARGIN
    members = salted_join(candidates, centroids, "home").filter(
        projection > min_cos * col("norm")
    )
    members = materialize(members.select("node", "copies", "home"))
    aggs = (F.min("node").alias("clique"), F.sum("copies").alias("clique_rows"))
    return salted_join(members, members.groupBy("home").agg(*aggs), "home").drop(
        "copies", "home"
    )


def _tiles(postings: DataFrame, nodes: DataFrame, tile_side: int) -> DataFrame:
    """Return the vectors of each filter that contains more than one clique, sorted by tile.

    A filter's vectors are hash-partitioned into strips, and a tile is a pair of strips, ``low`` and
    ``high``. In an oversized filter the largest clique gets negative strip indices, which are never
    paired with each other. Each vector carries only the few ``filters`` that take part in the join.
    """
    postings = postings.select("node", "filter").join(
        nodes.select("node", "clique"), "node"
    )
    multi_clique_filters = (
        postings.groupBy("filter", "clique")
        .count()
        .groupBy("filter")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "clique")).alias("largest"),
        )
        .filter("largest.count < size")
        .withColumn("apart", expr(f"if(size > {tile_side}, largest.count, 0)"))
    )
    isolated_strips = ceil(col("apart") / tile_side)
    strips = ceil((col("size") - col("apart")) / tile_side)
    is_isolated = expr("apart > 0 AND clique = largest.clique")
    hashed = xxhash64("node")
    strip = when(is_isolated, -1 - pmod(hashed, isolated_strips)).otherwise(
        pmod(hashed, strips)
    )
    first = when(is_isolated, 0).otherwise(-isolated_strips)
    assignment = struct(
        "filter", strip.alias("strip"), first.alias("first"), strips.alias("strips")
    )
    node_columns = ("node", "clique", "copies", "embedding")
    return (
        salted_join(postings, multi_clique_filters, "filter")
        .groupBy("node")
        .agg(collect_list(assignment).alias("places"))
        .join(nodes, "node")
        .selectExpr(*node_columns, "places.filter AS filters", "inline(places)")
        .withColumn("partner", explode(sequence("first", col("strips") - 1)))
        .withColumns(
            {"low": least("strip", "partner"), "high": greatest("strip", "partner")}
        )
        .select(*node_columns, "filters", "strip", *TILE_KEYS)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "clique")
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_filters(
    filters: dict[int, CapFilters], vectors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in vectors:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique().to_pylist():
            dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(dim_batch), DECODED_AT_ONCE):
                chunk = dim_batch.slice(start, DECODED_AT_ONCE)
                units = normalize_rows(_to_scaled_matrix(chunk["embedding"])).astype(
                    np.float32
                )
                ids, offsets = filters[dim].decode(units)
                matched_filters = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "unit": list(units),
                        "filters": matched_filters,
                    }
                )


def _verify_tiles(
    cosine: float, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in _rebatch_by_tile(rows):
        results = []
        for start, end in pairwise(bounds):
            tile = batch.slice(start, end - start)
            vectors = _to_scaled_matrix(tile["embedding"])
            dot_products = vectors @ vectors.T
            norms = np.sqrt(dot_products.diagonal())
            adjacency = dot_products / np.outer(norms, norms) >= cosine
            cliques = tile["clique"].to_numpy()
            adjacency &= cliques[:, None] != cliques
            if adjacency.any():
                results.append(_summarize_edges(tile, adjacency))
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), ["node", "links", "clique", "other"]
            )


def _rebatch_by_tile(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile is split, yielding each batch with its tile bounds."""
    pending = []
    for batch in rows:
        batch = pa.concat_batches([*pending, batch])
        keys = np.stack([batch[key].to_numpy() for key in TILE_KEYS])
        starts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
        yield batch, starts
        pending = [batch.slice(starts[-1])]
    for batch in pending:
        yield batch, [0, len(batch)]


def _summarize_edges(tile: pa.RecordBatch, adjacency: np.ndarray) -> np.ndarray:
    """Return node, degree, clique and lowest reachable clique for pairs counted in this tile."""
    if tile["low"][0] != tile["high"][0]:
        strip = tile["strip"].to_numpy()
        adjacency &= strip[:, None] != strip
    adjacency &= ~_shares_smaller_filter(tile)
    cliques = tile["clique"].to_numpy()
    degrees = adjacency @ tile["copies"].to_numpy()
    return np.stack(
        [tile["node"], degrees, cliques, cliques[_label_components(adjacency)]]
    )[:, degrees > 0]


def _shares_smaller_filter(tile: pa.RecordBatch) -> np.ndarray:
    ids = tile["filters"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["filters"].value_lengths().to_numpy()
    )
    is_smaller = ids < tile["filter"][0].as_py()
    _, col_indices, counts = np.unique(
        ids[is_smaller], return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(tile), len(counts)), bool)
    membership[row_indices[is_smaller], col_indices] = True
    shared = membership[:, counts > 1].astype(np.float32)
    return shared @ shared.T > 0


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
