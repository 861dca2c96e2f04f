"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

A path graph converges in a number of iterations logarithmic in its length, and no step increases
the edge count. A node's neighbours are only aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from kitchenstars.operators.joins import salted_join
from kitchenstars.workspace import IterationCheckpointer


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node in the connected component of each row's ``node``.

    ``edges`` has the columns ``node`` and ``other`` and is treated as undirected.
    """
    descending_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(
        descending_edges.filter(col("node") != col("other")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    return (
        salted_join(nodes, edges, "node", how="left")
        .withColumn("component", coalesce("other", "node"))
        .drop("other")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, descending_edges: DataFrame) -> DataFrame:
    """Add ``lowest``: the minimum of each edge's ``node`` and that node's neighbours."""
    min_neighbours = descending_edges.groupBy("node").agg(
        F.min("other").alias("lowest")
    )
    joined = salted_join(edges, min_neighbours, "node", how="left")
    return joined.withColumn("lowest", coalesce("lowest", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = edges.toDF("other", "node")
    return (
        _with_min_neighbour(ascending_edges, edges)
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges, edges)
        .select(source_node, "lowest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return node_stats.filter(
        (col("lowest") < col("node")) & (col("degree") > 1)
    ).isEmpty()
