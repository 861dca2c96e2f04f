"""Flatten reply trees into linear conversations using pointer-doubling self-joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from kitchenstars.operators.joins import salted_join
from kitchenstars.workspace import materialize


def select_best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` root-to-leaf paths, or all paths if None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``tree_id``, ``leaf_id``, ``branch`` (1-based), ``branch_score``, ``turn``
    (0-based), ``role`` and ``text``. A path's score is the mean of its non-null scores. Unscored
    paths rank last, and ties are broken by ascending ``leaf_id``.

    A message is a root if its parent is null or missing. A null ``tree_id`` or ``message_id`` is
    treated as a regular id. Rows are deduplicated by id, keeping the highest score. Messages in or
    below a cycle have no root and are dropped. Other columns are ignored. A tree of depth d takes
    about log2(d) joins, which shuffle only ids.
    """
    row = F.max(
        struct(col("score").cast("double").alias("score"), "parent_id", "role", "text")
    )
    nodes = materialize(
        messages.groupBy("tree_id", "message_id")
        .agg(row.alias("row"))
        .select(
            _key("message_id").alias("node"),
            when(isnotnull("row.parent_id"), _key("row.parent_id")).alias("parent"),
            "row.role",
            "row.text",
            "row.score",
        )
    )
    paths = _build_ancestor_paths(nodes)
    by_score = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("branch_score"), "leaf"
    )
    ranked = (
        salted_join(paths, nodes.select("node", "score"), "node")
        .groupBy("leaf")
        .agg(
            F.round(avg("score"), 9).alias("branch_score"),
            F.max("distance").alias("depth"),
        )
        .withColumn("tree_id", col("leaf.tree_id"))
        .withColumn("branch", F.row_number().over(by_score))
    )
    selected = ranked if branches is None else ranked.filter(col("branch") <= branches)
    return salted_join(salted_join(paths, selected, "leaf"), nodes, "node").select(
        "tree_id",
        col("leaf.message_id").alias("leaf_id"),
        "branch",
        "branch_score",
        (col("depth") - col("distance")).alias("turn"),
        "role",
        "text",
    )


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply trees.

    Every row, including duplicates, becomes a reply to the previous one. Rows in the same turn are
    ordered by role and then text, nulls last. Rows with a null ``conv_id`` form one conversation.
    """
    sort_cols = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    numbered = conversations.select(
        col("conv_id").alias("tree_id"), row_number.alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {
            "parent_id": nullifzero(col("message_id") - 1),
            "score": lit(None).cast("double"),
        }
    )


def _key(id_col: str) -> Column:
    return struct("tree_id", col(id_col).alias("message_id"))


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return one row per ``leaf`` and ``node`` on its path to the root, with their ``distance``.

    Uses pointer doubling: ``jumps`` maps each message to its ancestor ``stride`` levels up. One
    join with it doubles both the resolved length of each path and the jump length. The cost
    therefore scales with the total path length rather than quadratically with depth.
    """
    edges = nodes.select("node", "parent").filter(isnotnull("parent"))
    parents = edges.select("parent").toDF("node").distinct()
    leaves = nodes.select("node").join(parents, "node", "anti")
    edges = salted_join(
        edges, nodes.select("node").toDF("parent"), "parent", how="left_semi"
    )
    # A null distance marks a row as a jump pointer.
    frontier = leaves.selectExpr("node AS origin", "node", "0L AS distance").union(
        edges.selectExpr("node", "parent", "NULL")
    )
    segments, stride, prev_jump_count = [], 1, None
    while True:
        metrics = Observation()
        frontier = materialize(
            frontier.observe(metrics, count_if(isnull("distance")).alias("jumps"))
        )
        segments.append(frontier.filter(isnotnull("distance")))
        paths = reduce(DataFrame.union, segments)
        jumps = frontier.filter(isnull("distance"))
        # In a tree, the jump count falls each iteration. If it stalls, the rest lead into a cycle.
        if metrics.get["jumps"] in (0, prev_jump_count):
            break
        ancestors = jumps.selectExpr("origin AS node", "node AS ancestor")
        frontier = salted_join(paths.union(jumps), ancestors, "node").selectExpr(
            "origin", "ancestor AS node", f"distance + {stride} AS distance"
        )
        stride = 2 * stride
        prev_jump_count = metrics.get["jumps"]
    if metrics.get["jumps"]:
        paths = paths.join(jumps.select("origin"), "origin", "anti")
    return paths.withColumnRenamed("origin", "leaf")
