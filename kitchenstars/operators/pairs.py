"""Count frequent item pairs exactly, without expanding the largest orders into pairs.

Items with fewer than ``min_orders`` orders cannot be in a frequent pair and are pruned first.

If a pair shares ``min_orders`` orders, at least one of them is outside the ``min_orders - 1``
largest orders of both items (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Those largest
orders are therefore excluded from candidate generation and only checked for existing candidates.
The remaining large orders are split into blocks to distribute pair generation across tasks.
Only large orders need this handling; all other orders are paired with a plain self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kitchenstars.functions.scores import sum_columns
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.workspace import materialize

# Up to this many items per order, a self-join is cheaper than a lookup. Affects performance only.
LARGE_ORDER_THRESHOLD = 64


def find_frequent_pairs(
    items: DataFrame,
    min_orders: int,
    pairing: Column | None = None,
    wide: int = LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Return one row per frequent pair (``a``, ``b``), with its shared order count in ``n_orders``.

    Args:
        items: One row per ``order_id`` and ``item``. Read several times, so materialize it first.
            Other columns are order-level measures and are summed over the shared orders.
        min_orders: Minimum number of shared orders (support threshold).
        pairing: Condition that ``a`` and ``b`` must satisfy. Defaults to ``a < b``.
        wide: Item count above which an order is treated as large.
    """
    frequent = items.groupBy("item").count().filter(col("count") >= min_orders)
    items = materialize(salted_join(items, frequent, "item", how="left_semi"))
    items = items.withColumn("n_orders", lit(1))
    measures = sum_columns(
        *(name for name in items.columns if name not in ("order_id", "item"))
    )
    pairing = col("a") < col("b") if pairing is None else pairing

    large_orders = materialize(_find_large_orders(items, wide))
    if large_orders.isEmpty():
        cooccurrences = _generate_pairs(items).filter(pairing)
    else:
        small_order_items = items.join(large_orders, "order_id", "left_anti")
        large_order_items = materialize(
            salted_join(items, large_orders, "order_id", how="left_semi")
        )
        excluded = _find_largest_orders_per_item(
            large_order_items, large_orders, min_orders - 1
        )
        prefix_items = materialize(
            salted_join(
                large_order_items, excluded, "order_id", "item", how="left_anti"
            )
        )
        candidates = _generate_pairs(small_order_items).unionByName(
            pairs_in_blocks(prefix_items, max(wide, 1))
        )
        candidates = materialize(
            candidates.filter(pairing).groupBy("a", "b").agg(*measures)
        )
        cooccurrences = candidates.unionByName(
            _find_excluded_shared_orders(excluded, candidates, large_order_items).drop(
                "order_id"
            )
        )
    pairs = cooccurrences.groupBy("a", "b").agg(*measures)
    return pairs.filter(col("n_orders") >= min_orders)


def pairs_in_blocks(items: DataFrame, block_size: int) -> DataFrame:
    """Generate all item pairs (``a``, ``b``) per order, splitting large orders into blocks."""
    n_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    item_block = pmod(xxhash64("item"), n_blocks)
    all_blocks = explode(sequence(lit(0), n_blocks - 1))
    items_with_counts = salted_join(
        items, _find_large_orders(items, block_size), "order_id", how="left"
    )
    # Set the partition count explicitly: the input is small, so AQE would coalesce it to a few tasks.
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["order_id", "block_a", "block_b"]
    a, b = (
        items_with_counts.select(
            "*", item_block.alias(f"block_{side}"), all_blocks.alias(f"block_{other}")
        )
        .withColumnRenamed("item", side)
        .repartition(n_partitions, *keys)
        for side, other in ("ab", "ba")
    )
    return a.join(b.select(*keys, "b"), keys).drop("block_a", "block_b", "count")


def with_item_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Replace ``a`` and ``b`` with structs from ``details``, which has one row per ``item``."""
    for side in ("a", "b"):
        lookup = details.select(col("item").alias(side), struct("*").alias("details"))
        joined = salted_join(pairs, lookup, side)
        pairs = joined.drop(side).withColumnRenamed("details", side)
    return pairs


def _generate_pairs(items: DataFrame) -> DataFrame:
    return items.withColumnRenamed("item", "a").join(
        _alias_item(items, "b"), "order_id"
    )


def _find_large_orders(items: DataFrame, threshold: int) -> DataFrame:
    return items.groupBy("order_id").count().filter(col("count") > threshold)


def _find_largest_orders_per_item(
    items: DataFrame, large_orders: DataFrame, limit: int
) -> DataFrame:
    large_order_items = salted_join(
        items.select("order_id", "item"), large_orders, "order_id"
    )
    largest_orders = top_per_group(
        large_order_items, ["item"], [desc("count"), "order_id"], limit
    )
    return materialize(largest_orders.select("order_id", "item"))


def _find_excluded_shared_orders(
    excluded: DataFrame, pairs: DataFrame, items: DataFrame
) -> DataFrame:
    """Find orders that contain both items of a pair but were prefix-filtered for at least one."""
    excluded_a, excluded_b = (
        pairs.select("a", "b").join(_alias_item(excluded, side), side)
        for side in ("a", "b")
    )
    return (
        excluded_a.unionByName(excluded_b)
        .distinct()
        .join(_alias_item(items, "b"), ["order_id", "b"], "left_semi")
        .join(items.withColumnRenamed("item", "a"), ["order_id", "a"])
    )


def _alias_item(items: DataFrame, side: str) -> DataFrame:
    return items.select("order_id", col("item").alias(side))
