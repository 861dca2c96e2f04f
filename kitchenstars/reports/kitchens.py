"""Kitchen load and low-rating streak reports, based on each branch's order sequence.

Orders can be heavily skewed toward one branch, so no window covers all of a branch's orders. They
are split into smaller partitions, with minimal state carried across partition boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from kitchenstars.functions.calendar import hour_index
from kitchenstars.functions.scores import sum_columns
from kitchenstars.operators.ratings import get_orders_with_ratings, aggregate_ratings
from kitchenstars.sources.tables import read_lines_and_reviews


def with_prior_orders(order_counts: DataFrame) -> DataFrame:
    """Add ``prior_orders``: the branch's order count over the preceding 3,600 seconds.

    ``order_counts`` has one row per ``branch_id`` and ``created_datetime`` with its ``n_orders``.
    Orders at the current row's timestamp are excluded from the count. Each row emits an entry event
    at its timestamp and an exit event one hour later. A calendar hour's initial load therefore
    equals the sum of its exits, and a running sum gives the load at each event. A sliding window
    frame would re-aggregate the whole hour for every row.
    """
    placed_at = col("created_datetime")
    n_orders = col("n_orders")
    is_exit = col("leaves")
    events = (
        order_counts.withColumn("leaves", explode(lit([False, True])))
        .withColumn(
            "at", when(is_exit, placed_at + timedelta(hours=1)).otherwise(placed_at)
        )
        .withColumn("hour", hour_index(col("at")))
    )
    running_window = Window.partitionBy("branch_id", "hour").orderBy("at", "leaves")
    hour_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_load = F.sum(when(is_exit, n_orders).otherwise(0)).over(hour_window)
    net_change = F.sum(when(is_exit, -n_orders).otherwise(n_orders)).over(
        running_window
    )
    loads = events.withColumn("prior_orders", initial_load + net_change - n_orders)
    return loads.filter(~is_exit).select(*order_counts.columns, "prior_orders")


def kitchen_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each branch's ratings by its order count in the preceding hour."""
    keys = ("branch_id", "created_datetime")
    order_counts = aggregate_ratings(
        get_orders_with_ratings(*read_lines_and_reviews(spark, data_dir), *keys), *keys
    )
    return aggregate_ratings(
        with_prior_orders(order_counts), "branch_id", "prior_orders"
    ).select("branch_id", "prior_orders", "n_orders", "n_ratings", "n_low", "avg_score")


def low_rating_streaks(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find streaks of consecutive low-rated orders per branch, ignoring unrated orders.

    This is a two-stage gaps-and-islands query. Orders are range-partitioned into similarly sized
    blocks, and each order without a low rating starts a new segment (``piece``) in its block. Only
    a block's first and last segments can belong to a longer streak, so only those are merged across
    a branch's blocks. The result does not depend on the partition boundaries.
    """
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    orders = get_orders_with_ratings(
        lines, reviews, "branch_id", "created_datetime", rated_only=True
    )
    placed_at = col("created_datetime")
    is_low = col("n_low") > 0
    segment_id = col("piece")
    block_window = Window.partitionBy("branch_id", "block")
    is_interior = (segment_id > 0) & (segment_id < F.max(segment_id).over(block_window))
    start = struct(
        placed_at.alias("started_at"), col("order_id").alias("first_order_id")
    )
    segments = (
        orders.select("branch_id", placed_at, "order_id", "n_low")
        .repartitionByRange("branch_id", placed_at, "order_id")
        .withColumn("block", spark_partition_id())
        .withColumn(
            "piece", count_if(~is_low).over(block_window.orderBy(placed_at, "order_id"))
        )
        .groupBy("branch_id", "block", "piece")
        .agg(
            F.min(when(is_low, start)).alias("start"),
            F.max(when(is_low, placed_at)).alias("ended_at"),
            count_if(is_low).alias("n_orders"),
        )
        .withColumn("enclosed_in", when(is_interior, col("block")))
        .filter(isnull("enclosed_in") | (col("n_orders") >= min_orders))
    )
    merge_window = Window.partitionBy("branch_id", "enclosed_in").orderBy(
        "block", "piece"
    )
    return (
        segments.withColumn("streak", count_if(segment_id > 0).over(merge_window))
        .groupBy("branch_id", "enclosed_in", "streak")
        .agg(
            F.min("start").alias("start"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("n_orders"),
        )
        .filter(col("n_orders") >= min_orders)
        .select("branch_id", "start.*", "ended_at", "n_orders")
    )
