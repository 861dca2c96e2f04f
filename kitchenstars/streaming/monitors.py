"""Streaming monitors for kitchen load, order ratings and daily low-rating alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, size, window
from pyspark.sql.streaming import DataStreamWriter

from kitchenstars.functions.calendar import seconds_between
from kitchenstars.functions.scores import has_low_score, sum_columns
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ratings import get_distinct_orders, filter_valid_ratings
from kitchenstars.schemas import DATE, INT, LONG, TIMESTAMP_NTZ, build_schema
from kitchenstars.sinks.keyed import UpsertTable
from kitchenstars.sources.tables import read_table
from kitchenstars.streaming.lookup import OrderLookup
from kitchenstars.streaming.matching import for_each_match
from kitchenstars.streaming.replay import StreamReplayer
from kitchenstars.streaming.running import deduplicate_stream, for_each_batch

LOAD_WINDOWS = build_schema(
    branch_id=LONG, window_start=TIMESTAMP_NTZ, n_orders=LONG, n_brands=LONG
)
ORDER_RATINGS = build_schema(
    order_id=LONG,
    branch_id=LONG,
    created_datetime=TIMESTAMP_NTZ,
    reviewed_at=TIMESTAMP_NTZ,
    score=INT,
    delay_seconds=LONG,
)
RATING_DAYS = build_schema(
    branch_id=LONG,
    review_date=DATE,
    n_rated=LONG,
    n_low=LONG,
    first_low_at=TIMESTAMP_NTZ,
)


def load_window_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of order and brand counts per branch and window."""
    return UpsertTable(spark, path, LOAD_WINDOWS, ["window_start", "branch_id"])


def order_rating_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of orders and their matched ratings."""
    key_columns = ["order_id", "branch_id", "created_datetime", "reviewed_at", "score"]
    return UpsertTable(spark, path, ORDER_RATINGS, key_columns)


def alert_tables(spark: SparkSession, path: str) -> tuple[UpsertTable, UpsertTable]:
    """Return two tables: daily rating counts per branch, and active alerts."""
    key_columns = ["review_date", "branch_id"]
    return (
        UpsertTable(spark, f"{path}/days", RATING_DAYS, key_columns),
        UpsertTable(spark, f"{path}/alerts", RATING_DAYS, key_columns),
    )


def maintain_load_windows(
    lines: DataFrame,
    table: UpsertTable,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> DataStreamWriter:
    """Count the distinct orders and brands of each branch in sliding windows of wall-clock time.

    Streaming does not support distinct counts, so each window keeps its ids in state, limited to
    one branch and one ``window_duration``. A batch costs one state lookup per window, regardless of
    its row count.
    """
    counts = (
        drop_null_rows(keep_product_lines(lines), "order_id", "branch_id")
        .withColumn(
            "window", window("created_datetime", window_duration, slide_duration)
        )
        .groupBy("branch_id", col("window.start").alias("window_start"))
        .agg(
            size(collect_set("order_id")).cast(LONG).alias("n_orders"),
            size(collect_set("brand_id")).cast(LONG).alias("n_brands"),
        )
    )
    return for_each_batch(counts, table.upsert).outputMode("update")


def maintain_order_ratings(
    lines: DataFrame,
    reviews: DataFrame,
    table: UpsertTable,
    max_delay: timedelta = timedelta(days=7),
) -> DataStreamWriter:
    """Join streamed orders to ratings given within ``max_delay``, regardless of arrival order.

    Each order is inserted as unrated on arrival, and its first match deletes that row. An outer
    join would need a watermark, which drops late rows and delays output of the newest orders.
    """
    order_headers = keep_product_lines(lines).select(
        "order_id", "branch_id", "created_datetime"
    )
    orders = deduplicate_stream(drop_null_rows(order_headers))
    ratings = drop_null_rows(
        filter_valid_ratings(reviews).select("order_id", "reviewed_at", "score")
    )
    ordered_at = col("created_datetime")
    reviewed_at = col("reviewed_at")
    in_window = reviewed_at.between(ordered_at, ordered_at + max_delay)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        matches = batch.filter(in_window).withColumn("stands", lit(True))
        affected_orders = batch.filter(reviewed_at.isNull() | in_window)
        unrated_changes = affected_orders.groupBy(orders.columns).agg(
            (count(reviewed_at) == 0).alias("stands")
        )
        changes = matches.unionByName(unrated_changes, allowMissingColumns=True)
        changes_with_delay = changes.withColumn(
            "delay_seconds", seconds_between(ordered_at, reviewed_at)
        )
        table.upsert(changes_with_delay, batch_id, keep=col("stands"))

    return for_each_match(
        orders, deduplicate_stream(ratings), table.path, process_batch
    )


def maintain_alerts(
    lines: DataFrame,
    reviews: DataFrame,
    daily_table: UpsertTable,
    alerts_table: UpsertTable,
    min_low_count: int = 2,
    min_low_share: float = 0.5,
) -> DataStreamWriter:
    """Keep an alert active while a branch's daily low ratings meet the count and share thresholds.

    ``reviews`` is a stream; ``lines`` is a static DataFrame.
    """
    # After deduplication, an order adds at most 1 per day to each of n_rated and n_low.
    events_sql = """stack(3,
        1, 0, NULL,
        0, int(low), NULL,
        0, 0, if(low, reviewed_at, NULL)) AS (n_rated, n_low, first_low_at)"""
    rating_events = deduplicate_stream(
        drop_null_rows(filter_valid_ratings(reviews), "reviewed_at")
        .withColumns(
            {"review_date": col("reviewed_at").cast(DATE), "low": has_low_score()}
        )
        .selectExpr("order_id", "review_date", events_sql)
        .filter("n_rated + n_low > 0 OR first_low_at IS NOT NULL")
    )
    lookup = OrderLookup(get_distinct_orders(lines, "branch_id"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        aggs = [
            *sum_columns("n_rated", "n_low"),
            F.min("first_low_at").alias("first_low_at"),
        ]
        order_branches = lookup.orders_of(batch)
        updates = (
            salted_join(order_branches, batch, "order_id")
            .groupBy(daily_table.key)
            .agg(*aggs)
        )
        daily_table.merge(updates, aggs, batch_id)
        should_alert = col("n_low") >= greatest(
            lit(min_low_count), min_low_share * col("n_rated")
        )
        alerts_table.upsert(daily_table.last_changes(), batch_id, keep=should_alert)

    return for_each_batch(rating_events, process_batch)


def stream_branch_order_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all order lines and return kitchen load in one-hour windows sliding by 30 minutes."""
    replayer = StreamReplayer(spark, data_dir, output)
    table = load_window_table(spark, f"{replayer.folder}/load_windows")
    replayer.run(
        {"load_windows": maintain_load_windows(replayer.stream("order_lines"), table)}
    )
    return table.read()


def stream_order_review_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all lines and reviews and return each order with any ratings given within seven days."""
    replayer = StreamReplayer(spark, data_dir, output)
    table = order_rating_table(spark, f"{replayer.folder}/order_ratings")
    lines = replayer.stream("order_lines")
    reviews = replayer.stream("reviews")
    replayer.run({"order_ratings": maintain_order_ratings(lines, reviews, table)})
    return table.read()


def stream_low_rating_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all reviews as a stream and return the active low-rating alerts."""
    replayer = StreamReplayer(spark, data_dir, output)
    daily_table, alerts_table = alert_tables(spark, f"{replayer.folder}/low_ratings")
    lines = read_table(spark, data_dir, "order_lines")
    reviews = replayer.stream("reviews")
    replayer.run(
        {"low_ratings": maintain_alerts(lines, reviews, daily_table, alerts_table)}
    )
    return alerts_table.read()
