"""Audits of data loss from the incremental refresh window: deleted orders and missed ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    months_between,
    try_divide,
    when,
)

from kitchenstars.functions.calendar import partition_month, order_date, review_month
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ratings import get_distinct_orders, filter_valid_ratings
from kitchenstars.schemas import SELLER_COLUMNS
from kitchenstars.sources.tables import read_lines_and_reviews, read_table

MONTHLY_PARTITION_COLUMNS = ("country", "app", "year", "month")


def refresh_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cutoff date and number of lost orders for each possible incremental window.

    A backdated line moves the cutoff before the window start. Orders dated on or after the cutoff
    whose lines are all in partitions before the window would then be deleted and not rebuilt.
    """
    scope = ["country", "app"]
    lines = keep_product_lines(read_table(spark, data_dir, "order_lines"))
    line_dates = drop_null_rows(lines, *SELLER_COLUMNS).select(
        *scope, "order_id", order_date(), partition_month().alias("filed")
    )
    latest_first = Window.partitionBy(scope).orderBy(desc("window_start"))
    refresh_windows = (
        line_dates.groupBy(*scope, col("filed").alias("window_start"))
        .agg(F.min("date").alias("earliest"))
        .select(
            *scope, "window_start", F.min("earliest").over(latest_first).alias("cutoff")
        )
    )
    daily_order_counts = (
        drop_null_rows(line_dates, "order_id")
        .groupBy(*scope, "order_id", "date")
        .agg(F.max("filed").alias("last_filed"))
        .groupBy(*scope, "date", "last_filed")
        .count()
    )
    start = col("window_start")
    cutoff = col("cutoff")
    n_deleted = when(
        (col("date") >= cutoff) & (col("last_filed") < start), col("count")
    )
    # Both sides are aggregated by month or day per scope, so the date range bounds the join size.
    return (
        refresh_windows.join(daily_order_counts, scope, "left")
        .groupBy(*scope, start, cutoff, (cutoff >= start).alias("safe"))
        .agg(F.sum(n_deleted.otherwise(0)).alias("n_orders_erased"))
    )


def rating_lags(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count ratings by their order's monthly partition, score and ``lag``.

    The lag is the number of months from the order's partition to the first one containing the
    rating. It is null if the rating appears only in partitions before the order's, which the last
    refresh covering that order does not read.
    """
    ratings = (
        filter_valid_ratings(reviews)
        .select("order_id", "score", "year_month")
        .distinct()
    )
    lag = months_between(review_month(), partition_month())
    return (
        salted_join(
            get_distinct_orders(lines, *MONTHLY_PARTITION_COLUMNS), ratings, "order_id"
        )
        .groupBy("order_id", *MONTHLY_PARTITION_COLUMNS, "score")
        .agg(F.min(when(lag >= 0, lag)).alias("lag"))
        .groupBy(*MONTHLY_PARTITION_COLUMNS, "score", "lag")
        .count()
    )


def late_review_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings missed by the two-month window and measure the effect on the average score."""
    lags = rating_lags(*read_lines_and_reviews(spark, data_dir))
    return lags.groupBy(*MONTHLY_PARTITION_COLUMNS).agg(
        *_window_loss_aggregates(lit(2))
    )


def refresh_window_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = range(1, 7)
) -> DataFrame:
    """Count missed ratings per country and channel for each candidate window length."""
    return (
        rating_lags(*read_lines_and_reviews(spark, data_dir))
        .withColumn("window_months", explode(lit(list(lengths))))
        .groupBy("country", "app", "window_months")
        .agg(*_window_loss_aggregates(col("window_months")))
    )


def _window_loss_aggregates(window_months: Column) -> list[Column]:
    """Build aggregates over ``rating_lags`` that compare all ratings with those in the window."""
    n_ratings, score = col("count"), col("score")
    n_in_window = when(col("lag") < window_months, n_ratings).otherwise(0)
    return [
        F.sum(n_ratings).alias("n_ratings"),
        F.sum(n_ratings - n_in_window).alias("n_missed"),
        (F.sum(n_ratings * score) / F.sum(n_ratings)).alias("avg_all"),
        try_divide(F.sum(n_in_window * score), F.sum(n_in_window)).alias("avg_caught"),
    ]
