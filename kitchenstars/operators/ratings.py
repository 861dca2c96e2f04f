"""Order-level rating measures for reports and models.

Fact tables sum the star flags from the source, whereas reports use ``score``: an order's ratings
are its distinct scores from 1 to 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from kitchenstars.functions.scores import (
    RATING_MEASURES,
    has_valid_score,
    mean_score,
    rating_measures,
    score_bit,
    sum_columns,
)
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null ``order_id`` and a score from 1 to 5."""
    return reviews.filter(col("order_id").isNotNull() & has_valid_score())


def get_distinct_orders(lines: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Return the distinct ``order_id`` and dimensions of product lines, dropping rows with nulls."""
    return drop_null_rows(
        keep_product_lines(lines).select("order_id", *dimensions)
    ).distinct()


def build_order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate product lines per order, taking the minimum timestamp, branch ID and brand ID."""
    header_aggs = (
        F.min(name).alias(name)
        for name in ("created_datetime", "branch_id", "brand_id")
    )
    return (
        drop_null_rows(keep_product_lines(lines), "order_id")
        .groupBy("order_id")
        .agg(*header_aggs)
    )


def with_ratings(
    df: DataFrame, reviews: DataFrame, *, rated_only: bool = False
) -> DataFrame:
    """Add the ``rating_measures`` of each row's order, without adding rows.

    Each order's scores are shuffled as a small bitmask, however many reviews it has.
    """
    score_masks = (
        filter_valid_ratings(reviews)
        .groupBy("order_id")
        .agg(bit_or(score_bit()).alias("_scores"))
    )
    joined = salted_join(
        df, score_masks, "order_id", how="inner" if rated_only else "left"
    )
    return joined.withColumns(rating_measures("_scores")).drop("_scores")


def get_orders_with_ratings(
    lines: DataFrame,
    reviews: DataFrame,
    *dimensions: Column | str,
    rated_only: bool = False,
) -> DataFrame:
    """Return ``get_distinct_orders`` for the given dimensions, with rating measures added."""
    return with_ratings(
        get_distinct_orders(lines, *dimensions), reviews, rated_only=rated_only
    )


def aggregate_ratings(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the rating measures by key and add ``avg_score``. The result can be re-aggregated."""
    return (
        df.groupBy(*keys)
        .agg(*sum_columns(*RATING_MEASURES))
        .withColumn("avg_score", mean_score())
    )
