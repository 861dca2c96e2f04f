"""Estimate the effects of branch, brand and time slot on ratings.

A rating is modelled as the overall mean plus one effect per factor. The effects are fitted in turn
(backfitting) and shrunk towards zero so that a factor level with few ratings stays near the mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kitchenstars.functions.calendar import order_slot, slot_label
from kitchenstars.functions.scores import sum_columns
from kitchenstars.operators.ratings import get_orders_with_ratings, aggregate_ratings
from kitchenstars.sources.tables import read_lines_and_reviews
from kitchenstars.workspace import materialize


def fit_adjusted_scores(
    totals: DataFrame, n_iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Fit the effects to the rating totals per ``branch_id``, ``brand_id`` and ``slot``.

    Window partitions hold at most one row per brand and slot, regardless of order or branch count.
    """
    totals = materialize(
        totals.select("branch_id", "brand_id", "slot", "n_ratings", "star_sum")
    )
    mean = totals.agg(F.sum("star_sum") / F.sum("n_ratings")).first()[0] or 0.0
    totals = totals.withColumn("excess", col("star_sum") - mean * col("n_ratings"))

    def estimate_effect(factor_col: str, other_effects: str) -> Column:
        window = Window.partitionBy(factor_col)
        partial_residual = F.sum(expr(f"excess - n_ratings * ({other_effects})")).over(
            window
        )
        return partial_residual / (F.sum("n_ratings").over(window) + shrinkage)

    branch_effect = estimate_effect("branch_id", "brand_effect + slot_effect")
    brand_effect = estimate_effect("brand_id", "slot_effect")
    slot_effect = estimate_effect("slot", "brand_effect")
    branch_adjusted_aggs = [
        F.sum("n_ratings").alias("n_ratings"),
        F.sum(expr("excess - n_ratings * branch_effect")).alias("excess"),
        F.max("slot_effect").alias("slot_effect"),
    ]
    estimates = totals.withColumns({"brand_effect": lit(0.0), "slot_effect": lit(0.0)})
    for _ in range(n_iterations):
        branches = estimates.withColumn("branch_effect", branch_effect)
        brand_slots = materialize(
            branches.groupBy("brand_id", "slot")
            .agg(*branch_adjusted_aggs)
            .withColumn("brand_effect", brand_effect)
            .withColumn("slot_effect", slot_effect)
        )
        estimates = totals.join(
            brand_slots.drop("n_ratings", "excess"), ["brand_id", "slot"]
        )

    factors = {
        "branch": (branches, col("branch_id")),
        "brand": (brand_slots, col("brand_id")),
        "slot": (brand_slots, slot_label(col("slot"))),
    }
    scores = (
        df.groupBy(
            lit(factor).alias("factor"), level.cast("string").alias("member")
        ).agg(
            *sum_columns("n_ratings"),
            (mean + F.max(f"{factor}_effect")).alias("adjusted_score"),
        )
        for factor, (df, level) in factors.items()
    )
    return reduce(DataFrame.union, scores)


def branch_brand_slot_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating of each branch, brand and slot, controlling for the other two factors."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    seller_cols = ("branch_id", "brand_id")
    orders = get_orders_with_ratings(
        lines, reviews, *seller_cols, "created_datetime", rated_only=True
    )
    return fit_adjusted_scores(aggregate_ratings(orders, *seller_cols, order_slot()))
