"""Orders and ratings by time of day and part of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from kitchenstars.functions.calendar import (
    SLOT_NAMES,
    is_weekend,
    order_date,
    order_month,
    order_slot,
    slot_label,
)
from kitchenstars.functions.scores import (
    RATING_MEASURES,
    mean_score,
    score_variance,
    sum_columns,
)
from kitchenstars.operators.ratings import get_orders_with_ratings, aggregate_ratings
from kitchenstars.schemas import STAR_COLUMNS
from kitchenstars.sources.tables import read_lines_and_reviews

# Maps each dashboard rollup level below the overall total to its dimension column.
LEVELS = {"country": "country", "branch": "branch_id", "brand": "brand_id"}


def rating_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and ratings by month and slot: overall and per country, branch and brand."""
    dimensions = list(LEVELS.values())
    period_keys = ["month", "slot"]
    orders = get_orders_with_ratings(
        *read_lines_and_reviews(spark, data_dir), *dimensions, "created_datetime"
    )
    slot_stats = aggregate_ratings(orders, *dimensions, order_month(), order_slot())
    grouping_sets = [
        period_keys,
        *([*period_keys, dimension] for dimension in dimensions),
    ]
    rolled_up = slot_stats.groupingSets(grouping_sets, *period_keys, *dimensions).agg(
        *sum_columns(*RATING_MEASURES)
    )
    levels = (when(isnotnull(dimension), level) for level, dimension in LEVELS.items())
    return rolled_up.select(
        coalesce(*levels, lit("all")).alias("level"),
        concat_ws("", *dimensions).alias("member"),
        "month",
        slot_label(col("slot")),
        "n_orders",
        "n_rated",
        *STAR_COLUMNS,
        mean_score().alias("avg_score"),
    )


def weekday_slot_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and mean ratings per branch and weekday, pivoted by slot."""
    orders = get_orders_with_ratings(
        *read_lines_and_reviews(spark, data_dir), "branch_id", "created_datetime"
    )
    weekday = F.weekday(order_date()).alias("weekday")
    slot_stats = aggregate_ratings(orders, "branch_id", weekday, order_slot())

    def pivot_by_slot(measure: str, prefix: str) -> list[Column]:
        return [
            F.max(when(col("slot") == slot, col(measure))).alias(f"{prefix}_{name}")
            for slot, name in enumerate(SLOT_NAMES)
        ]

    return (
        slot_stats.groupBy("branch_id", "weekday")
        .agg(*pivot_by_slot("n_orders", "orders"), *pivot_by_slot("avg_score", "avg"))
        .fillna(0, [f"orders_{name}" for name in SLOT_NAMES])
    )


def week_weekend_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday ratings per branch and brand using Welch's t-test."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    seller_keys = ("branch_id", "brand_id")
    orders = get_orders_with_ratings(
        lines, reviews, *seller_keys, "created_datetime", rated_only=True
    )
    group_stats = aggregate_ratings(
        orders, *seller_keys, is_weekend(order_date(), order_slot()).alias("weekend")
    )
    squared_error = score_variance() / col("n_ratings")

    def get_measure(weekend: bool, measure: str) -> Column:
        return F.max(when(col("weekend") == weekend, col(measure)))

    mean_diff = get_measure(True, "avg_score") - get_measure(False, "avg_score")
    standard_error = when(count(squared_error) == 2, sqrt(F.sum(squared_error)))
    return group_stats.groupBy(*seller_keys).agg(
        zeroifnull(get_measure(False, "n_ratings")).alias("n_week"),
        zeroifnull(get_measure(True, "n_ratings")).alias("n_weekend"),
        get_measure(False, "avg_score").alias("avg_week"),
        get_measure(True, "avg_score").alias("avg_weekend"),
        try_divide(mean_diff, standard_error).alias("t_value"),
    )


def dense_slot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill slots from each branch's first day to its last, forward-filling the mean rating."""
    orders = get_orders_with_ratings(
        *read_lines_and_reviews(spark, data_dir), "branch_id", "created_datetime"
    )
    slots_per_day = len(SLOT_NAMES)
    day_start = unix_date("date") * slots_per_day
    active_slots = aggregate_ratings(
        orders, "branch_id", order_date(), order_slot()
    ).withColumn("position", day_start + col("slot"))
    # Expand each active slot to cover the empty slots that follow it, avoiding a calendar join.
    window = Window.partitionBy("branch_id").orderBy("position")
    start = when(row_number().over(window) == 1, day_start).otherwise(col("position"))
    end_exclusive = coalesce(lead("position").over(window), day_start + slots_per_day)
    slot_ranges = active_slots.withColumns(
        {
            "stretch": sequence(start, end_exclusive - 1),
            "last_avg": last("avg_score", ignorenulls=True).over(window),
        }
    )
    slot_index = col("at")
    active_index = col("position")
    return slot_ranges.withColumn("at", explode("stretch")).select(
        "branch_id",
        date_from_unix_date(floor(slot_index / slots_per_day).cast("int")).alias(
            "date"
        ),
        slot_label((slot_index - day_start) % slots_per_day),
        when(slot_index == active_index, col("n_orders"))
        .otherwise(0)
        .alias("n_orders"),
        when(slot_index == active_index, col("n_ratings"))
        .otherwise(0)
        .alias("n_ratings"),
        when(slot_index >= active_index, col("last_avg")).alias("last_avg"),
    )
