"""Daily, weekly and monthly rating trends for branches and brands.

Orders are pre-aggregated, so each window has one row per period regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    isnotnull,
    lead,
    least,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from kitchenstars.functions.calendar import order_date, order_month, order_week
from kitchenstars.functions.scores import mean_score, sum_columns
from kitchenstars.operators.ranking import rank_descending, top_per_group
from kitchenstars.operators.ratings import get_orders_with_ratings, aggregate_ratings
from kitchenstars.sources.tables import read_lines_and_reviews

# Gains of at least this fraction of a branch's maximum are ties, allowing for floating-point error.
NEAR_BEST_GAIN = 0.999999999


def branch_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's rolling mean rating (7 and 28 calendar days) and 28-day review rate."""
    orders = get_orders_with_ratings(
        *read_lines_and_reviews(spark, data_dir), "branch_id", order_date()
    )
    daily = aggregate_ratings(orders, "branch_id", "date").withColumn(
        "day", unix_date("date")
    )
    branch_window = Window.partitionBy("branch_id").orderBy("day")

    def rolling_sum(measure: str, days: int) -> Column:
        return F.sum(measure).over(branch_window.rangeBetween(1 - days, 0))

    return daily.select(
        "branch_id",
        "date",
        "n_orders",
        rolling_sum("n_ratings", 7).alias("n_ratings_7d"),
        try_divide(rolling_sum("star_sum", 7), rolling_sum("n_ratings", 7)).alias(
            "avg_7d"
        ),
        rolling_sum("n_ratings", 28).alias("n_ratings_28d"),
        try_divide(rolling_sum("star_sum", 28), rolling_sum("n_ratings", 28)).alias(
            "avg_28d"
        ),
        (rolling_sum("n_rated", 28) / rolling_sum("n_orders", 28)).alias(
            "rated_share_28d"
        ),
    )


def branch_monthly_ranking(
    spark: SparkSession, data_dir: str, min_ratings: int = 5
) -> DataFrame:
    """Rank branches by mean rating per country and month, and include the previous month's rank."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    orders = get_orders_with_ratings(
        lines, reviews, "country", "branch_id", order_month(), rated_only=True
    )
    monthly = (
        aggregate_ratings(orders, "country", "month", "branch_id")
        .filter(col("n_ratings") >= min_ratings)
        .select("country", "month", "branch_id", "n_ratings", "avg_score")
    )
    ranked = rank_descending(
        monthly, ["country", "month"], "avg_score", band_width=0.01
    )
    previous_rank = _previous_month_value("place", "country", "branch_id")
    return ranked.select(
        *monthly.columns, "place", previous_rank.alias("previous_place")
    )


def brand_rating_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's month-over-month rating change into branch rating and mix effects.

    ``same_mix_avg`` is the month's rating using the previous month's branch weights. It differs
    from ``previous_avg`` by the branch rating effect, and from ``avg_score`` by the mix effect.
    """
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    orders = get_orders_with_ratings(
        lines, reviews, "brand_id", "branch_id", order_month(), rated_only=True
    )
    next_avg = _adjacent_month_value("avg_score", 1, "brand_id", "branch_id")
    branch_monthly = aggregate_ratings(
        orders, "brand_id", "branch_id", "month"
    ).withColumn("next_stars", col("n_ratings") * coalesce(next_avg, "avg_score"))
    brand_monthly = (
        branch_monthly.groupBy("brand_id", "month")
        .agg(*sum_columns("n_ratings", "star_sum", "next_stars"))
        .withColumn("avg_score", mean_score())
        .withColumn("next_same_mix", col("next_stars") / col("n_ratings"))
    )
    return brand_monthly.select(
        "brand_id",
        "month",
        "n_ratings",
        "avg_score",
        _previous_month_value("avg_score", "brand_id").alias("previous_avg"),
        _previous_month_value("next_same_mix", "brand_id").alias("same_mix_avg"),
    ).filter(isnotnull("previous_avg"))


def rating_anomaly_weeks(
    spark: SparkSession, data_dir: str, base_weeks: int = 8, min_base_ratings: int = 10
) -> DataFrame:
    """Compute the z-score of each branch's weekly low-rating share against its preceding weeks."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    orders = get_orders_with_ratings(
        lines, reviews, "branch_id", order_week(), rated_only=True
    )
    weekly = aggregate_ratings(orders, "branch_id", "week_start")
    base_window = (
        Window.partitionBy("branch_id").orderBy("day").rangeBetween(-7 * base_weeks, -1)
    )
    with_baseline = weekly.withColumn("day", unix_date("week_start")).select(
        "branch_id",
        "week_start",
        "n_ratings",
        "n_low",
        zeroifnull(F.sum("n_ratings").over(base_window)).alias("base_ratings"),
        zeroifnull(F.sum("n_low").over(base_window)).alias("base_low"),
    )
    n = col("n_ratings")
    base_rate = try_divide("base_low", "base_ratings")
    z_score = try_divide(
        col("n_low") / n - base_rate, sqrt(base_rate * (1 - base_rate) / n)
    )
    has_min_baseline = col("base_ratings") >= min_base_ratings
    return with_baseline.withColumn("z_value", when(has_min_baseline, z_score))


def branch_rating_change_point(
    spark: SparkSession, data_dir: str, min_ratings: int = 10
) -> DataFrame:
    """Find each branch's strongest rating change point with at least ``min_ratings`` on each side.

    ``gain`` is the reduction in squared error from fitting separate means before and after it.
    """
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    orders = get_orders_with_ratings(
        lines, reviews, "branch_id", order_date(), rated_only=True
    )
    branch_window = Window.partitionBy("branch_id")
    preceding = branch_window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n_before = F.sum("n_ratings").over(preceding)
    stars_before = F.sum("star_sum").over(preceding)
    n_after = F.sum("n_ratings").over(branch_window) - n_before
    stars_after = F.sum("star_sum").over(branch_window) - stars_before
    splits = aggregate_ratings(orders, "branch_id", "date").select(
        "branch_id",
        col("date").alias("change_date"),
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        (stars_before / n_before).alias("avg_before"),
        (stars_after / n_after).alias("avg_after"),
    )
    gain_expr = "double(n_before) * n_after / (n_before + n_after) * pow(avg_after - avg_before, 2)"
    best_splits = (
        splits.filter(least("n_before", "n_after") >= min_ratings)
        .withColumn("gain", expr(gain_expr))
        .withColumn("largest", F.max("gain").over(branch_window))
        .filter(col("gain") >= NEAR_BEST_GAIN * col("largest"))
    )
    return top_per_group(best_splits, ["branch_id"], ["change_date"], 1).select(
        *splits.columns, "gain"
    )


def _previous_month_value(column: str, *partition_cols: str) -> Column:
    return _adjacent_month_value(column, -1, *partition_cols)


def _adjacent_month_value(column: str, offset: int, *partition_cols: str) -> Column:
    """Return the value for the previous (-1) or next (1) calendar month, or null if missing."""
    month_window = Window.partitionBy(*partition_cols).orderBy("month")
    is_adjacent = lead("month", offset).over(month_window) == add_months(
        "month", offset
    )
    return when(is_adjacent, lead(column, offset).over(month_window))
