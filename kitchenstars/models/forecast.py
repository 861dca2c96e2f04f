"""Forecast daily orders per branch and slot to support staffing.

A forecast is the branch's weekly level times its seasonal share for the weekday and slot. The
level is weighted towards recent weeks, while the shares are estimated from the full history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sqrt,
    weekday,
)

from kitchenstars.functions.calendar import (
    SLOT_NAMES,
    order_date,
    order_slot,
    slot_label,
)
from kitchenstars.models.quality import Metrics, write_predictions_and_metrics
from kitchenstars.operators.ratings import get_distinct_orders
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import materialize, new_temp_path

# A branch with no orders in this many days is considered closed.
ACTIVE_DAYS = 28
# Expected relative change in a branch's underlying level per week.
WEEKLY_DRIFT = 0.06
# Prior strength: orders in a slot at which branch and pooled weekday shares get equal weight.
WEEKDAY_PRIOR = 500


def estimate_weekly_levels(history: DataFrame, start: date) -> DataFrame:
    """Estimate each active branch's weekly order volume by exponential smoothing.

    High-volume branches have less noisy counts, so older weeks are discounted faster. The decay is
    that of a Kalman filter for a drifting level under Poisson noise.
    """
    branch_window = Window.partitionBy("branch_id")
    age_days = datediff(lit(start), "date")
    weekly_counts = (
        history.groupBy("branch_id", floor((age_days - 1) / 7).alias("weeks_ago"))
        .agg(F.sum("count").alias("n_orders"), F.max(age_days).alias("days_open"))
        .withColumn("days_open", F.max("days_open").over(branch_window))
    )
    signal_to_noise = WEEKLY_DRIFT**2 * avg("n_orders").over(branch_window)
    decay = (
        1
        - (
            sqrt(signal_to_noise * signal_to_noise + 4 * signal_to_noise)
            - signal_to_noise
        )
        / 2
    )
    weighted_orders = expr("sum(n_orders * pow(decay, weeks_ago))")
    weighted_weeks = expr("max((1 - pow(decay, days_open / 7)) / (1 - decay))")
    return (
        weekly_counts.withColumn("decay", decay)
        .groupBy("branch_id")
        .agg(
            (weighted_orders / weighted_weeks).alias("level"),
            F.min("weeks_ago").alias("idle"),
        )
        .filter(col("idle") * 7 < ACTIVE_DAYS)
        .drop("idle")
    )


def forecast_weekly_orders(history: DataFrame, start: date) -> DataFrame:
    """Compute ``forecast`` per active branch, weekday and slot from daily counts per slot."""
    season_cols = ["weekday", "slot"]
    branch_counts = history.groupBy(
        "branch_id", weekday("date").alias("weekday"), "slot"
    ).agg(F.sum("count").alias("own"))
    pooled_counts = branch_counts.groupBy(season_cols).agg(F.sum("own").alias("pooled"))
    grid = (
        estimate_weekly_levels(history, start)
        .withColumn("weekday", explode(lit(list(range(7)))))
        .withColumn("slot", explode(lit(list(range(len(SLOT_NAMES))))))
        .join(pooled_counts, season_cols, "left")
        .join(branch_counts, ["branch_id", *season_cols], "left")
        .fillna({"own": 0, "pooled": 1})
    )
    branch_window = Window.partitionBy("branch_id")
    slot_window = Window.partitionBy("branch_id", "slot")
    slot_total = F.sum("own").over(slot_window)
    prior_share = col("pooled") / F.sum("pooled").over(slot_window)
    slot_share = slot_total / F.sum("own").over(branch_window)
    weekday_share = (col("own") + WEEKDAY_PRIOR * prior_share) / (
        slot_total + WEEKDAY_PRIOR
    )
    forecast = col("level") * slot_share * weekday_share
    return grid.select("branch_id", *season_cols, forecast.alias("forecast"))


def forecast_demand(lines: DataFrame, start: date, horizon_days: int = 14) -> DataFrame:
    """Forecast from orders before ``start``, including a previous-week baseline and the actuals."""
    orders = get_distinct_orders(lines, "branch_id", "created_datetime")
    daily_counts = materialize(
        orders.groupBy("branch_id", order_date(), order_slot()).count()
    )
    history = daily_counts.filter(col("date") < start)
    last_week = history.filter(col("date") >= start - timedelta(days=7)).select(
        "branch_id",
        weekday("date").alias("weekday"),
        "slot",
        col("count").alias("baseline"),
    )
    actuals = daily_counts.filter(col("date") >= start).withColumnRenamed(
        "count", "actual"
    )
    horizon = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    matching_dates = F.filter(horizon, lambda day: weekday(day) == col("weekday"))
    return (
        forecast_weekly_orders(history, start)
        .join(last_week, ["branch_id", "weekday", "slot"], "left")
        .withColumn("date", explode(matching_dates))
        .join(actuals, ["branch_id", "date", "slot"], "left")
        .select(
            "branch_id",
            "date",
            slot_label(col("slot")),
            "forecast",
            "baseline",
            "actual",
        )
        .fillna(0)
    )


def evaluate_forecast(predictions: DataFrame) -> Metrics:
    """Return the RMSE of the forecast and of the seasonal naive (previous-week) baseline."""
    rmse_aggs = (
        sqrt(avg((col(name) - col("actual")) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "baseline")
    )
    return (
        predictions.agg(F.sum("actual").alias("n_orders"), *rmse_aggs).first().asDict()
    )


def slot_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 22),
    output: str | None = None,
) -> DataFrame:
    """Write a two-week forecast from ``start`` per active branch and slot, with error metrics."""
    predictions = forecast_demand(read_table(spark, data_dir, "order_lines"), start)
    return write_predictions_and_metrics(
        predictions, evaluate_forecast, output or new_temp_path(spark, "demand")
    )
