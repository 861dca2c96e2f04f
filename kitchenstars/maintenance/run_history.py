"""SCD Type 2 history of monthly branch measures, queryable as of any earlier run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    greatest,
    isnull,
    lit,
)

from kitchenstars.functions.calendar import partition_date, order_month, review_month
from kitchenstars.functions.scores import sum_columns
from kitchenstars.maintenance.changes import build_change_feed
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ratings import filter_valid_ratings
from kitchenstars.schemas import DATE, LONG, build_schema
from kitchenstars.sinks.keyed import UpsertTable
from kitchenstars.sources.tables import read_lines_and_reviews
from kitchenstars.workspace import materialized, new_temp_path

BRANCH_MONTH_KEY = ("branch_id", "month")
MEASURE_COLUMNS = ("n_orders", "n_ratings", "star_sum")
HISTORY_SCHEMA = build_schema(
    branch_id=LONG,
    month=DATE,
    valid_from=DATE,
    valid_to=DATE,
    **dict.fromkeys(MEASURE_COLUMNS, LONG),
)
MONTHLY_RUN_DATES = (
    date(2023, 11, 1),
    date(2023, 12, 1),
    date(2024, 1, 1),
    date(2024, 2, 1),
)


def history_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the history table, with one row per version of each branch and month."""
    return UpsertTable(spark, path, HISTORY_SCHEMA, ("valid_from", *BRANCH_MONTH_KEY))


def measures_by_arrival_date(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate measures by branch, month and the date the data first becomes visible to a run.

    A run reads the daily and monthly partitions that closed before its run date, so a single pass
    over the inputs can serve any number of runs.
    """
    orders = (
        drop_null_rows(
            keep_product_lines(lines), "order_id", "branch_id", "created_datetime"
        )
        .groupBy("order_id", "branch_id", order_month())
        .agg(date_add(F.min(partition_date()), 1).alias("order_seen"))
    )
    ratings = (
        filter_valid_ratings(reviews)
        .groupBy("order_id", "score")
        .agg(add_months(F.min(review_month()), 1).alias("rating_seen"))
    )
    order_counts = orders.groupBy(
        *BRANCH_MONTH_KEY, col("order_seen").alias("seen_from")
    ).agg(count("*").alias("n_orders"))
    rating_totals = (
        salted_join(orders, ratings, "order_id")
        .groupBy(
            *BRANCH_MONTH_KEY, greatest("order_seen", "rating_seen").alias("seen_from")
        )
        .agg(count("*").alias("n_ratings"), F.sum("score").alias("star_sum"))
    )
    return order_counts.unionByName(rating_totals, allowMissingColumns=True)


def record_run(history: UpsertTable, measures: DataFrame, run_date: date) -> None:
    """Insert a version for each new or changed branch-month and close the version it supersedes.

    Runs must be recorded in date order; a run that is already recorded is skipped.
    """
    current = history.read().filter(isnull("valid_to"))
    changes = build_change_feed(
        current, measures, BRANCH_MONTH_KEY, MEASURE_COLUMNS
    ).filter("change != 'delete'")
    new_versions = changes.select(
        *BRANCH_MONTH_KEY, lit(run_date).alias("valid_from"), "new.*"
    )
    superseded = current.join(new_versions, list(BRANCH_MONTH_KEY), "left_semi")
    closed = superseded.withColumn("valid_to", lit(run_date))
    history.upsert(
        closed.unionByName(new_versions, allowMissingColumns=True), run_date.toordinal()
    )


def snapshot_as_of(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the versions that were valid on ``as_of``."""
    return versions.filter(
        (col("valid_from") <= as_of) & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def fact_run_history(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = MONTHLY_RUN_DATES,
    output: str | None = None,
) -> DataFrame:
    """Replay a series of runs and return every version of each branch's monthly measures."""
    history = history_table(spark, output or new_temp_path(spark, "run_history"))
    with materialized(
        measures_by_arrival_date(*read_lines_and_reviews(spark, data_dir))
    ) as increments:
        for run_date in sorted(run_dates):
            visible = increments.filter(col("seen_from") <= run_date)
            record_run(
                history,
                visible.groupBy(*BRANCH_MONTH_KEY).agg(*sum_columns(*MEASURE_COLUMNS)),
                run_date,
            )
    return history.read()
