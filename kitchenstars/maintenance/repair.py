"""Repair the slot fact table when order lines or reviews arrive after the refresh window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, collect_set, isnotnull, lit

from kitchenstars.functions.calendar import partition_date, order_date, review_month
from kitchenstars.operators import facts
from kitchenstars.operators.cleaning import drop_null_rows
from kitchenstars.operators.joins import join_aggregate, salted_join
from kitchenstars.schemas import BOOLEAN, SLOT_FACT, build_schema
from kitchenstars.settings import Selection, SlotBounds
from kitchenstars.sinks.dated import DatedTable, Slice, WriteResult
from kitchenstars.sinks.parquet import ParquetTable
from kitchenstars.sources.scans import filed_before, read_selected_inputs
from kitchenstars.workspace import materialize, materialized, new_temp_path

BRANCH_DAY_KEY = ("branch_id", "date")


def find_affected_branch_days(
    lines: DataFrame, reviews: DataFrame, since: date
) -> DataFrame:
    """Find branch-days with lines in partitions from ``since`` on, or reviews from that month on.

    Returns one row per branch-day and partition date (``filed``) containing its lines. This scans
    the ids and timestamps of all lines once, since a late review may belong to an order of any age.
    """
    reviewed = (
        reviews.filter(review_month() >= since.replace(day=1))
        .select("order_id")
        .distinct()
    )
    orders = lines.select(
        "order_id", "branch_id", order_date(), partition_date().alias("filed")
    )
    orders = drop_null_rows(orders, *BRANCH_DAY_KEY).distinct()
    has_new_data = (col("filed") >= since) | isnotnull("reviewed")
    return (
        join_aggregate(orders, reviewed.withColumn("reviewed", lit(True)), "order_id")
        .groupBy(*BRANCH_DAY_KEY, "filed")
        .agg(bool_or(has_new_data).alias("touched"))
        .withColumn(
            "touched", bool_or("touched").over(Window.partitionBy(*BRANCH_DAY_KEY))
        )
        .filter("touched")
        .drop("touched")
    )


def repair_slot_fact(
    table: DatedTable,
    lines: DataFrame,
    reviews: DataFrame,
    since: date,
    selection: Selection = Selection(),
    bounds: SlotBounds = SlotBounds(),
) -> WriteResult:
    """Rebuild the affected branch-days from all product lines and reviews of a selection.

    Only partitions containing their lines are read in full, and only their reviews are aggregated.
    Only the affected dates are overwritten, preserving other branches' rows on those dates. If the
    table has a ``rebuilt`` column, it is set to true on the rebuilt rows.
    """
    with materialized(
        find_affected_branch_days(lines, reviews, since)
    ) as affected_days:
        dates, partition_dates = affected_days.agg(
            collect_set("date"), collect_set("filed")
        ).first()
        pruned_lines = lines.filter(
            partition_date().isin(partition_dates) & order_date().isin(dates)
        )
        slots = facts.get_line_slots(pruned_lines, bounds=bounds)
        affected_slots = salted_join(
            slots, affected_days, *BRANCH_DAY_KEY, how="left_semi"
        )
        affected_slots = materialize(affected_slots.distinct())
        order_ids = affected_slots.select("order_id").distinct()
        affected_reviews = salted_join(reviews, order_ids, "order_id", how="left_semi")
        histogram = facts.build_slot_histogram(
            facts.with_stars(affected_slots, affected_reviews)
        )
        rebuilt = facts.as_slot_fact(histogram, selection.app).withColumn(
            "rebuilt", lit(True)
        )
        existing = table.read().filter(
            Slice(selection.scope, dates=tuple(dates)).condition()
        )
        unaffected = salted_join(
            existing, affected_days, *BRANCH_DAY_KEY, how="left_anti"
        )
        batch = rebuilt.unionByName(unaffected, allowMissingColumns=True)
        return table.replace_dates(batch, dates, selection.scope)


def repair_late_dates(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    selection: Selection = Selection(),
    output: str | None = None,
) -> DataFrame:
    """Build the slot fact from partitions before ``since``, then repair it with the later data."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    path = output or new_temp_path(spark, "slot_fact")
    table = ParquetTable(spark, path, build_schema(SLOT_FACT, rebuilt=BOOLEAN))
    initial_fact = facts.slot_fact(*filed_before(lines, reviews, since), selection.app)
    table.replace(initial_fact.withColumn("rebuilt", lit(False)), selection.scope)
    repair_slot_fact(table, lines, reviews, since, selection)
    return table.read()
