"""Date, time slot and weekend expressions, based on stored wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_date,
    substring,
    trunc,
    unix_date,
    when,
)

from kitchenstars.settings import SLOT_LABELS, SlotBounds

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SLOT_NAMES = ("early", "breakfast", "lunch", "afternoon", "dinner")
FRIDAY = DAY_NAMES.index("Friday")
DINNER = SLOT_NAMES.index("dinner")


def order_date() -> Column:
    """Return the date the order was placed as ``date``."""
    return col("created_datetime").cast("date").alias("date")


def order_week() -> Column:
    """Return the Monday of the order's week as ``week_start``."""
    return trunc(order_date(), "week").alias("week_start")


def order_month() -> Column:
    """Return the first day of the order's month as ``month``."""
    return trunc(order_date(), "month").alias("month")


def order_hour() -> Column:
    """Return the hour (0-23) the order was placed as ``hour``."""
    return F.hour("created_datetime").alias("hour")


def order_slot(bounds: SlotBounds = SlotBounds()) -> Column:
    """Return the index (0-4) of the order's time slot as ``slot``.

    Jobs shuffle the index and add the label only to the final result.
    """
    hour = order_hour()
    return sum((hour >= start).cast("int") for start in bounds.starts).alias("slot")


def hour_index(timestamp: Column) -> Column:
    """Return whole wall-clock hours since the epoch, so consecutive hours differ by one."""
    return unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def partition_date() -> Column:
    """Return an order line's partition date."""
    return make_date("year", "month", "day")


def partition_month() -> Column:
    """Return the first day of an order line's partition month."""
    return make_date("year", "month", lit(1))


def review_month() -> Column:
    """Return the first day of a review's partition month."""
    return col("year_month").cast("date")


def year_month(date_col: Column) -> Column:
    """Format a date or wall-clock timestamp as ``yyyy-MM``."""
    return substring(date_col.cast("date").cast("string"), 1, 7)


def slot_label(slot: Column) -> Column:
    """Return the dashboard label for a slot index as ``slot_time``."""
    return lit(list(SLOT_LABELS))[slot].alias("slot_time")


def is_weekend(date_col: Column, slot: Column) -> Column:
    """Return whether a slot falls between the start of Friday dinner and the end of Sunday."""
    weekday = F.weekday(date_col)
    return (weekday > FRIDAY) | ((weekday == FRIDAY) & (slot == DINNER))


def calendar_labels(date_col: Column, slot: Column) -> dict[str, Column]:
    """Return the fact tables' six calendar columns for a date and slot index, keyed by name."""
    weekend = is_weekend(date_col, slot)
    label = slot_label(slot)
    return {
        "weekday": F.weekday(date_col),
        "day_name": lit(list(DAY_NAMES))[F.weekday(date_col)],
        "is_weekend": weekend,
        "is_week": ~weekend,
        "slot_time": label,
        "slot_weektime": concat(when(weekend, "weekend_").otherwise("week_"), label),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole wall-clock seconds from ``start`` to ``end``, ignoring daylight saving time."""
    return (end - start).cast("long")
