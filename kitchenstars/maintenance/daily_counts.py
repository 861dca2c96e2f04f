"""Reload a daily order count table using each supported write mode.

Each job maintains two copies. In ``whole``, the batch replaces rows across the entire table; in
``scoped``, it replaces only rows for its own country and channel. Comparing them shows what an
unscoped write would delete.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from kitchenstars.functions.calendar import partition_date, partition_month, order_date
from kitchenstars.functions.values import all_equal
from kitchenstars.operators.ratings import get_distinct_orders
from kitchenstars.schemas import DATE, INT, LONG, STRING, build_schema
from kitchenstars.session import run_concurrently
from kitchenstars.settings import CHANNELS, DEFAULT_APP, DEFAULT_COUNTRY
from kitchenstars.sinks.dated import DatedTable, Scope, WriteResult
from kitchenstars.sinks.parquet import ParquetStore
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import cached, new_temp_path

DAILY_COUNTS_SCHEMA = build_schema(
    country=STRING, app=STRING, branch_id=LONG, date=DATE, n_orders=LONG, load_no=INT
)
DEFAULT_SCOPE = {"country": DEFAULT_COUNTRY, "app": CHANNELS[DEFAULT_APP]}

Writer = Callable[[DatedTable, DataFrame, Scope | None], WriteResult]


def daily_counts(lines: DataFrame, load_no: int) -> DataFrame:
    """Count orders by country, channel, branch and day, tagging each row with ``load_no``."""
    return (
        get_distinct_orders(lines, "country", "app", "branch_id", order_date())
        .groupBy("country", "app", "branch_id", "date")
        .agg(count("*").alias("n_orders"), lit(load_no).alias("load_no"))
    )


def sink_replace(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = date(2023, 12, 20),
    reload_from: date = date(2023, 9, 1),
    output: str | None = None,
) -> DataFrame:
    """Replace an initial load using partitions from ``reload_from`` onward; return both tables."""
    reload_filter = partition_date() >= reload_from
    return _reload(
        spark, data_dir, loaded_on, reload_filter, DatedTable.replace, output
    )


def sink_replace_from_date(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = date(2023, 12, 20),
    reload_month: date = date(2023, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Reload one month, replacing all rows from the batch's earliest date onward; return both tables."""
    reload_filter = partition_month() == reload_month.replace(day=1)
    return _reload(
        spark, data_dir, loaded_on, reload_filter, DatedTable.replace_from_date, output
    )


def _reload(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date,
    reload_filter: Column,
    writer: Writer,
    output: str | None,
) -> DataFrame:
    lines = read_table(spark, data_dir, "order_lines")
    initial_batch = daily_counts(lines.filter(partition_date() < loaded_on), load_no=1)
    reload_batch = daily_counts(
        lines.filter(all_equal(**DEFAULT_SCOPE) & reload_filter), load_no=2
    )
    store = ParquetStore(output or new_temp_path(spark, "daily_counts"))
    scopes = {"whole": None, "scoped": DEFAULT_SCOPE}

    def load_table(mode: str) -> DataFrame:
        table = store.table(spark, mode, DAILY_COUNTS_SCHEMA)
        table.replace(initial_batch)
        writer(table, reload_batch, scopes[mode])
        return table.read().select(lit(mode).alias("mode"), "*")

    with cached(initial_batch), cached(reload_batch):
        unscoped_df, scoped_df = run_concurrently(spark, load_table, scopes)
    return unscoped_df.union(scoped_df)
