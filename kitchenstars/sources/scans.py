"""Partition-pruned reads of one country and channel, over full history or the incremental window.

Spark lists the whole directory tree before pruning partitions, so these scans pass explicit paths
for the monthly partitions they need and never list or read the rest. Unpartitioned datasets are
filtered instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from kitchenstars import files
from kitchenstars.functions.calendar import partition_date
from kitchenstars.functions.values import all_equal
from kitchenstars.operators.cleaning import keep_product_lines, without_toppings
from kitchenstars.schemas import (
    ORDER_LINES,
    REVIEWS,
    STRING,
    create_empty_df,
    build_schema,
)
from kitchenstars.session import run_concurrently
from kitchenstars.settings import Selection
from kitchenstars.sources.checks import require_data_or_success_marker
from kitchenstars.sources.tables import read_validated, table_path


def line_filter(selection: Selection) -> Column:
    """Build the order line predicate for a selection.

    Date filters apply to the partition date. The incremental window has no upper bound.
    """
    predicate = all_equal(country=selection.country, app=selection.channel)
    if selection.as_of:
        predicate &= partition_date() >= selection.window_start
    if selection.filed_before:
        predicate &= partition_date() < selection.filed_before
    return predicate


def review_filter(selection: Selection) -> Column:
    """Build the review predicate for a selection. The window is exactly two monthly partitions."""
    predicate = all_equal(country=selection.country, app=selection.reviews_app)
    if selection.as_of:
        predicate &= col("year_month").isin(*selection.window_months)
    if selection.reviewed_before:
        predicate &= col("reviewed_at") < lit(selection.reviewed_before).cast(
            "timestamp_ntz"
        )
    return predicate


def filed_before(
    lines: DataFrame, reviews: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Filter lines and reviews to the daily and monthly partitions that ended before ``cutoff``."""
    return lines.filter(partition_date() < cutoff), reviews.filter(
        col("year_month") < f"{cutoff:%Y-%m}"
    )


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset is partitioned. A completed write with zero partitions counts."""
    require_data_or_success_marker(spark, path)
    names = files.list_directory(spark, path)
    return files.exists(spark, path) and all(
        name.startswith("country=") for name in names
    )


def list_scopes(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """List the distinct (country, app) pairs in a dataset. There are few enough to collect."""
    if is_partitioned(spark, path):
        country_paths = _list_partitions(spark, path, "country")
        return [
            (c, app)
            for c in country_paths
            for app in _list_partitions(spark, country_paths[c], "app")
        ]
    scopes = read_validated(
        spark, path, build_schema(country=STRING, app=STRING)
    ).distinct()
    return sorted(map(tuple, scopes.collect()))


def scan_lines(
    spark: SparkSession,
    path: str,
    selection: Selection,
    schema: StructType = ORDER_LINES,
) -> DataFrame:
    """Read the order lines for a selection, including all line types."""

    def list_window_paths(scope_path: str) -> list[str]:
        return [
            month_path
            for year, year_path in _list_partitions(spark, scope_path, "year").items()
            for month, month_path in _list_partitions(spark, year_path, "month").items()
            if date(int(year), int(month), 1) >= selection.window_start
        ]

    lines = _scan(spark, path, schema, selection, selection.channel, list_window_paths)
    return lines.filter(line_filter(selection))


def scan_product_lines(
    spark: SparkSession, path: str, selection: Selection
) -> DataFrame:
    """Read the product lines for a selection, without the topping columns."""
    return without_toppings(keep_product_lines(scan_lines(spark, path, selection)))


def scan_reviews(
    spark: SparkSession, path: str, selection: Selection, schema: StructType = REVIEWS
) -> DataFrame:
    """Read the reviews for a selection, with their raw tags."""

    def list_window_paths(scope_path: str) -> list[str]:
        month_paths = _list_partitions(spark, scope_path, "year_month")
        return [
            month_paths[month]
            for month in selection.window_months
            if month in month_paths
        ]

    reviews = _scan(
        spark, path, schema, selection, selection.reviews_app, list_window_paths
    )
    return reviews.filter(review_filter(selection))


def scan_inputs(
    spark: SparkSession, lines_path: str, reviews_path: str, selection: Selection
) -> tuple[DataFrame, DataFrame]:
    """Read the selected product lines and reviews, listing and validating both concurrently."""
    scans = [
        partial(scan_product_lines, spark, lines_path),
        partial(scan_reviews, spark, reviews_path),
    ]
    lines, reviews = run_concurrently(spark, lambda scan: scan(selection), scans)
    return lines, reviews


def read_selected_inputs(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> tuple[DataFrame, DataFrame]:
    """Read the selected product lines and reviews from the tables in ``data_dir``."""
    paths = table_path(data_dir, "order_lines"), table_path(data_dir, "reviews")
    return scan_inputs(spark, *paths, selection)


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    selection: Selection,
    app: str,
    list_window_paths: Callable[[str], Sequence[str]],
) -> DataFrame:
    if not is_partitioned(spark, path):
        return read_validated(spark, path, schema)
    scope_path = path
    for column, value in (("country", selection.country), ("app", app)):
        scope_path = _list_partitions(spark, scope_path, column).get(value)
        if scope_path is None:
            return create_empty_df(spark, schema)
    partition_paths = list_window_paths(scope_path) if selection.as_of else [scope_path]
    return (
        read_validated(spark, path, schema, partition_paths)
        if partition_paths
        else create_empty_df(spark, schema)
    )


def _list_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each value of a partition column to its directory under ``path``."""
    prefix = f"{column}="
    names = sorted(
        name for name in files.list_directory(spark, path) if name.startswith(prefix)
    )
    return {unquote(name.removeprefix(prefix)): f"{path}/{name}" for name in names}
