"""Partitioned layout for order lines and reviews, and the scans that read it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenstars.operators.cleaning import apply_synonyms, select_review_columns
from kitchenstars.schemas import LINE_PARTITION_COLUMNS, REVIEW_PARTITION_COLUMNS
from kitchenstars.session import create_sort_session
from kitchenstars.settings import Selection
from kitchenstars.sources.scans import is_partitioned, scan_product_lines, scan_reviews
from kitchenstars.sources.tables import read_table, table_path
from kitchenstars.workspace import COMPRESSION_OPTIONS, new_temp_path

PARTITION_COLUMNS = {
    "order_lines": LINE_PARTITION_COLUMNS,
    "reviews": REVIEW_PARTITION_COLUMNS,
}
_SORT_COLUMNS = {
    "order_lines": ("brand_id", "branch_id", "order_id"),
    "reviews": ("score", "option"),
}


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    gathered: bool = False,
    **options: str,
) -> None:
    """Write a new partitioned dataset with one file per small partition and several per large one.

    Set ``gathered`` to skip the rebalance when rows are already clustered by the partition columns.
    """
    df = df if gathered else df.hint("rebalance", *partition_columns)
    df.write.options(**options).partitionBy(*partition_columns).parquet(path)


def create_partitioned_copy(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a partitioned copy of an input table to temporary storage and return its path.

    Sorting within each task first groups similar rows, which greatly improves shuffle compression.
    """
    path = new_temp_path(spark, table_name)
    partition_columns = PARTITION_COLUMNS[table_name]
    df = read_table(create_sort_session(spark), data_dir, table_name)
    sorted_df = df.sortWithinPartitions(
        F.hash(*partition_columns), *_SORT_COLUMNS[table_name]
    )
    write_partitioned(sorted_df, path, partition_columns, **COMPRESSION_OPTIONS)
    return path


def ensure_partitioned(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of an input table, or of a new partitioned copy if it is unpartitioned."""
    path = table_path(data_dir, table_name)
    return (
        path
        if is_partitioned(spark, path)
        else create_partitioned_copy(spark, data_dir, table_name)
    )


def scan_orders_history(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Read the product lines for one country and channel from the partitioned table."""
    return scan_product_lines(
        spark, ensure_partitioned(spark, data_dir, "order_lines"), selection
    )


def scan_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 1, 15),
    selection: Selection = Selection(),
) -> DataFrame:
    """Read the product lines in partitions from the start of the month before ``as_of`` onward."""
    return scan_orders_history(spark, data_dir, replace(selection, as_of=as_of))


def scan_reviews_history(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Read the reviews for one country from the partitioned table, with normalized tags."""
    reviews = scan_reviews(
        spark, ensure_partitioned(spark, data_dir, "reviews"), selection
    )
    return select_review_columns(
        apply_synonyms(reviews, read_table(spark, data_dir, "option_synonyms"))
    )


def scan_reviews_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 1, 15),
    selection: Selection = Selection(),
) -> DataFrame:
    """Read the review partitions for the ``as_of`` month and the prior one, with normalized tags."""
    return scan_reviews_history(spark, data_dir, replace(selection, as_of=as_of))
