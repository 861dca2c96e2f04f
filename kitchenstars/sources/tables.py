"""Readers for the input tables in a data directory, each stored as ``<table_name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kitchenstars import schemas
from kitchenstars.operators.cleaning import apply_synonyms
from kitchenstars.settings import TAG_SYNONYMS
from kitchenstars.sources.checks import require_data_or_success_marker, validate_files

TABLE_SCHEMAS = {
    "order_lines": schemas.ORDER_LINES,
    "reviews": schemas.REVIEWS,
    "export_lines": schemas.EXPORT_LINES,
    "export_reviews": schemas.EXPORT_REVIEWS,
    "option_synonyms": schemas.OPTION_SYNONYMS,
    "refresh_requests": schemas.REFRESH_REQUESTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a partitioned directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_validated(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_paths: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet dataset, or only the given partitions, with an explicit schema.

    Raises ``InputError`` for an empty directory, an unreadable file or a missing column.
    """
    require_data_or_success_marker(spark, path)
    validate_files(spark, path, schema, partition_paths)
    options = {"basePath": path} if partition_paths else {}
    paths = partition_paths or [path]
    return (
        spark.read.options(**options)
        .schema(schema)
        .parquet(*paths)
        .select(schema.names)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an entire input table."""
    return read_validated(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_lines_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all order lines and reviews."""
    return read_table(spark, data_dir, "order_lines"), read_table(
        spark, data_dir, "reviews"
    )


def read_lines_and_normalized_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all order lines and reviews, replacing raw review tags with normalized ones."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    return lines, apply_synonyms(
        reviews, read_table(spark, data_dir, "option_synonyms")
    )


def read_synonyms(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the raw-to-normalized tag lookup from ``path``, defaulting to the built-in mapping."""
    if path:
        return read_validated(spark, path, schemas.OPTION_SYNONYMS)
    rows = [
        {"option": raw, "score_option": normalized}
        for raw, normalized in TAG_SYNONYMS.items()
    ]
    return schemas.create_small_df(spark, rows, schemas.OPTION_SYNONYMS)
