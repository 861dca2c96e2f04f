"""Compact order lines into a deduplicated copy where any partition range covers complete days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, day, month, year

from kitchenstars.functions.calendar import partition_date, order_date
from kitchenstars.schemas import LINE_PARTITION_COLUMNS
from kitchenstars.session import create_sort_session
from kitchenstars.sources.folders import write_partitioned
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import save, new_temp_path


def deduplicate_and_repartition_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and repartition them by order date, adding ``n_copies`` and ``moved``.

    Range partitioning by time lets one shuffle colocate duplicates and cluster the output partitions.
    """
    order_day = order_date()
    partition_values = {
        "year": year(order_day),
        "month": month(order_day),
        "day": day(order_day),
    }
    return (
        lines.repartitionByRange("country", "app", "created_datetime", "order_id")
        .groupBy(*lines.drop(*partition_values).columns)
        .agg(
            count("*").alias("n_copies"),
            bool_and(partition_date() != order_day).alias("moved"),
        )
        .withColumns(partition_values)
    )


def compact_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write deduplicated, repartitioned lines to a new dataset and return per-partition statistics."""
    spark = lines.sparkSession
    staging_path = new_temp_path(spark, "refiled")
    compacted = save(
        deduplicate_and_repartition_lines(lines),
        staging_path,
        create_sort_session(spark),
    )
    write_partitioned(
        compacted.select(lines.columns), path, LINE_PARTITION_COLUMNS, gathered=True
    )
    staged = spark.read.schema(compacted.schema).parquet(staging_path)
    written = spark.read.schema(lines.schema).parquet(path)
    row_counts = written.groupBy(*LINE_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows")
    )
    cleanup_stats = staged.groupBy(*LINE_PARTITION_COLUMNS).agg(
        F.sum(col("n_copies") - 1).alias("n_removed"),
        count_if("moved").alias("n_moved"),
    )
    return row_counts.join(cleanup_stats, list(LINE_PARTITION_COLUMNS))


def compact_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite order lines without duplicates, moving late arrivals to their order date partition."""
    lines = read_table(spark, data_dir, "order_lines")
    return compact_lines(lines, output or new_temp_path(spark, "order_lines"))
