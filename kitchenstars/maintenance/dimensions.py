"""Dimension tables to complement the fact tables, which store names denormalized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    isnotnull,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from kitchenstars.functions.calendar import order_date
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import save, new_temp_path


def build_branch_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of branch names, using the name with the most orders each day."""
    name_counts = (
        drop_null_rows(lines, "order_id", "branch_id", "branch_name")
        .groupBy("branch_id", order_date(), "branch_name")
        .agg(count_distinct("order_id").alias("n_orders"))
    )
    daily_names = top_per_group(
        name_counts, ["branch_id", "date"], [desc("n_orders"), "branch_name"], 1
    )
    date_window = Window.partitionBy("branch_id").orderBy("date")
    version_window = Window.partitionBy("branch_id").orderBy("version")
    return (
        daily_names.withColumn(
            "renamed", ~equal_null(lag("branch_name").over(date_window), "branch_name")
        )
        .withColumn("version", count_if("renamed").over(date_window).cast("int"))
        .groupBy("branch_id", "version", "branch_name")
        .agg(F.min("date").alias("valid_from"), count("*").alias("n_days"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "branch_id", "version", "branch_name", "valid_from", "valid_to", "n_days"
        )
    )


def products(lines: DataFrame) -> DataFrame:
    """Return sale dates, order/branch/brand counts and the main brand per country and product name.

    Distinct counts are aggregated separately so each reads only the columns it needs. In a single
    aggregation, Spark would shuffle every line once per count.
    """
    product_key = ["country", "product_name"]
    sales = drop_null_rows(keep_product_lines(lines), "order_id", "product_name")
    order_counts = sales.groupBy(product_key).agg(
        count_distinct("order_id").alias("n_orders")
    )
    sales_stats = sales.groupBy(product_key).agg(
        F.min(order_date()).alias("first_date"),
        F.max(order_date()).alias("last_date"),
        count_distinct("branch_id").alias("n_branches"),
    )
    brand_sort_key = when(isnotnull("brand_id"), struct(-col("n_orders"), "brand_id"))
    brand_stats = (
        sales.groupBy(*product_key, "brand_id")
        .agg(count_distinct("order_id").alias("n_orders"))
        .groupBy(product_key)
        .agg(
            count("brand_id").alias("n_brands"),
            min_by("brand_id", brand_sort_key).alias("main_brand_id"),
        )
    )
    columns = (
        "first_date",
        "last_date",
        "n_orders",
        "n_branches",
        "n_brands",
        "main_brand_id",
    )
    return (
        sales_stats.join(order_counts, product_key)
        .join(brand_stats, product_key)
        .select(*product_key, *columns)
    )


def dim_branch_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the branch name history, which links a branch's fact rows across renames."""
    name_history = build_branch_name_history(read_table(spark, data_dir, "order_lines"))
    return save(name_history, output or new_temp_path(spark, "dim_branch"))


def dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product dimension table."""
    product_dim = products(read_table(spark, data_dir, "order_lines"))
    return save(product_dim, output or new_temp_path(spark, "dim_product"))
