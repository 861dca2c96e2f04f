"""Data quality checks for order lines that a refresh would drop or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    when,
)

from kitchenstars.functions.calendar import partition_date, order_date
from kitchenstars.functions.values import all_not_null
from kitchenstars.operators.cleaning import (
    drop_null_rows,
    is_product,
    keep_product_lines,
)
from kitchenstars.operators.facts import get_order_slots, with_stars
from kitchenstars.operators.joins import salted_join
from kitchenstars.schemas import LINE_PARTITION_COLUMNS, SELLER_COLUMNS
from kitchenstars.settings import Selection
from kitchenstars.sources.scans import scan_lines, scan_reviews
from kitchenstars.sources.tables import read_table, table_path


def order_lines_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, null keys, unknown types and late-arriving lines per daily partition."""
    lines = read_table(spark, data_dir, "order_lines")
    days_late = datediff(partition_date(), order_date())
    checks = {
        "n_no_order_id": isnull("order_id"),
        "n_null_key": ~all_not_null(*SELLER_COLUMNS),
        "n_no_product_name": is_product() & isnull("product_name"),
        "n_unknown_type": isnull("type") | ~col("type").isin("product", "topping"),
        "n_late": days_late > 0,
    }
    n_rows = col("count")
    # Repartition first: duplicates are rare, so map-side aggregation would only use up memory
    # and spill.
    return (
        lines.repartition("order_id", "created_datetime", "branch_id")
        .groupBy(lines.columns)
        .count()
        .groupBy(*LINE_PARTITION_COLUMNS)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows - 1).alias("n_repeats"),
            *(
                F.sum(when(failed, n_rows).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ),
            greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        )
    )


def conflicting_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting timestamps, branches, brands or channels.

    These orders may be double-counted. Distinct counts are expensive, so they are computed only
    for the few orders with multiple headers.
    """
    distinct_count_columns = {
        "n_times": ["created_datetime"],
        "n_branches": ["branch_id"],
        "n_branch_names": ["branch_name"],
        "n_brands": ["brand_id"],
        "n_brand_names": ["brand_name"],
        "n_scopes": ["country", "app"],
    }
    headers = (
        drop_null_rows(read_table(spark, data_dir, "order_lines"), "order_id")
        .withColumn("filed", partition_date())
        .select(
            "order_id", "created_datetime", *SELLER_COLUMNS, "country", "app", "filed"
        )
        .distinct()
    )
    multi_header_orders = headers.groupBy("order_id").count().filter(col("count") > 1)
    return (
        salted_join(headers, multi_header_orders, "order_id", how="left_semi")
        .groupBy("order_id")
        .agg(
            *(
                count_distinct(*cols).alias(name)
                for name, cols in distinct_count_columns.items()
            ),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
        )
        .filter(greatest(*distinct_count_columns) > 1)
    )


def order_count_reconciliation(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Reconcile daily order counts between the source and the slot fact table.

    Orders are dropped if they have no product line or no seller. They are counted again
    (``n_extra``) for each additional rating, slot, branch or brand.
    """
    lines = scan_lines(spark, table_path(data_dir, "order_lines"), selection)
    lines = drop_null_rows(lines, "order_id")
    reviews = scan_reviews(spark, table_path(data_dir, "reviews"), selection)
    # Null if the order has no product lines; otherwise, whether any has a complete seller key.
    is_counted = bool_or(when(is_product(), all_not_null(*SELLER_COLUMNS)))
    source_counts = (
        lines.groupBy(order_date(), "order_id")
        .agg(is_counted.alias("counted"))
        .groupBy("date")
        .agg(
            count("*").alias("n_source"),
            count_if(isnull("counted")).alias("n_no_product"),
            count_if(~col("counted")).alias("n_null_key"),
            count_if("counted").alias("n_counted"),
        )
    )
    fact_counts = (
        with_stars(
            get_order_slots(keep_product_lines(lines)).select("order_id", "date"),
            reviews,
        )
        .groupBy("date")
        .agg(F.sum(coalesce("n_vectors", lit(1))).alias("fact_orders"))
    )
    joined = source_counts.join(fact_counts, "date", "left").fillna(0)
    return joined.withColumn("n_extra", col("fact_orders") - col("n_counted"))
