"""Sales and ratings of products and toppings. An order's ratings apply to every item in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    trunc,
)

from kitchenstars.functions.calendar import order_date, order_month
from kitchenstars.functions.scores import mean_score, sum_columns, wilson_lower_bound
from kitchenstars.functions.values import finite_or_null
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.pairs import find_frequent_pairs, with_item_details
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.operators.ratings import (
    get_orders_with_ratings,
    aggregate_ratings,
    with_ratings,
)
from kitchenstars.sources.tables import read_lines_and_reviews, read_table
from kitchenstars.workspace import materialize


def worst_products_per_brand(
    spark: SparkSession, data_dir: str, top_n: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Rank each brand's worst products by the Wilson lower bound of their low-rating share."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    sales = get_orders_with_ratings(
        lines, reviews, "brand_id", "product_name", rated_only=True
    )
    candidates = (
        aggregate_ratings(sales, "brand_id", "product_name")
        .filter((col("n_ratings") >= min_ratings) & (col("n_low") > 0))
        .withColumn("low_bound", wilson_lower_bound(col("n_low"), col("n_ratings")))
    )
    return top_per_group(
        candidates, ["brand_id"], [desc("low_bound"), "product_name"], top_n
    ).select("brand_id", "place", "product_name", "n_ratings", "n_low", "low_bound")


def product_pair_ratings(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return product pairs often ordered together, with their joint and individual mean ratings."""
    sales = get_orders_with_ratings(
        *read_lines_and_reviews(spark, data_dir), col("product_name").alias("item")
    )
    sales = materialize(sales.select("order_id", "item", "n_ratings", "star_sum"))
    item_totals = sales.groupBy("item").agg(*sum_columns("n_ratings", "star_sum"))
    item_means = item_totals.select("item", mean_score().alias("avg_score"))
    return with_item_details(find_frequent_pairs(sales, min_orders), item_means).select(
        col("a.item").alias("product_a"),
        col("b.item").alias("product_b"),
        "n_orders",
        "n_ratings",
        mean_score().alias("avg_together"),
        col("a.avg_score").alias("avg_a"),
        col("b.avg_score").alias("avg_b"),
    )


def product_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and ratings for product cohorts defined by month of first sale."""
    product_keys = ("country", "product_name")
    cohort_keys = ("country", "launch_month")
    sales = get_orders_with_ratings(
        *read_lines_and_reviews(spark, data_dir), *product_keys, order_date()
    )
    launch_date = F.min("date").over(Window.partitionBy(*product_keys))
    daily_sales = aggregate_ratings(sales, *product_keys, "date").withColumns(
        {
            "launch_month": trunc(launch_date, "month"),
            "age_weeks": floor(datediff("date", launch_date) / 7).cast("int"),
        }
    )
    weekly_sales = daily_sales.groupBy(*cohort_keys, "age_weeks").agg(
        count_distinct("product_name").alias("n_products"),
        *sum_columns("n_orders", "n_ratings", "star_sum"),
    )
    # Every product has a sale in its launch week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("n_products").over(Window.partitionBy(*cohort_keys))
    return weekly_sales.select(
        *cohort_keys,
        "age_weeks",
        cohort_size.alias("cohort_size"),
        "n_products",
        col("n_orders").alias("n_sales"),
        "n_ratings",
        mean_score().alias("avg_score"),
    )


def frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return each country's best sellers, which the product eligibility filter tends to exclude.

    Partial aggregation leaves one row per product before the shuffle, so exact counts cost about
    the same as a sketch.
    """
    lines = keep_product_lines(read_table(spark, data_dir, "order_lines"))
    counts = (
        drop_null_rows(lines, "country", "product_name")
        .groupBy("country", "product_name")
        .agg(count("*").alias("approx_lines"))
    )
    country_totals = counts.groupBy("country").agg(
        F.sum("approx_lines").alias("country_lines")
    )
    share = col("approx_lines") / col("country_lines")
    return salted_join(counts, country_totals, "country").filter(share >= min_share)


def topping_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage, revenue and ratings for toppings, which the fact tables exclude."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    group_keys = ("country", "month", "topping_id")
    order_totals = (
        drop_null_rows(lines.filter(col("type") == "topping"), "order_id", "topping_id")
        .groupBy("order_id", "country", order_month(), "topping_id")
        .agg(
            F.sum("topping_units").alias("units"),
            F.sum(finite_or_null(col("topping_units") * col("topping_price"))).alias(
                "amount"
            ),
        )
    )
    measures = ("n_orders", "units", "amount", "n_ratings")
    return (
        with_ratings(order_totals, reviews)
        .groupBy(*group_keys)
        .agg(*sum_columns(*measures, "star_sum"))
        .select(*group_keys, *measures, mean_score().alias("avg_score"))
    )
