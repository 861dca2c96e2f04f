"""Reports on the praise and complaint tags in customer reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
)

from kitchenstars.functions.calendar import order_month
from kitchenstars.functions.scores import (
    has_low_score,
    rating_measures,
    score_bit,
    star_overlap,
)
from kitchenstars.operators.cleaning import drop_null_rows
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.pairs import find_frequent_pairs, with_item_details
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.operators.ratings import (
    get_distinct_orders,
    aggregate_ratings,
    filter_valid_ratings,
)
from kitchenstars.sources.tables import read_lines_and_normalized_reviews, read_table
from kitchenstars.workspace import materialize


def top_complaint_tags(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the top complaint tags per branch and month, as shares of orders with a complaint."""
    lines, reviews = read_lines_and_normalized_reviews(spark, data_dir)
    group_cols = ["branch_id", "month"]
    # A null tag is the subtotal for all complaints. It has the most orders, so it ranks first.
    tag_or_total = explode(array("option", lit(None))).alias("score_option")
    complaints = drop_null_rows(reviews.filter(has_low_score()), "order_id", "option")
    complaints = complaints.select("order_id", tag_or_total).distinct()
    counts = (
        salted_join(
            get_distinct_orders(lines, "branch_id", order_month()),
            complaints,
            "order_id",
        )
        .groupBy(*group_cols, "score_option")
        .agg(count("*").alias("n_orders"))
    )
    ranked = top_per_group(
        counts, group_cols, [desc("n_orders"), "score_option"], top + 1
    )
    n_complaint_orders = F.max("n_orders").over(Window.partitionBy(group_cols))
    return ranked.select(
        *group_cols,
        (col("place") - 1).alias("place"),
        "score_option",
        "n_orders",
        (col("n_orders") / n_complaint_orders).alias("share"),
    ).filter(col("place") > 0)


def aggregate_order_tags(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per order and tag (``item``), with rating measures."""
    return (
        drop_null_rows(filter_valid_ratings(reviews), "option")
        .groupBy("order_id", col("option").alias("item"))
        .agg(bit_or(score_bit()).alias("scores"))
        .withColumns(rating_measures("scores"))
    )


def find_cooccurring_tags(order_tags: DataFrame, min_orders: int) -> DataFrame:
    """Return co-occurring tag pairs with their Jaccard similarity and star rating overlap.

    ``order_tags`` is the materialized output of ``aggregate_order_tags``.
    """
    pairs = find_frequent_pairs(order_tags.select("order_id", "item"), min_orders)
    union_size = col("a.n_orders") + col("b.n_orders") - col("n_orders")
    return with_item_details(pairs, aggregate_ratings(order_tags, "item")).select(
        col("a.item").alias("tag_a"),
        col("b.item").alias("tag_b"),
        "n_orders",
        (col("n_orders") / union_size).alias("jaccard"),
        star_overlap("a", "b").alias("star_overlap"),
    )


def tag_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Find candidate synonyms: raw tags that co-occur and have similar star ratings."""
    order_tags = materialize(
        aggregate_order_tags(read_table(spark, data_dir, "reviews"))
    )
    return find_cooccurring_tags(order_tags, min_orders)


def product_tag_lift(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Compute the lift of each product-tag pair, using all tagged orders as the baseline."""
    lines, reviews = read_lines_and_normalized_reviews(spark, data_dir)
    sales = get_distinct_orders(lines, col("product_name").alias("name"))
    tags = drop_null_rows(
        reviews.select("order_id", col("option").alias("name"))
    ).distinct()

    def build_items(df: DataFrame, other_df: DataFrame, is_tag: bool) -> DataFrame:
        order_ids = other_df.select("order_id").distinct()
        item = struct(lit(is_tag).alias("is_tag"), "name").alias("item")
        return salted_join(df, order_ids, "order_id", how="left_semi").select(
            "order_id", item
        )

    items = materialize(
        build_items(sales, tags, False).union(build_items(tags, sales, True))
    )
    pairs = find_frequent_pairs(
        items, min_orders, pairing=~col("a.is_tag") & col("b.is_tag")
    )
    total_orders = items.filter("item.is_tag").agg(count_distinct("order_id")).scalar()
    expected_orders = col("a.count").cast("double") * col("b.count") / total_orders
    return with_item_details(pairs, items.groupBy("item").count()).select(
        col("a.item.name").alias("product_name"),
        col("b.item.name").alias("score_option"),
        "n_orders",
        col("a.count").alias("product_orders"),
        col("b.count").alias("tag_orders"),
        (col("n_orders") / expected_orders).alias("lift"),
    )
