"""Reports based on sketches and samples, which avoid repeated full scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from kitchenstars.functions.calendar import order_date, seconds_between, year_month
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.operators.ratings import get_distinct_orders, filter_valid_ratings
from kitchenstars.settings import PERCENTILE_ACCURACY
from kitchenstars.sources.tables import read_lines_and_reviews, read_table
from kitchenstars.workspace import save, new_temp_path

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
DELAY_PERCENTS = (50, 90, 99)


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Count product lines and build HLL sketches of orders and products per brand and day."""
    return (
        drop_null_rows(
            keep_product_lines(lines), "order_id", "brand_id", "product_name"
        )
        .groupBy("brand_id", order_date())
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            # HLL sketches ignore empty strings, so hash the name to include them.
            hll_sketch_agg(xxhash64("product_name"), SKETCH_BITS).alias("products"),
        )
    )


def merge_sketches(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge ``daily_sketches`` by ``keys`` and estimate distinct order and product counts."""
    return sketches.groupBy(*keys).agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )


def distinct_orders_rollup(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Estimate distinct orders and products per brand, monthly and overall, from daily sketches."""
    sketches = daily_sketches(read_table(spark, data_dir, "order_lines"))
    saved_sketches = save(
        sketches, output_path or new_temp_path(spark, "daily_sketches")
    )
    period = explode(array(year_month(col("date")), lit("all")))
    return merge_sketches(
        saved_sketches.withColumn("period", period), "brand_id", "period"
    )


def review_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order-to-review delay quantiles, for sizing the refresh lookback window."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    order_time = F.min("created_datetime").alias("placed_at")
    review_time = F.min("reviewed_at").alias("given_at")
    orders = keep_product_lines(lines).groupBy("country", "order_id").agg(order_time)
    ratings = (
        filter_valid_ratings(reviews).groupBy("order_id", "score").agg(review_time)
    )
    delay = seconds_between(col("placed_at"), col("given_at"))
    quantiles = percentile_approx(
        delay, [p / 100 for p in DELAY_PERCENTS], PERCENTILE_ACCURACY
    )
    return (
        salted_join(orders, ratings, "order_id")
        .filter(col("given_at") >= col("placed_at"))
        .groupBy("country", "score")
        .agg(
            count("*").alias("n_ratings"),
            *(
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(DELAY_PERCENTS)
            ),
        )
    )


def review_audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample rated orders for manual follow-up, stratified by branch and score.

    Orders are ranked by hash, so selection is uniform within each stratum and deterministic for a
    given ``seed``.
    """
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    stratum_keys = ["branch_id", "score"]
    scores = filter_valid_ratings(reviews).select("order_id", "score").distinct()
    population = salted_join(
        get_distinct_orders(lines, "branch_id"), scores, "order_id"
    )
    sample_hash = xxhash64(lit(seed), *stratum_keys, "order_id")
    sample = top_per_group(
        population, stratum_keys, [sample_hash, "order_id"], sample_size
    )
    stratum_sizes = population.groupBy(stratum_keys).agg(
        count("*").alias("n_population")
    )
    weight = col("n_population") / least("n_population", lit(sample_size))
    return sample.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        col("place").alias("pick"),
        "order_id",
        "n_population",
        weight.alias("weight"),
    )
