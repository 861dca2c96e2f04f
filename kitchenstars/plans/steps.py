"""Intermediate steps from the raw tables to the fact tables, for tracing a metric to its source.

The steps use the same operators as the refresh job. Row-level steps process the whole table.
Steps from the join onward read a single selection, as the job does, so their results reconcile
with its fact tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kitchenstars.functions.scores import rating_count
from kitchenstars.operators import cleaning, facts
from kitchenstars.operators.joins import salted_join
from kitchenstars.plans.facts import fact_slot_scores
from kitchenstars.schemas import (
    DATE,
    LONG,
    SELLER_COLUMNS,
    SLOT_DIMENSIONS,
    SLOT_FACT,
    STAR_COLUMNS,
    STRING,
    create_empty_df,
    build_schema,
)
from kitchenstars.settings import CHANNELS, ProductEligibility, Selection
from kitchenstars.sources.exports import with_parse_error
from kitchenstars.sources.scans import read_selected_inputs, list_scopes
from kitchenstars.sources.tables import read_table, table_path


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten review columns used by the job, excluding partition columns."""
    return cleaning.select_review_columns(read_table(spark, data_dir, "reviews"))


def normalize_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized tag of each review."""
    reviews = read_table(spark, data_dir, "reviews")
    tags = reviews.select("order_id", col("option").alias("raw_option"), "option")
    normalized = cleaning.apply_synonyms(
        tags, read_table(spark, data_dir, "option_synonyms")
    )
    return normalized.withColumnRenamed("option", "score_option")


def filter_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the order lines to product lines."""
    return cleaning.keep_product_lines(read_table(spark, data_dir, "order_lines"))


def drop_topping_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the four topping columns from the order lines."""
    return cleaning.without_toppings(read_table(spark, data_dir, "order_lines"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop order lines with a null in any branch or brand grouping key."""
    return cleaning.drop_null_rows(
        read_table(spark, data_dir, "order_lines"), *SELLER_COLUMNS
    )


def order_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock hour of each order line."""
    return _load_line_features(spark, data_dir, "hour")


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's reporting date, which also applies to its order's ratings."""
    return _load_line_features(spark, data_dir, "date")


def slot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day slot of each order line."""
    return _load_line_features(spark, data_dir, "hour", "slot_time")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday number (Monday = 0) and English day name of each order line."""
    return _load_line_features(spark, data_dir, "weekday", "day_name")


def weekend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each order line as weekday or weekend. The weekend starts at Friday's dinner slot."""
    return _load_line_features(spark, data_dir, "is_weekend", "is_week")


def slot_weektime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot of each order line with a week or weekend prefix."""
    return _load_line_features(spark, data_dir, "slot_weektime")


def join_orders_reviews(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Left join product lines to their order's reviews, keeping unreviewed lines."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    return facts.join_reviews(cleaning.without_toppings(lines), reviews)


def distinct_order_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the slot fact's input: one row per order, slot and star vector."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    vectors = facts.get_distinct_star_vectors(reviews)
    joined = salted_join(facts.get_order_slots(lines), vectors, "order_id", how="left")
    return _select_with_dimensions(joined, "order_id", *STAR_COLUMNS)


def distinct_order_options(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the tag fact's input: one row per order, slot, normalized tag and star vector."""
    lines, reviews = _read_normalized_inputs(spark, data_dir, selection)
    orders = facts.get_order_slots(lines)
    vectors = facts.get_distinct_star_vectors(reviews, "option").withColumnRenamed(
        "option", "score_option"
    )
    joined = salted_join(orders, vectors, "order_id")
    return _select_with_dimensions(joined, "order_id", "score_option", *STAR_COLUMNS)


def distinct_order_products(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the product fact's input: one row per order, slot, product and star vector."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    sales = facts.get_order_slots(
        cleaning.drop_null_rows(lines, "product_name"), "product_name"
    )
    joined = salted_join(
        sales, facts.get_distinct_star_vectors(reviews), "order_id", how="left"
    )
    return _select_with_dimensions(joined, "order_id", "product_name", *STAR_COLUMNS)


def join_counts_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute each slot's order count and star histogram in a single aggregation."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    histogram = facts.build_slot_histogram(
        facts.with_stars(facts.get_order_slots(lines), reviews)
    )
    return _select_with_dimensions(histogram, "n_orders", *STAR_COLUMNS)


def agg_slot_orders(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Count orders per slot. An order with two distinct ratings is counted twice."""
    return join_counts_scores(spark, data_dir, selection).drop(*STAR_COLUMNS)


def agg_slot_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the star histogram of each slot, with zeros for slots without ratings."""
    return join_counts_scores(spark, data_dir, selection).drop("n_orders")


def row_sum_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the star histogram and total rating count of each slot."""
    return agg_slot_scores(spark, data_dir, selection).withColumn(
        "score_n_orders", rating_count()
    )


def agg_option_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the review count and star histogram per slot and normalized tag."""
    lines, reviews = _read_normalized_inputs(spark, data_dir, selection)
    histogram = facts.build_option_histogram(facts.get_order_slots(lines), reviews)
    return _select_with_dimensions(
        histogram, "score_option", "n_reviews", *STAR_COLUMNS
    )


def agg_product_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the star histogram per slot and product, before the eligibility filter."""
    return _build_product_rows(_load_sales(spark, data_dir, selection))


def window_product_span(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return each slot and product with the days between the product's first and last sale.

    The span is aggregated and joined back to avoid skew: a window would send all rows of a best
    seller to a single task.
    """
    sales = _load_sales(spark, data_dir, selection)
    spans = facts.compute_product_totals(sales).select("product_name", "days_product")
    histogram = _build_product_rows(sales)
    return salted_join(histogram, spans, "product_name").select(
        *histogram.columns, "days_product"
    )


def agg_product_totals(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute each product's sales span and review count across all branches and brands."""
    return review_coefficient(spark, data_dir, selection).drop("coeff")


def review_coefficient(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute each product's days on sale per review, or null if it has no reviews."""
    return facts.compute_product_totals(_load_sales(spark, data_dir, selection))


def filter_eligible_products(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    eligibility: ProductEligibility = ProductEligibility(),
) -> DataFrame:
    """Return the products that meet the eligibility criteria."""
    return review_coefficient(spark, data_dir, selection).filter(
        facts.is_eligible(eligibility)
    )


def semi_join_products(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    eligibility: ProductEligibility = ProductEligibility(),
) -> DataFrame:
    """Compute the star histogram per slot and product, for eligible products only."""
    return _build_product_rows(
        facts.filter_eligible_sales(
            _load_sales(spark, data_dir, selection), eligibility
        )
    )


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the slot facts of every country and channel, labeled with the stored channel code."""
    scopes = list_scopes(spark, table_path(data_dir, "order_lines"))
    scope_facts = (
        fact_slot_scores(spark, data_dir, Selection(country, code))
        for country, channel in scopes
        for code in CHANNELS
        if CHANNELS[code] == channel
    )
    return reduce(DataFrame.union, scope_facts, create_empty_df(spark, SLOT_FACT))


def cast_fact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the IDs and dates of valid export lines with the strict cast used before writes."""
    valid_lines = with_parse_error(read_table(spark, data_dir, "export_lines")).filter(
        "problem IS NULL"
    )
    schema = build_schema(order_id=STRING, branch_id=LONG, brand_id=LONG, date=DATE)
    return cleaning.conform_to_schema(
        valid_lines.withColumnRenamed("created_datetime", "date"), schema
    )


def refresh_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date that a batch of all lines would overwrite, per country and channel."""
    slots = facts.get_line_slots(filter_product_lines(spark, data_dir), "app")
    return slots.groupBy("country", "app").agg(F.min("date").alias("cutoff"))


def _read_normalized_inputs(
    spark: SparkSession, data_dir: str, selection: Selection
) -> tuple[DataFrame, DataFrame]:
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    return lines, cleaning.apply_synonyms(
        reviews, read_table(spark, data_dir, "option_synonyms")
    )


def _load_sales(spark: SparkSession, data_dir: str, selection: Selection) -> DataFrame:
    return facts.build_sales_with_stars(
        *read_selected_inputs(spark, data_dir, selection)
    )


def _load_line_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    lines = facts.with_slot_features(read_table(spark, data_dir, "order_lines"))
    return lines.select("order_id", "created_datetime", *features)


def _select_with_dimensions(df: DataFrame, *columns: str) -> DataFrame:
    return facts.with_calendar_labels(df).select(*SLOT_DIMENSIONS.names, *columns)


def _build_product_rows(sales: DataFrame) -> DataFrame:
    return _select_with_dimensions(
        facts.build_product_histogram(sales), "product_name", *STAR_COLUMNS, "n_reviews"
    )
