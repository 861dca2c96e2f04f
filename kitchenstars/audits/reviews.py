"""Data quality checks for invalid reviews, orphan reviews and unmapped tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from kitchenstars.functions.calendar import review_month, year_month
from kitchenstars.functions.scores import has_valid_score, score_bit
from kitchenstars.functions.text import normalize_case_and_spaces
from kitchenstars.functions.values import all_not_null
from kitchenstars.operators.cleaning import drop_null_rows, is_product
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ratings import filter_valid_ratings
from kitchenstars.schemas import (
    REVIEW_PARTITION_COLUMNS,
    SELLER_COLUMNS,
    STAR_COLUMNS,
    STARS,
)
from kitchenstars.settings import CHANNELS, DEFAULT_APP
from kitchenstars.sources.tables import read_lines_and_reviews, read_table
from kitchenstars.workspace import new_temp_path

# The two rating types in the source data.
STAR_RATING = "RATE_AND_REVIEW_STARS"
SUPPORT_RATING = "SUPPORT_RATING_CLIENT_FEEDBACK"

# Reasons a reviewed order is excluded from the fact tables, in the order they are checked.
ORPHAN_REASONS = ("unknown_order", "other_scope", "no_product_line", "null_key")


def review_validation_status() -> Column:
    """Return a ``verdict`` column with the first check that a review fails, or ``ok``."""
    expected_flags = array(*((col("score") == star).cast("int") for star in STARS))
    return (
        when(isnull("order_id"), "no_order_id")
        .when(isnull("score"), "no_score")
        .when(~has_valid_score(), "bad_score")
        .when(~all_not_null(*STAR_COLUMNS), "missing_flag")
        .when(array(*STAR_COLUMNS) != expected_flags, "flag_mismatch")
        .when(isnull("reviewed_at"), "no_time")
        .when(col("year_month") != year_month(col("reviewed_at")), "wrong_month")
        .otherwise("ok")
        .alias("verdict")
    )


def review_flag_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count reviews by validation status in each monthly partition.

    Invalid rows are quarantined in ``output`` along with their ``verdict``.
    """
    validated = read_table(spark, data_dir, "reviews").select(
        "*", review_validation_status()
    )
    validated.filter("verdict != 'ok'").write.parquet(
        output or new_temp_path(spark, "quarantine")
    )
    partition_total = F.sum("n_rows").over(
        Window.partitionBy(*REVIEW_PARTITION_COLUMNS)
    )
    return (
        validated.groupBy(*REVIEW_PARTITION_COLUMNS, "verdict")
        .agg(count("*").alias("n_rows"))
        .withColumn("share", col("n_rows") / partition_total)
    )


def orphan_reviews(
    spark: SparkSession, data_dir: str, app: str = DEFAULT_APP
) -> DataFrame:
    """Find orders whose reviews are silently excluded from the fact tables, with the reason."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    reviewed_orders = (
        drop_null_rows(reviews.filter(col("app") == app), "order_id")
        .groupBy("country", "order_id")
        .agg(
            count("*").alias("n_review_rows"),
            F.min(when(has_valid_score(), col("score"))).alias("lowest_score"),
        )
    )
    checks_passed = (
        when(col("app") != CHANNELS[app], ORPHAN_REASONS.index("other_scope"))
        .when(is_product() & all_not_null(*SELLER_COLUMNS), len(ORPHAN_REASONS))
        .when(is_product(), ORPHAN_REASONS.index("null_key"))
        .otherwise(ORPHAN_REASONS.index("no_product_line"))
    )
    orders = lines.groupBy("order_id", col("country").alias("sold_in")).agg(
        F.max(checks_passed).alias("taken")
    )
    reason_index = (
        when(isnull("taken"), ORPHAN_REASONS.index("unknown_order"))
        .when(col("sold_in") == col("country"), col("taken"))
        .otherwise(ORPHAN_REASONS.index("other_scope"))
    )
    return (
        salted_join(reviewed_orders, orders, "order_id", how="left")
        .groupBy(reviewed_orders.columns)
        .agg(get(lit(list(ORPHAN_REASONS)), F.max(reason_index)).alias("reason"))
        .filter(isnotnull("reason"))
        .select("country", "order_id", "reason", "n_review_rows", "lowest_score")
    )


def support_rating_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact tables' assumption that support ratings are rare and match star ratings."""
    rating_type = col("rating_type")
    ratings = filter_valid_ratings(read_table(spark, data_dir, "reviews"))
    orders = (
        ratings.filter(rating_type.isin(STAR_RATING, SUPPORT_RATING))
        .groupBy("country", "app", "order_id")
        .agg(
            bit_or(when(rating_type == STAR_RATING, score_bit())).alias("stars"),
            bit_or(when(rating_type == SUPPORT_RATING, score_bit())).alias("support"),
        )
    )
    scores_agree = col("support").bitwiseAND(col("stars")) == col("support")
    return orders.groupBy("country", "app").agg(
        count("*").alias("n_orders"),
        count("support").alias("n_support"),
        count_if(isnull("stars")).alias("n_support_only"),
        count_if(scores_agree).alias("n_agree"),
        count_if(~scores_agree).alias("n_disagree"),
        (count("support") / count("*")).alias("support_share"),
    )


def unmapped_option_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags missing from the lookup, suggesting a match if only case or spacing differs."""
    synonyms = read_table(spark, data_dir, "option_synonyms")
    normalized_tag = normalize_case_and_spaces(col("option")).alias("folded")
    suggestions = synonyms.groupBy(normalized_tag).agg(
        F.min("score_option").alias("suggestion")
    )
    tags = (
        drop_null_rows(read_table(spark, data_dir, "reviews"), "option")
        .groupBy("option")
        .agg(
            count_distinct("order_id").alias("n_orders"),
            year_month(F.min(review_month())).alias("first_month"),
            year_month(F.max(review_month())).alias("last_month"),
        )
    )
    unmapped = tags.join(synonyms, "option", "left_anti").select("*", normalized_tag)
    return unmapped.join(suggestions, "folded", "left").drop("folded")
