"""Audits of the product fact table's eligibility filter and its sensitivity to thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from kitchenstars.operators.facts import (
    is_eligible,
    compute_product_totals,
    build_sales_with_stars,
)
from kitchenstars.settings import PERCENTILE_ACCURACY, ProductEligibility, Selection
from kitchenstars.sources.scans import read_selected_inputs


def product_gate_stats(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    gate: ProductEligibility = ProductEligibility(),
) -> DataFrame:
    """Return each product's sales span, review count, days per review and eligibility flag."""
    sales = build_sales_with_stars(*read_selected_inputs(spark, data_dir, selection))
    return compute_product_totals(sales).withColumn("kept", is_eligible(gate))


def product_gate_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 1, 15),
    selection: Selection = Selection(),
    gate: ProductEligibility = ProductEligibility(),
) -> DataFrame:
    """Find products whose eligibility differs between a full and an incremental refresh.

    Eligibility is evaluated only on the rows each run reads, so these products show up
    intermittently in dashboards.
    """

    def get_run_stats(prefix: str, as_of: date | None) -> DataFrame:
        stats = product_gate_stats(
            spark, data_dir, replace(selection, as_of=as_of), gate
        )
        return stats.drop("coeff").toDF(
            "product_name", f"{prefix}_days", f"{prefix}_reviews", prefix
        )

    return (
        get_run_stats("history", None)
        .join(get_run_stats("window", as_of), "product_name", "full")
        .fillna(False)
        .filter(col("history") != col("window"))
        .select(
            "product_name",
            when(col("history"), "history").otherwise("window").alias("kept_in"),
            "history_days",
            "history_reviews",
            "window_days",
            "window_reviews",
        )
    )


def gate_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    coeffs: Sequence[float] = (0, 1, 2, 4, 8, 16),
    review_counts: Sequence[int] = (0, 2, 4, 9, 19),
    selection: Selection = Selection(),
) -> DataFrame:
    """Count eligible products and their reviews for each threshold pair in a single aggregation."""
    outcomes = []
    for thresholds in (
        ProductEligibility(coeff, count) for coeff in coeffs for count in review_counts
    ):
        eligible_reviews = when(is_eligible(thresholds), col("n_reviews"))
        n_reviews = coalesce(F.sum(eligible_reviews), lit(0))
        outcome = struct(
            lit(thresholds.min_coeff).alias("min_coeff"),
            lit(thresholds.min_reviews).alias("min_reviews"),
            F.count(eligible_reviews).alias("n_products"),
            n_reviews.alias("n_reviews"),
            try_divide(n_reviews, F.sum("n_reviews")).alias("review_share"),
        )
        outcomes.append(outcome)
    products = product_gate_stats(spark, data_dir, selection)
    return products.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def coeff_percentiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = range(10, 100, 10),
    selection: Selection = Selection(),
) -> DataFrame:
    """Compute percentiles of days per review across products, to tune the eligibility threshold."""
    probabilities = [percent / 100 for percent in percents]
    summary = product_gate_stats(spark, data_dir, selection).agg(
        lit(list(percents)).alias("percent"),
        F.count("coeff").alias("n_products"),
        percentile_approx("coeff", probabilities, PERCENTILE_ACCURACY).alias("coeff"),
    )
    percentiles = summary.select("n_products", inline(arrays_zip("percent", "coeff")))
    return percentiles.select("percent", "n_products", "coeff")
