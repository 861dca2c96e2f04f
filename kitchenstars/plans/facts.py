"""Queries for the three rating facts and their line-level detail, for one country and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenstars.operators import facts
from kitchenstars.operators.cleaning import apply_synonyms
from kitchenstars.schemas import SELLER_COLUMNS, SLOT_DIMENSIONS, STAR_COLUMNS
from kitchenstars.settings import Selection
from kitchenstars.sources.scans import read_selected_inputs
from kitchenstars.sources.tables import read_table


def fact_slot_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return order and star counts per branch, brand, date and slot."""
    return facts.slot_fact(
        *read_selected_inputs(spark, data_dir, selection), selection.app
    )


def fact_option_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return review and star counts per option (praise or complaint), branch, brand and slot."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    reviews = apply_synonyms(reviews, read_table(spark, data_dir, "option_synonyms"))
    return facts.option_fact(lines, reviews, selection.app)


def fact_product_scores(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return star counts for each eligible product per branch, brand, date and slot."""
    return facts.build_product_fact(
        *read_selected_inputs(spark, data_dir, selection), selection.app
    )


def enrich_slot_features(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Join product lines to their order's reviews and add calendar labels, for drill-down."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    lines = lines.select(
        "order_id", "created_datetime", *SELLER_COLUMNS, "country", "product_name"
    )
    reviews = apply_synonyms(reviews, read_table(spark, data_dir, "option_synonyms"))
    return facts.with_slot_features(facts.join_reviews(lines, reviews)).select(
        "order_id",
        "created_datetime",
        *SLOT_DIMENSIONS.names,
        "hour",
        "product_name",
        "score",
        "score_option",
        *STAR_COLUMNS,
    )
