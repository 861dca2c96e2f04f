"""Change feed between two snapshots of a fact table, so dashboards can load incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, struct, when

from kitchenstars.operators.facts import build_product_fact
from kitchenstars.schemas import SLOT_KEY, STAR_COLUMNS
from kitchenstars.settings import Selection
from kitchenstars.sources.scans import filed_before, read_selected_inputs


def build_change_feed(
    old_df: DataFrame,
    new_df: DataFrame,
    key_columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots. Keys must be non-null.

    The ``old`` and ``new`` columns hold each side's measures as a struct, or null if it has no row.
    """
    before = old_df.select(*key_columns, struct(*measures).alias("old"))
    after = new_df.select(*key_columns, struct(*measures).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        before.join(after, list(key_columns), "full")
        .filter(~equal_null("old", "new"))
        .select(change_type.alias("change"), *key_columns, "old", "new")
    )


def fact_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    selection: Selection = Selection(),
) -> DataFrame:
    """Return product fact changes caused by lines and reviews in partitions from ``since`` onward."""
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    old_df = build_product_fact(*filed_before(lines, reviews, since))
    new_df = build_product_fact(lines, reviews)
    key_columns = (*SLOT_KEY, "product_name")
    return build_change_feed(
        old_df, new_df, key_columns, ("n_reviews", *STAR_COLUMNS)
    ).select(
        "change", *key_columns, col("old.n_reviews").alias("old_n_reviews"), "new.*"
    )
