"""The refresh job for exports that store IDs and timestamps as strings and star flags as floats."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kitchenstars.files import UniqueDirectory
from kitchenstars.operators.cleaning import keep_product_lines
from kitchenstars.plans.refresh import RefreshSettings, Report, store_facts
from kitchenstars.plans.runs import folder_settings
from kitchenstars.schemas import EXPORT_LINES, EXPORT_REVIEWS
from kitchenstars.settings import Selection
from kitchenstars.sources.exports import (
    parse_export_lines,
    parse_export_reviews,
    with_parse_error,
)
from kitchenstars.sources.scans import scan_lines, scan_reviews
from kitchenstars.sources.tables import table_path
from kitchenstars.workspace import new_temp_path


def refresh_exports(
    spark: SparkSession,
    settings: RefreshSettings,
    selection: Selection,
    quarantine_dir: str,
) -> Report:
    """Rebuild the facts for ``selection`` from loosely typed inputs.

    Product lines with an unparseable timestamp or ID are excluded from the facts. They are written
    to ``quarantine_dir``, which must not exist yet, with their raw values and a ``problem`` column.
    """
    raw_lines = keep_product_lines(
        scan_lines(spark, settings.order_lines, selection, EXPORT_LINES)
    )
    reviews = parse_export_reviews(
        scan_reviews(spark, settings.reviews, selection, EXPORT_REVIEWS)
    )
    with_parse_error(raw_lines).filter(col("problem").isNotNull()).write.parquet(
        quarantine_dir
    )
    valid_lines = parse_export_lines(raw_lines).filter(col("problem").isNull())
    return store_facts(valid_lines, reviews, settings, selection)


def refresh_from_exports(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    output: str | None = None,
) -> DataFrame:
    """Build and write the slot fact from the exports, quarantining invalid lines."""
    output = output or new_temp_path(spark, "facts")
    settings = replace(
        folder_settings(spark, data_dir, output, "slot"),
        order_lines=table_path(data_dir, "export_lines"),
        reviews=table_path(data_dir, "export_reviews"),
    )
    refresh_exports(
        spark, settings, selection, UniqueDirectory(spark, output, "quarantine").path
    )
    return settings.table(spark, "slot").read()
