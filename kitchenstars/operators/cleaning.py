"""Row-level cleaning of order lines, reviews and facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, every, lit
from pyspark.sql.types import StructType

from kitchenstars.functions.values import all_not_null, strict_cast
from kitchenstars.operators.joins import salted_join
from kitchenstars.schemas import STAR_COLUMNS, TOPPING_COLUMNS, require_columns


def is_product() -> Column:
    """Return whether a line's type is exactly ``product``."""
    return col("type") == "product"


def keep_product_lines(lines: DataFrame) -> DataFrame:
    """Filter to product lines. Orders without one are excluded from all fact tables."""
    return lines.filter(is_product())


def without_toppings(lines: DataFrame) -> DataFrame:
    """Drop the columns that are only populated for topping lines."""
    return lines.drop(*TOPPING_COLUMNS)


def drop_null_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``, which defaults to all columns."""
    return df.filter(all_not_null(*(keys or df.columns)))


def apply_synonyms(reviews: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Map ``option`` through the lookup once, by exact match. Unmapped tags and nulls are unchanged.

    Raises ``ValueError`` if the lookup contains a null or a duplicate option.
    """
    synonyms = synonyms.select("option", "score_option")
    is_valid = (count("*") == 1) & every(all_not_null("option", "score_option"))
    invalid_row = (
        synonyms.groupBy("option")
        .agg(is_valid.alias("sound"))
        .filter("NOT sound")
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"the tag lookup has a null or repeated entry for {invalid_row.option!r}"
        )
    joined = salted_join(reviews, synonyms, "option", how="left")
    return joined.withColumn("option", coalesce("score_option", "option")).select(
        reviews.columns
    )


def select_review_columns(reviews: DataFrame) -> DataFrame:
    """Select the review fields, renaming the tag to ``score_option``; omit partition columns."""
    tag = col("option").alias("score_option")
    return reviews.select(
        "order_id", "reviewed_at", "rating_type", "score", tag, *STAR_COLUMNS
    )


def with_app(fact: DataFrame, app: str) -> DataFrame:
    """Add the channel code to fact rows as the ``app`` column."""
    return fact.withColumn("app", lit(app))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. A value that cannot be cast fails the job."""
    require_columns(df.columns, schema.names, "the batch")
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            (
                field.name
                if source_types[field.name] == field.dataType
                else strict_cast(field.name, field.dataType)
            )
            for field in schema
        )
    )
