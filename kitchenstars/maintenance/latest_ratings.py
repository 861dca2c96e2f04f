"""Maintain a table of each order's latest rating from the monthly review partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from kitchenstars.operators.cleaning import drop_null_rows
from kitchenstars.operators.ratings import filter_valid_ratings
from kitchenstars.schemas import BOOLEAN, INT, LONG, STARS, TIMESTAMP_NTZ, build_schema
from kitchenstars.sinks.keyed import UpsertTable
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import new_temp_path

LATEST_RATINGS_SCHEMA = build_schema(
    order_id=LONG,
    score=INT,
    reviewed_at=TIMESTAMP_NTZ,
    first_reviewed_at=TIMESTAMP_NTZ,
    changed=BOOLEAN,
)


def latest_rating_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the latest-ratings table, keyed by ``order_id``."""
    return UpsertTable(spark, path, LATEST_RATINGS_SCHEMA, ["order_id"])


def upsert_reviews(table: UpsertTable, reviews: DataFrame) -> None:
    """Upsert a batch of reviews, inserting newly rated orders and updating existing ones.

    The merge is idempotent and independent of batch order.
    """
    ratings = drop_null_rows(filter_valid_ratings(reviews), "reviewed_at").withColumns(
        {"first_reviewed_at": col("reviewed_at"), "changed": lit(False)}
    )
    aggregates = _latest_rating_aggregates()
    table.merge(ratings.groupBy("order_id").agg(*aggregates), aggregates)


def upsert_latest_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert and return each order's latest rating, first review time and score-changed flag."""
    table = latest_rating_table(spark, output or new_temp_path(spark, "latest_ratings"))
    reviews = read_table(spark, data_dir, "reviews")
    for (month,) in sorted(reviews.select("year_month").distinct().collect()):
        upsert_reviews(table, reviews.filter(col("year_month") == month))
    return table.read()


def _latest_rating_aggregates() -> list[Column]:
    """Return the per-order aggregate expressions. Timestamp ties resolve to the lowest score."""
    latest_reviewed_at = F.max("reviewed_at")
    # One maximum per star keeps this a hash aggregation; ordering by a struct would force a sort.
    score_candidates = (
        when(
            F.max(when(col("score") == star, col("reviewed_at"))) == latest_reviewed_at,
            star,
        )
        for star in STARS
    )
    return [
        coalesce(*score_candidates).alias("score"),
        latest_reviewed_at.alias("reviewed_at"),
        F.min("first_reviewed_at").alias("first_reviewed_at"),
        (bool_or("changed") | (F.min("score") != F.max("score"))).alias("changed"),
    ]
