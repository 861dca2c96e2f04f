"""Streaming ingestion of reviews into monthly partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from kitchenstars import files
from kitchenstars.functions.calendar import year_month
from kitchenstars.functions.scores import has_valid_score
from kitchenstars.operators.cleaning import apply_synonyms
from kitchenstars.schemas import REVIEW_PARTITION_COLUMNS, create_empty_df
from kitchenstars.sources.tables import read_table
from kitchenstars.streaming.replay import StreamReplayer
from kitchenstars.streaming.running import deduplicate_stream


def review_validation_error() -> Column:
    """Build ``problem``: the name of the first review column that fails validation, or null."""
    return (
        when(isnull("order_id"), "order_id")
        .when(isnull("reviewed_at"), "reviewed_at")
        .when(isnull("score") | ~has_valid_score(), "score")
        .alias("problem")
    )


def clean_reviews(reviews: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Keep valid reviews, normalize tags, set ``year_month`` to the review month and deduplicate."""
    return deduplicate_stream(
        apply_synonyms(reviews.filter(review_validation_error().isNull()), synonyms)
        .withColumnRenamed("option", "score_option")
        .withColumn("year_month", year_month(col("reviewed_at")))
        .select(
            "order_id",
            "reviewed_at",
            "rating_type",
            "score",
            "score_option",
            *REVIEW_PARTITION_COLUMNS,
        )
    )


def append_partitioned(reviews: DataFrame, path: str) -> DataStreamWriter:
    """Append a review stream to Parquet exactly once, partitioned by country, app and month."""
    return (
        reviews.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*REVIEW_PARTITION_COLUMNS)
    )


def quarantine_reviews(reviews: DataFrame, path: str) -> DataStreamWriter:
    """Write invalid reviews to a quarantine path with their raw values and a ``problem`` column."""
    invalid_reviews = reviews.select("*", review_validation_error()).filter(
        isnotnull("problem")
    )
    return invalid_reviews.writeStream.format("parquet").option("path", path)


def stream_review_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all reviews as a stream and return the ingested, partitioned table."""
    replayer = StreamReplayer(spark, data_dir, output)
    raw_reviews = replayer.stream("reviews")
    path = f"{replayer.folder}/reviews"
    valid_reviews = clean_reviews(
        raw_reviews, read_table(spark, data_dir, "option_synonyms")
    )
    replayer.run(
        {
            "reviews": append_partitioned(valid_reviews, path),
            "quarantine": quarantine_reviews(
                raw_reviews, f"{replayer.folder}/quarantine"
            ),
        }
    )
    if not files.exists(spark, path):
        return create_empty_df(spark, valid_reviews.schema)
    return spark.read.schema(valid_reviews.schema).parquet(path)
