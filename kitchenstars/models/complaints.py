"""Predict the complaint tag of a low rating so that untagged ratings can also be routed.

The model is a decision list (Yarowsky, 1994). Each brand, branch and product has one rule that
predicts its most frequent tag, and each order uses its highest-confidence matching rule. Any tag
can be predicted, and an order matches one rule per feature regardless of the number of tags.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    equal_null,
    explode,
    isnotnull,
    lit,
    when,
)

from kitchenstars.functions.calendar import order_date
from kitchenstars.functions.scores import has_low_score, wilson_lower_bound
from kitchenstars.models.quality import Metrics, write_predictions_and_metrics
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.operators.ratings import build_order_headers
from kitchenstars.sources.tables import read_lines_and_normalized_reviews
from kitchenstars.workspace import materialize, new_temp_path

FEATURE_COLUMNS = ("brand_id", "branch_id", "product_name")


def extract_order_features(lines: DataFrame) -> DataFrame:
    """Return one row per order and feature (``trait``), such as ``brand_id=7``."""
    features = array(
        *(concat(lit(f"{name}="), col(name).cast("string")) for name in FEATURE_COLUMNS)
    )
    return drop_null_rows(
        lines.select("order_id", explode(features).alias("trait"))
    ).distinct()


def learn_rules(features: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each feature's most frequent ``option`` and the Wilson lower bound of its hit rate."""
    tagged_features = salted_join(
        features, tags.select("order_id").distinct(), "order_id"
    )
    feature_counts = tagged_features.groupBy("trait").agg(count("*").alias("n_cases"))
    tag_counts = (
        salted_join(features, tags, "order_id").groupBy("trait", "option").count()
    )
    top_tags = top_per_group(tag_counts, ["trait"], [desc("count"), "option"], 1)
    confidence = wilson_lower_bound(col("count"), col("n_cases")).alias("sureness")
    return top_tags.join(feature_counts, "trait").select("trait", "option", confidence)


def predict_complaints(
    lines: DataFrame, reviews: DataFrame, split_date: date
) -> DataFrame:
    """Train on low-rated orders before ``split_date`` and predict a tag for the remaining ones.

    ``hit`` is true if the predicted tag is among the order's actual tags. ``commonest_hit`` is the
    same check for the baseline, which always predicts the most frequent training tag.
    """
    low_rated = materialize(
        reviews.filter(has_low_score()).select("order_id", "option").distinct()
    )
    lines = keep_product_lines(lines).select(
        "order_id", "created_datetime", "type", *FEATURE_COLUMNS
    )
    lines = materialize(
        salted_join(lines, low_rated, "order_id", how="left_semi").distinct()
    )
    orders = build_order_headers(lines)
    features = extract_order_features(lines)
    tags = drop_null_rows(low_rated)

    train_tags = salted_join(
        tags, orders.filter(order_date() < split_date), "order_id", how="left_semi"
    )
    most_frequent = (
        train_tags.groupBy("option").count().orderBy(desc("count"), "option").first()
    )
    fallback_tag = lit(most_frequent and most_frequent.option).cast("string")
    matched_rules = salted_join(features, learn_rules(features, train_tags), "trait")
    best_rules = top_per_group(
        matched_rules, ["order_id"], [desc("sureness"), "option"], 1
    )
    predictions = (
        orders.filter(order_date() >= split_date)
        .join(best_rules, "order_id", "left")
        .select("order_id", coalesce("option", fallback_tag).alias("predicted_tag"))
    )

    def matches_any_tag(tag: Column) -> Column:
        return bool_or(when(isnotnull("option"), equal_null("option", tag)))

    return (
        salted_join(predictions, tags, "order_id", how="left")
        .groupBy("order_id", "predicted_tag")
        .agg(
            count("option").alias("n_tags"),
            matches_any_tag(col("predicted_tag")).alias("hit"),
            matches_any_tag(fallback_tag).alias("commonest_hit"),
        )
    )


def evaluate_complaint_predictions(predictions: DataFrame) -> Metrics:
    """Return the hit rates of the model and the most-frequent-tag baseline on tagged orders."""
    rates = predictions.agg(
        count("hit").alias("n_tagged"),
        avg(col("hit").cast("int")).alias("hit_rate"),
        avg(col("commonest_hit").cast("int")).alias("commonest_hit_rate"),
    )
    return rates.first().asDict()


def review_tag_prediction(
    spark: SparkSession,
    data_dir: str,
    split_date: date = date(2023, 12, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict tags for low-rated orders from ``split_date`` on and write them with hit rates."""
    predictions = predict_complaints(
        *read_lines_and_normalized_reviews(spark, data_dir), split_date
    )
    output_dir = output or new_temp_path(spark, "complaints")
    saved = write_predictions_and_metrics(
        predictions, evaluate_complaint_predictions, output_dir
    )
    return saved.select("order_id", "n_tags", "predicted_tag", "hit")
