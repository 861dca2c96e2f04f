"""Predict which new orders are likely to get a low rating, including orders that go unrated."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    log,
    when,
    zeroifnull,
)

from kitchenstars.functions.calendar import (
    is_weekend,
    order_date,
    order_hour,
    order_slot,
)
from kitchenstars.models.quality import Metrics, write_predictions_and_metrics
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ratings import (
    get_distinct_orders,
    build_order_headers,
    with_ratings,
)
from kitchenstars.sources.tables import read_lines_and_reviews
from kitchenstars.workspace import materialize, new_temp_path

CATEGORICAL_FEATURES = ["branch_id", "brand_id", "hour"]
NUMERIC_FEATURES = ["weekend", "basket_size", "product_risk"]

# Smoothing prior: at about this many rated orders, a product's own history gets 50% weight.
PRODUCT_PRIOR = 30
# Equivalent smoothing for a branch, brand or hour, applied as an L2 penalty on its coefficient.
REGULARIZATION_STRENGTH = 5


def with_order_features(
    orders: DataFrame, sales: DataFrame, base_rate: float
) -> DataFrame:
    """Add model features to orders. ``label`` must be null for orders outside the training set.

    Product cardinality is too high for one coefficient each, so ``product_risk`` uses leave-one-out
    target encoding: each product's smoothed low-rating rate minus the base rate, summed per order.
    """
    labelled_sales = salted_join(
        sales, orders.select("order_id", "label"), "order_id"
    ).withColumns(
        {
            "n": isnotnull("label").cast("int"),
            "excess": zeroifnull(col("label") - base_rate),
        }
    )
    product_stats = labelled_sales.groupBy("product_name").agg(
        F.sum("n").alias("all_n"), F.sum("excess").alias("all_excess")
    )
    risk = expr(f"(all_excess - excess) / (all_n - n + {PRODUCT_PRIOR})")
    basket_features = (
        salted_join(labelled_sales, product_stats, "product_name")
        .groupBy("order_id")
        .agg(log(count("*")).alias("basket_size"), F.sum(risk).alias("product_risk"))
    )
    weekend = is_weekend(order_date(), order_slot()).cast("double")
    return (
        orders.join(basket_features, "order_id", "left")
        .withColumns({"hour": order_hour(), "weekend": weekend})
        .select(
            "order_id",
            "date",
            "is_low",
            "label",
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
        )
    )


def fit_risk_model(
    train_df: DataFrame, n_examples: int, n_features: int = 2**16
) -> PipelineModel:
    """Fit a logistic regression, using feature hashing to handle unseen and null values."""
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES + NUMERIC_FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=n_features,
    )
    regression = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / n_examples, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def predict_risk(
    lines: DataFrame, reviews: DataFrame, split_date: date, model_path: str
) -> DataFrame:
    """Train on rated orders before ``split_date`` and predict ``p_low`` for orders from then on.

    The model is saved to ``model_path`` and reloaded for scoring. If the training set lacks either
    class, no model is fitted and every order gets the base rate.
    """
    orders = (
        with_ratings(build_order_headers(lines), reviews)
        .withColumn("is_low", when(col("n_ratings") > 0, col("n_low") > 0))
        .select(
            "order_id",
            "created_datetime",
            order_date(),
            "branch_id",
            "brand_id",
            "is_low",
        )
        .withColumn(
            "label", when(col("date") < split_date, col("is_low").cast("double"))
        )
    )
    orders = materialize(orders)
    is_holdout = col("date") >= split_date
    n_examples, n_low = orders.agg(count("label"), count_if(col("label") == 1)).first()
    base_rate = (n_low + 1) / (n_examples + 2)
    if n_low in (0, n_examples):
        return orders.filter(is_holdout).select(
            "order_id", "is_low", lit(base_rate).alias("p_low")
        )

    features = with_order_features(
        orders, get_distinct_orders(lines, "product_name"), base_rate
    )
    features = materialize(features)
    fit_risk_model(features.filter(isnotnull("label")), n_examples).save(model_path)
    scored = PipelineModel.load(model_path).transform(features.filter(is_holdout))
    return scored.select(
        "order_id", "is_low", vector_to_array("probability")[1].alias("p_low")
    )


def evaluate_risk_predictions(predictions: DataFrame) -> Metrics:
    """Compute AUC and calibration metrics over the scored orders that have a rating."""
    label = col("is_low").cast("double").alias("label")
    rated = predictions.filter(isnotnull("is_low")).select(label, "p_low")
    n_rated, low_share, mean_p_low = rated.agg(
        count("*"), avg("label"), avg("p_low")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_low")
    auc = evaluator.evaluate(rated) if n_rated and 0 < low_share < 1 else None
    return {
        "n_rated": n_rated,
        "low_share": low_share,
        "mean_p_low": mean_p_low,
        "auc": auc,
    }


def low_rating_risk_model(
    spark: SparkSession,
    data_dir: str,
    split_date: date = date(2023, 12, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict low-rating risk for orders from ``split_date`` on; write predictions and metrics."""
    output_dir = output or new_temp_path(spark, "risk")
    predictions = predict_risk(
        *read_lines_and_reviews(spark, data_dir), split_date, f"{output_dir}/model"
    )
    return write_predictions_and_metrics(
        predictions, evaluate_risk_predictions, output_dir
    )
