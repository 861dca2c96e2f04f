"""Estimate per-product ratings; the fact tables only give each product its order's rating.

A rating is modelled as the overall mean plus the mean effect of the order's products. The effects
are fitted by ridge regression with one coefficient per product, using conjugate gradients with a
diagonal preconditioner. The coefficients stay in a DataFrame and the Gram matrix is never built;
only a few sums per iteration reach the driver. Orders with the same products are first merged into
one weighted basket, so the cost of an iteration scales with distinct baskets rather than orders.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from kitchenstars.functions.scores import mean_score, sum_columns
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.ratings import get_orders_with_ratings
from kitchenstars.sources.tables import read_lines_and_reviews
from kitchenstars.workspace import IterationCheckpointer, cached, materialize

# Inner products computed in each iteration. ``image`` is the system matrix times ``direction``.
_STEP_SUMS = {
    "residual": "residual * residual",
    "scaled_residual": "residual * residual / diagonal",
    "curvature": "direction * image",
    "overlap": "residual * image / diagonal",
    "scaled_image": "image * image / diagonal",
}


def fit_product_effects(
    sales: DataFrame, penalty: float = 3, tolerance: float = 1e-6, max_steps: int = 1000
) -> DataFrame:
    """Fit product effects from rating measures with one row per rated order and ``product_name``.

    Every ``own_score`` is within ``tolerance`` of the exact solution, or RuntimeError is raised.
    """
    sales = materialize(
        sales.select("order_id", "product_name", "n_ratings", "star_sum")
    )
    product_totals = sales.groupBy("product_name").agg(
        *sum_columns("n_ratings", "star_sum")
    )
    product_totals = materialize(
        product_totals.withColumn("product", monotonically_increasing_id())
    )
    indexed_sales = salted_join(
        sales, product_totals.select("product_name", "product"), "product_name"
    )

    with cached(_build_baskets(indexed_sales).repartition("basket")) as baskets:
        mean = (
            baskets.agg(expr("sum(star_sum * part) / sum(n_ratings * part)")).first()[0]
            or 0.0
        )
        weight = expr("n_ratings * part * part")
        weighted_residual = (col("star_sum") - mean * col("n_ratings")) * col("part")
        initial_state = baskets.groupBy("product").agg(
            (penalty + F.sum(weight)).alias("diagonal"),
            F.sum(weighted_residual).alias("residual"),
            lit(0.0).alias("effect"),
        )
        checkpointer = IterationCheckpointer()
        products = checkpointer.store(initial_state).withColumn(
            "direction", expr("residual / diagonal")
        )
        multi_product_baskets = baskets.filter("part < 1").select(
            "basket", "product", weight.alias("weight")
        )

        for _ in range(max_steps):
            products, residual_norm = _conjugate_gradient_step(
                _with_matvec(products, multi_product_baskets), checkpointer
            )
            # No eigenvalue is below the penalty, so the residual bounds the error.
            if residual_norm <= tolerance * penalty:
                own_score = (mean + col("effect")).alias("own_score")
                raw_mean = mean_score().alias("plain_avg")
                scored = product_totals.join(products, "product")
                return scored.select("product_name", "n_ratings", raw_mean, own_score)
    raise RuntimeError(f"the product effects did not converge in {max_steps} steps")


def product_rating_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated product's raw mean rating and its rating adjusted for co-ordered items."""
    lines, reviews = read_lines_and_reviews(spark, data_dir)
    return fit_product_effects(
        get_orders_with_ratings(lines, reviews, "product_name", rated_only=True)
    )


def _build_baskets(sales: DataFrame) -> DataFrame:
    """Return one row per distinct basket and ``product``, with rating totals over its orders.

    Baskets are compared by size and a 128-bit digest to avoid collecting each order's products.
    """
    digests = (
        bit_xor(xxhash64("product", lit(half))).alias(half) for half in ("low", "high")
    )
    rating_aggs = (F.max(name).alias(name) for name in ("n_ratings", "star_sum"))
    baskets = (
        sales.groupBy("order_id")
        .agg((1 / count("*")).alias("part"), *digests, *rating_aggs)
        .groupBy("part", "low", "high")
        .agg(F.min("order_id").alias("basket"), *sum_columns("n_ratings", "star_sum"))
    )
    basket_items = sales.select(col("order_id").alias("basket"), "product")
    return salted_join(basket_items, baskets.drop("low", "high"), "basket")


def _with_matvec(products: DataFrame, multi_product_baskets: DataFrame) -> DataFrame:
    """Add ``image``, the system matrix times ``direction``.

    Only multi-product baskets contribute off-diagonal terms.
    """
    item_directions = salted_join(
        multi_product_baskets, products.select("product", "direction"), "product"
    )
    basket_sums = item_directions.groupBy("basket").agg(
        F.sum("direction").alias("in_basket")
    )
    weighted_sums = (
        multi_product_baskets.join(basket_sums, "basket")
        .groupBy("product")
        .agg(
            expr("sum(weight * in_basket) AS pull"), F.sum("weight").alias("own_weight")
        )
    )
    matvec = expr("diagonal * direction + coalesce(pull - own_weight * direction, 0)")
    joined = products.join(weighted_sums, "product", "left")
    return joined.withColumn("image", matvec).drop("pull", "own_weight")


def _conjugate_gradient_step(
    products: DataFrame, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, float]:
    """Run one iteration and return the updated state and the residual norm before the update."""
    observation = Observation()
    metrics = (
        expr(f"coalesce(sum({term}), 0) AS {name}") for name, term in _STEP_SUMS.items()
    )
    products = checkpointer.store(products.observe(observation, *metrics))
    sums = observation.get
    if not sums["curvature"]:
        return products, 0.0
    step_size = sums["scaled_residual"] / sums["curvature"]
    residual_reduction = (
        2 * step_size * sums["overlap"] - step_size**2 * sums["scaled_image"]
    )
    beta = 1 - residual_reduction / sums["scaled_residual"]
    residual = col("residual") - step_size * col("image")
    updates = {
        "effect": col("effect") + step_size * col("direction"),
        "residual": residual,
        "direction": residual / col("diagonal") + beta * col("direction"),
    }
    return products.withColumns(updates), math.sqrt(sums["residual"])
