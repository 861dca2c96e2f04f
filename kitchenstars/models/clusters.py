"""Cluster branches by intraday demand profile to form peer groups for comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from kitchenstars.functions.calendar import SLOT_NAMES, order_slot
from kitchenstars.operators.ratings import get_distinct_orders
from kitchenstars.session import run_concurrently
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import cached, materialize

SHARE_COLUMNS = tuple(f"share_{name}" for name in SLOT_NAMES)
BRANCHES_PER_TASK = 100_000


def build_demand_profiles(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Return the share of orders per slot for each branch with at least ``min_orders`` orders."""
    shares = (
        (count_if(col("slot") == slot) / count("*")).alias(name)
        for slot, name in enumerate(SHARE_COLUMNS)
    )
    return (
        get_distinct_orders(lines, "branch_id", "created_datetime")
        .withColumn("slot", order_slot())
        .groupBy("branch_id")
        .agg(count("*").alias("n_orders"), *shares)
        .filter(col("n_orders") >= min_orders)
    )


def with_cluster(profiles: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Add a ``cluster`` column from the lowest-cost of ``n_init`` seeded k-means runs."""
    profiles = materialize(profiles)
    n_branches = profiles.count()
    if n_branches < 2:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    # Initial centroids are sampled per partition. Fixed partitioning and row order make them
    # reproducible on any Spark cluster.
    partitioned = points.repartition(1 + n_branches // BRANCHES_PER_TASK, "branch_id")
    with cached(
        partitioned.sortWithinPartitions("branch_id").select("features")
    ) as training:

        def fit(seed: int) -> KMeansModel:
            # Only the row solver handles fewer distinct profiles than clusters.
            kmeans = KMeans(k=k, seed=seed, initSteps=4, maxIter=300, solver="row")
            return kmeans.setPredictionCol("cluster").fit(training)

        models = run_concurrently(profiles.sparkSession, fit, range(n_init))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / n_branches, 12)
    )
    return best_model.transform(points).drop("features")


def branch_demand_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return each branch's intraday demand profile and cluster assignment."""
    return with_cluster(
        build_demand_profiles(read_table(spark, data_dir, "order_lines")), k
    )
