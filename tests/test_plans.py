"""Tests that physical plans scale to a large cluster."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, spark_partition_id

from kitchenstars import audits, files, plans, reports, sources, workspace
from kitchenstars.cli import JOBS
from kitchenstars.operators.facts import get_order_slots
from kitchenstars.operators.joins import join_aggregate, salted_join, skew_left_join
from kitchenstars.operators.pairs import pairs_in_blocks
from kitchenstars.reports.sql import LOW_RATING_STREAKS
from kitchenstars.session import run_concurrently, session_settings
from kitchenstars.sources.tables import read_lines_and_reviews
from kitchenstars.streaming.lookup import OrderLookup
from tests.compare import assert_matches_sql
from tests.rows import write_data_folder, make_order_line, make_review

# Thresholds that make Spark plan a few megabytes of data as it would terabytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def explained(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_slot_fact_prunes_columns_and_pushes_down_filters(spark, small, explained):
    plan = explained(plans.fact_slot_scores(spark, small))
    lines_schema, reviews_schema = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "product_name" not in lines_schema
        and "topping" not in lines_schema
        and "option" not in reviews_schema
    )
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)[0]
    assert "(type,product)" in pushed_filters and "(country,AR)" in pushed_filters
    assert not re.search(r"hashpartitioning\(.*(day_name|slot_time)", plan)


def test_incremental_scan_prunes_partitions(spark, small, explained):
    reviews = sources.scan_reviews_incremental(spark, small, as_of=date(2023, 9, 9))
    assert re.search(r"PartitionFilters: .*2023-08,2023-09", explained(reviews))
    partitions = set(
        re.findall(r"country=\w+/app=\w+/year_month=[\d-]+", str(reviews.inputFiles()))
    )
    assert partitions == {
        f"country=AR/app=RP/year_month=2023-{month}" for month in ("08", "09")
    }


@pytest.mark.parametrize(
    "name", ["fact_product_scores", *audits.__all__, *reports.__all__]
)
def test_plans_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, small, explained, name
):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        plan = explained(JOBS[name](spark, small))
    assert not re.search(r"Cartesian|Broadcast|Python|collect_(list|set)", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    ids = spark.range(300_000, numPartitions=16)
    left_df = ids.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "xxhash64(id) AS payload"
    )
    right_df = ids.groupBy(col("id").alias("key")).count()
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined = salted_join(left_df, right_df, "key", how="left")
        partition_ids = (
            joined.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
        )
    assert len(partition_ids) == 300_000
    assert partition_ids.value_counts(normalize=True).max() < 0.15


def measure_partition_skew(df):
    """Return the row count and the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
    )
    return len(partition_ids), partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    ("left", "right", "n_rows"),
    [("7", "id", 300_000), ("NULL", "id", 300_000), ("id", "7", 400_000)],
)
def test_skew_left_join_distributes_hot_keys_on_either_side_and_duplicate_nulls(
    spark, left, right, n_rows
):
    ids = spark.range(300_000, numPartitions=16)
    left_df = ids.selectExpr(
        f"if(id % 3 = 0, {left}, id) AS key", "xxhash64(key + id) AS sold"
    )
    right_df = ids.selectExpr(
        f"if(id % 3 = 0, {right}, id) AS key", "xxhash64(id) AS said"
    )
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        row_count, max_share = measure_partition_skew(
            skew_left_join(left_df, right_df, "key")
        )
    assert row_count == n_rows and max_share < 0.15


def test_join_aggregate_distributes_null_keys_and_leaves_them_unmatched(spark):
    ids = spark.range(30_000)
    df = ids.selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    # Reproduce the surrogate join keys used to shuffle null-key rows.
    surrogate_key = F.hash("key", "id").cast("long").alias("key")
    totals = df.where("key IS NULL").groupBy(surrogate_key).count()
    with session_settings(spark, CLUSTER_LIKE_CONF):
        row_count, max_share = measure_partition_skew(
            join_aggregate(df, totals, "key").where("count IS NULL")
        )
    assert row_count == 30_000 and max_share < 0.15


def test_wide_order_pairs_are_distributed_across_partitions(spark):
    items = spark.range(1200).selectExpr("id % 2 AS order_id", "id AS item")
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        row_count, max_share = measure_partition_skew(pairs_in_blocks(items, 64))
    assert row_count == 2 * 600**2 and max_share < 0.15


def test_aggregated_reviews_are_not_reshuffled_for_join(spark, small, explained):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        plan = explained(plans.fact_slot_scores(spark, small))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 5


def test_late_review_lookup_reads_only_matching_order_buckets(spark, small, explained):
    orders = get_order_slots(read_lines_and_reviews(spark, small)[0])
    min_max_order_ids = explode(array(F.min("order_id"), F.max("order_id"))).alias(
        "order_id"
    )
    batch = workspace.materialize(orders.select(min_max_order_ids))
    result = OrderLookup(orders, buckets=32).orders_of(batch)
    assert len(set(re.findall(r"key_bucket=\d+", str(result.inputFiles())))) <= 2
    assert "order_lines" not in explained(result)
    assert sorted(result.collect()) == sorted(
        orders.join(batch, "order_id", "left_semi").collect()
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = workspace.IterationCheckpointer()
    first = checkpointer.store(spark.range(3))
    second = checkpointer.store(first.where("id > 0"))
    assert not files.exists(spark, first.inputFiles()[0]) and second.count() == 2


def test_streaks_merge_across_blocks_with_same_timestamp(spark, tmp_path):
    rng = random.Random(0)
    scores = [
        1 if 100 <= order_id < 700 else rng.choice([1, 1, 2, 5])
        for order_id in range(1000)
    ]
    data_dir = write_data_folder(
        tmp_path,
        order_lines=[make_order_line(order_id) for order_id in range(len(scores))],
        reviews=[make_review(order_id, score) for order_id, score in enumerate(scores)],
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        streaks = reports.low_rating_streaks(spark, data_dir)
        assert_matches_sql(streaks, data_dir, LOW_RATING_STREAKS)


def test_materialized_writes_under_checkpoint_root_and_cleans_up_on_exit(spark):
    with workspace.materialized(spark.range(3)) as materialized_df:
        path = materialized_df.inputFiles()[0]
        assert workspace.get_checkpoint_root(spark).removeprefix("file:") in path
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_run_concurrently_raises_after_remaining_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(6 // n), [0, 1, 2, 3], at_once=2
        )
    assert sorted(results) == [2, 3, 6]
