"""Joins that handle data skew caused by hot keys or null keys."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, isnull, lit, when

from kitchenstars.functions.values import all_not_null

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_SHUFFLE_KEY = "_route"


def salted_join(
    left: DataFrame, right: DataFrame, *keys: str, how: JoinType = "inner"
) -> DataFrame:
    """Perform a salted equi-join with the same result as ``left.join(right, keys, how)``.

    Rows with a null key never match, so they are salted across all tasks. The salt also forces a
    dedicated shuffle on both sides, which adaptive query execution (AQE) needs to split a hot key.
    AQE cannot do so if ``right`` is still partitioned by a ``groupBy`` on the same keys. Spark
    decides whether to broadcast based on measured size.
    """
    base_salt = when(all_not_null(*keys), 0)
    keeps_unmatched = how in ("left", "left_anti")
    salt = base_salt.otherwise(F.hash(*left.columns)) if keeps_unmatched else base_salt
    return (
        left.withColumn("_salt", salt)
        .join(right.withColumn("_salt", base_salt), [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join raw tables that may contain duplicate rows and hot keys on either side.

    AQE can split only the left side of a left join, but both sides of an inner join. ``right`` is
    therefore padded with a row of nulls for each missing key, and an inner join is used instead.
    Left rows are shuffled once, and those with a null key skip the shuffle.
    """
    non_null_left = left.filter(all_not_null(key))
    keys = non_null_left.select(key, lit(False).alias("_held")).union(
        right.select(key, lit(True))
    )
    missing_keys = (
        keys.groupBy(key)
        .agg(F.max("_held").alias("_held"))
        .filter("NOT _held")
        .select(key)
    )
    joined = salted_join(
        non_null_left, right.unionByName(missing_keys, allowMissingColumns=True), key
    )
    return joined.unionByName(left.filter(isnull(key)), allowMissingColumns=True)


def repartition_for_join(df: DataFrame, key: str, *salt_cols: str) -> DataFrame:
    """Repartition for ``join_aggregate`` so that an intermediate ``distinct`` needs no shuffle.

    Rows with a null key are distributed by a hash of ``salt_cols``. The result has a temporary
    shuffle key column, which ``join_aggregate`` drops.
    """
    return df.withColumn(
        _SHUFFLE_KEY, _route(df.select(key, *salt_cols), key)
    ).repartition(_SHUFFLE_KEY)


def join_aggregate(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Left join distinct rows to an aggregate grouped by ``key``, without reshuffling the aggregate.

    Rows with a null key are partitioned by a row hash instead and never match.
    The output of ``repartition_for_join`` is not shuffled again.
    """
    shuffle_key = col(_SHUFFLE_KEY) if _SHUFFLE_KEY in df.columns else _route(df, key)
    join_condition = (shuffle_key == col("_key")) & isnotnull(key)
    return df.join(agg_df.withColumnRenamed(key, "_key"), join_condition, "left").drop(
        "_key", _SHUFFLE_KEY
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its count is at most ``max_rows``.

    A larger DataFrame is returned unchanged and falls back to a shuffle join with the same result.
    """
    return broadcast(df) if df.count() <= max_rows else df


def _route(df: DataFrame, key: str) -> Column:
    return coalesce(key, F.hash(*df.columns).cast(df.schema[key].dataType))
