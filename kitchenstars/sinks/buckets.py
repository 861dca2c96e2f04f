"""Hash-bucketed Parquet storage for reading a subset of keys without a full scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from kitchenstars import files
from kitchenstars.schemas import create_empty_df

BUCKET_COLUMN = "key_bucket"


def default_bucket_count(spark: SparkSession) -> int:
    """Return the default number of buckets, which scales with cluster parallelism."""
    return max(spark.sparkContext.defaultParallelism, 8)


def compute_bucket_id(key: str, n_buckets: int) -> Column:
    """Compute each row's bucket ID by hashing the key column."""
    return pmod(xxhash64(key), n_buckets).alias(BUCKET_COLUMN)


def write_buckets(df: DataFrame, bucket_col: Column, path: str) -> list[int]:
    """Write a new directory with a few files per bucket and return the non-empty bucket IDs."""
    df.select("*", bucket_col).hint("rebalance", BUCKET_COLUMN).write.partitionBy(
        BUCKET_COLUMN
    ).parquet(path)
    partition_dirs = files.list_directory(df.sparkSession, path)
    return sorted(
        int(name.removeprefix(f"{BUCKET_COLUMN}=")) for name in partition_dirs
    )


def read_buckets(
    spark: SparkSession, partitions: Iterable[tuple[str, int]], schema: StructType
) -> DataFrame:
    """Read the given ``(path, bucket)`` partitions without listing any other bucket."""
    paths = [f"{path}/{BUCKET_COLUMN}={bucket}" for path, bucket in partitions]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )
