"""Top-N selection and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``place``.

    Spark applies a limit of up to 1,000 within each task before the shuffle, so a large group
    is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    """Add the rank ``place``: 1 plus the number of rows in the group with a strictly higher value.

    To avoid sorting a whole group in one task, rows are ranked within value buckets of width
    ``band_width``, then offset by the number of rows in higher buckets.
    """
    bucketed = df.withColumn("_band", floor(col(value_col) / band_width))
    bucket_window = Window.partitionBy(*group_cols).orderBy(desc("_band"))
    offset = F.sum("count").over(bucket_window) - col("count")
    bucket_offsets = (
        bucketed.groupBy(*group_cols, "_band").count().withColumn("_above", offset)
    )
    rank_in_bucket = F.rank().over(
        Window.partitionBy(*group_cols, "_band").orderBy(desc(value_col))
    )
    rank = (col("_above") + rank_in_bucket).cast("int").alias("place")
    return bucketed.join(bucket_offsets.drop("count"), [*group_cols, "_band"]).select(
        *df.columns, rank
    )
