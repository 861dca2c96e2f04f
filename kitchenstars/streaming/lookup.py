"""Static order lookup for streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from kitchenstars.operators.cleaning import drop_null_rows
from kitchenstars.operators.joins import salted_join
from kitchenstars.sinks.buckets import (
    BUCKET_COLUMN,
    default_bucket_count,
    compute_bucket_id,
    read_buckets,
    write_buckets,
)
from kitchenstars.workspace import new_temp_path


class OrderLookup:
    """A narrow lookup table of orders, written once and hash-bucketed by ``order_id``.

    Each batch reads only the buckets containing its orders, regardless of their age, and never
    rescans the order lines.
    """

    def __init__(self, orders: DataFrame, buckets: int | None = None) -> None:
        self._spark = orders.sparkSession
        self._schema = orders.schema
        self._path = new_temp_path(self._spark, "orders")
        self._bucket = compute_bucket_id(
            "order_id", buckets or default_bucket_count(self._spark)
        )
        self._filled = write_buckets(
            drop_null_rows(orders, "order_id"), self._bucket, self._path
        )

    def orders_of(self, batch: DataFrame) -> DataFrame:
        """Return the lookup rows whose ``order_id`` appears in the batch."""
        bucket_ids = (
            batch.select(self._bucket).agg(collect_set(BUCKET_COLUMN)).first()[0]
        )
        bucket_locations = [
            (self._path, bucket)
            for bucket in set(bucket_ids).intersection(self._filled)
        ]
        candidate_orders = read_buckets(self._spark, bucket_locations, self._schema)
        return salted_join(candidate_orders, batch, "order_id", how="left_semi")
