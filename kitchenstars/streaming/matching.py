"""Stream-stream join on ``order_id`` with no limit on how late rows may arrive.

Without a watermark, Spark's stream-stream join keeps every row in the state store, costing several
lookups and writes per row. This module buffers rows in Parquet and joins each batch to them in
bulk. A small batch is broadcast, so the buffered rows are scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kitchenstars.schemas import LONG, create_empty_df, build_schema
from kitchenstars.sinks.loads import Commit, CommitLog
from kitchenstars.streaming.running import for_each_batch


class BatchBuffer:
    """A Parquet buffer of micro-batches, compacted after ``compact_after`` commits."""

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 50) -> None:
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._compact_after = compact_after

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        paths = [commit.rows for commit in self._loads()]
        if not paths:
            return create_empty_df(self._spark, schema)
        df = self._spark.read.schema(build_schema(schema, _batch=LONG)).parquet(*paths)
        return df.filter(col("_batch") < batch_id).drop("_batch")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if an earlier attempt already committed it."""
        commits = self._loads()
        if commits and commits[0].details["batch"] >= batch_id:
            return
        output_df = batch.withColumn("_batch", lit(batch_id).cast(LONG))
        if should_compact := len(commits) >= self._compact_after:
            previous_df = self.before(batch_id, batch.schema)
            output_df = output_df.union(
                previous_df.withColumn("_batch", lit(batch_id - 1))
            )
        commit_dir = self._log.new_folder()
        output_df.write.parquet(commit_dir.path)
        self._log.add(commit_dir, batch=batch_id, complete=should_compact)

    def superseded_paths(self) -> list[str]:
        """List paths replaced by compaction or orphaned by crashes, for a retention job to delete."""
        return self._log.paths_except(self._loads())

    def _loads(self) -> list[Commit]:
        commits = []
        for commit in self._log.newest_first():
            commits.append(commit)
            if commit.details["complete"]:
                break
        return commits


def for_each_match(
    orders: DataFrame,
    reviews: DataFrame,
    path: str,
    process_matches: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that emits each order row once on its own and once per matching review.

    The join key ``order_id`` must be the only column the streams share. Each match is passed to
    ``process_matches`` in the batch where its later row arrives. Earlier rows are buffered under
    ``path``, which must be kept together with the checkpoint.
    """
    buffer = BatchBuffer(orders.sparkSession, f"{path}/arrivals")
    combined_stream = orders.withColumn("_is_order", lit(True)).unionByName(
        reviews.withColumn("_is_order", lit(False)), allowMissingColumns=True
    )

    def split_by_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            df.filter("_is_order").select(orders.columns),
            df.filter("NOT _is_order").select(reviews.columns),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_orders, new_reviews = split_by_source(batch)
        buffered_orders, buffered_reviews = split_by_source(
            buffer.before(batch_id, batch.schema)
        )
        new_order_matches = new_orders.join(
            new_reviews.union(buffered_reviews), "order_id"
        )
        matches = new_order_matches.union(buffered_orders.join(new_reviews, "order_id"))
        process_matches(
            matches.unionByName(new_orders, allowMissingColumns=True), batch_id
        )
        buffer.add(batch, batch_id)

    return for_each_batch(combined_stream, process_batch)
