"""Shared streaming helpers for file sources, deduplication, batch handling and checkpointing.

A review can arrive months after its order and must still count, so no stream uses a watermark.
State therefore grows with the number of distinct orders and is stored on disk in RocksDB; each
micro-batch accesses only its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kitchenstars.schemas import build_schema
from kitchenstars.session import is_local, session_settings
from kitchenstars.sources.tables import TABLE_SCHEMAS
from kitchenstars.workspace import materialized

STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def read_stream(
    spark: SparkSession, path: str, table: str, max_files: int = 10_000
) -> DataFrame:
    """Stream an input table's Parquet files, splitting any backlog across micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", max_files).parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    changelog: bool = True,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint on shared storage.

    The checkpoint is tied to the stream's tables: to start from scratch, use new paths for both.
    With ``changelog``, each micro-batch saves only its state changes, with periodic snapshots.
    """
    settings = {**STREAM_SETTINGS, _CHANGELOG_CHECKPOINTING_KEY: str(changelog).lower()}
    if is_local(spark):
        # Each partition opens and commits its own state store, and partitions are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def drain(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume a streaming query, process all available data, and stop.

    State is checkpointed as snapshots. With changelogs, each restart would replay all earlier rows.
    """
    start(
        spark, writer.trigger(availableNow=True), checkpoint_dir, changelog=False
    ).awaitTermination()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Spark's streaming ``distinct`` has no map-side aggregation, so all duplicates of a hot row would
    go to one task and each cost a state lookup. Each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, build_schema(df.schema)).distinct()


def for_each_batch(
    df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and its batch ID.

    The batch is materialized first, so state is updated exactly once however often ``batch_fn``
    reads it, and ``batch_fn`` runs in the caller's session, where adaptive execution is enabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, df.sparkSession) as materialized_df:
            batch_fn(materialized_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)
