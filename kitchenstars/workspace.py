"""Temporary storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kitchenstars.files import UniqueDirectory
from kitchenstars.session import is_local

# Write options for intermediate tables that are about as large as the input.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kitchenstars-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    temp_dir = UniqueDirectory(spark, get_checkpoint_root(spark), "work")
    temp_dir.discard_on_exit()
    return f"{temp_dir.path}/{label}"


def save(
    rows: DataFrame, path: str, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a new Parquet path and read it back, by default in the same session."""
    rows.write.options(**options).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for reuse or between iterations.

    Unlike a checkpoint, the written table supports column pruning and gives the planner accurate
    size statistics.
    """
    return save(rows, new_temp_path(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Materialize the result of each iteration and delete the previous one."""

    def __init__(self) -> None:
        self._previous: UniqueDirectory | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize this iteration's result. The previous result becomes unreadable."""
        temp_dir = UniqueDirectory(
            rows.sparkSession, get_checkpoint_root(rows.sparkSession), "work"
        )
        temp_dir.discard_on_exit()
        materialized_df = save(rows, f"{temp_dir.path}/rows")
        if self._previous:
            self._previous.discard()
        self._previous = temp_dir
        return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block and delete its files on exit."""
    temp_dir = UniqueDirectory(
        rows.sparkSession, get_checkpoint_root(rows.sparkSession), "work"
    )
    try:
        yield save(rows, temp_dir.path, reader, **options)
    finally:
        temp_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
