"""Replay static tables as streams to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import batched, product
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kitchenstars import files
from kitchenstars.functions.calendar import partition_month, review_month
from kitchenstars.session import run_concurrently
from kitchenstars.sources.tables import read_table
from kitchenstars.streaming.running import drain, read_stream
from kitchenstars.workspace import new_temp_path

_FILED_MONTH = {"order_lines": partition_month, "reviews": review_month}


class StreamReplayer:
    """Replays the tables in a data directory as streams, in chunks of a few months.

    The queries stop after each chunk and resume from their checkpoints. Each chunk's directory is
    named after its first and last month, so restarting with the same ``output`` replays only the
    months that have not been delivered yet.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None = None
    ) -> None:
        self.folder = output or new_temp_path(spark, "stream")
        self._spark = spark
        self._data_dir = data_dir
        self._inputs: dict[str, DataFrame] = {}

    def stream(self, table: str) -> DataFrame:
        """Register an input table for replay and return its streaming DataFrame."""
        self._inputs[table] = read_table(self._spark, self._data_dir, table)
        files.make_directory(self._spark, self._inbox(table))
        return read_stream(self._spark, f"{self._inbox(table)}/*", table)

    def run(self, writers: Mapping[str, DataStreamWriter], num_chunks: int = 3) -> None:
        """Replay all rows in partition month order, draining each named writer after each chunk."""
        month_dfs = (
            df.select(_FILED_MONTH[table]()) for table, df in self._inputs.items()
        )
        months = sorted(
            month
            for (month,) in reduce(DataFrame.union, month_dfs).distinct().collect()
        )
        periods = list(batched(months, ceil(len(months) / num_chunks) or 1))
        pending_chunks = {
            (table, period): pending_months
            for table, period in product(self._inputs, periods)
            if (pending_months := self._undelivered(table, period))
        }

        def stage_chunk(chunk_key: tuple[str, Sequence[date]]) -> files.UniqueDirectory:
            table = chunk_key[0]
            staging_dir = files.UniqueDirectory(self._spark, self.folder, "undelivered")
            in_chunk = _FILED_MONTH[table]().isin(*pending_chunks[chunk_key])
            self._inputs[table].filter(in_chunk).write.parquet(staging_dir.path)
            return staging_dir

        staged = dict(
            zip(
                pending_chunks,
                run_concurrently(self._spark, stage_chunk, pending_chunks),
            )
        )
        for period in periods:
            for table in self._inputs:
                if pending_months := pending_chunks.get((table, period)):
                    staged[table, period].move_into(
                        self._inbox(table), f"{pending_months[0]}_{pending_months[-1]}"
                    )
            for name, writer in writers.items():
                drain(self._spark, writer, f"{self.folder}/progress/{name}")

    def _undelivered(self, table: str, months: Sequence[date]) -> list[date]:
        delivered_ranges = [
            name.split("_")
            for name in files.list_directory(self._spark, self._inbox(table))
        ]
        return [
            m
            for m in months
            if not any(first <= str(m) <= last for first, last in delivered_ranges)
        ]

    def _inbox(self, table: str) -> str:
        return f"{self.folder}/inbox/{table}"
