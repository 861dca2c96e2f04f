"""Parquet storage backend for ``DatedTable``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from kitchenstars.schemas import create_empty_df
from kitchenstars.sinks.dated import DatedTable, Slice, StagedBatch
from kitchenstars.sinks.loads import Commit, CommitLog


class ParquetTable(DatedTable):
    """A Parquet table backed by a commit log. Overwritten rows are filtered out at read time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema)
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        return self._log.next_number() > 0

    def read(self) -> DataFrame:
        dfs, newer_slices = [], []
        for commit in self._live_loads():
            df, target = self.spark.read.schema(self.schema).parquet(
                commit.rows
            ), _parse_slice(commit)
            # Use literals for the scope columns so Spark can prune commits that a filter excludes.
            df = df.withColumns(
                {name: lit(value) for name, value in target.scope.items()}
            )
            for overwritten in filter(target.shares_scope, newer_slices):
                df = df.filter(~overwritten.condition())
            dfs.append(df)
            newer_slices = [
                target,
                *(other for other in newer_slices if not target.covers(other)),
            ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )

    def compact(self) -> None:
        """Rewrite the current rows as one commit. Must not run concurrently with other writes."""
        if self.exists():
            self.replace(self.read())

    def superseded_paths(self) -> list[str]:
        """List paths that are fully overwritten or orphaned by crashes, for retention cleanup."""
        return self._log.paths_except(self._live_loads())

    def arranged(self, batch: DataFrame) -> DataFrame:
        # Write evenly sized files with few dates each so Parquet statistics prune reads by date.
        return batch.hint("rebalance", "date")

    @contextmanager
    def stage(self, batch: DataFrame) -> Iterator[StagedBatch]:
        data_dir = self._log.new_folder()
        observation = Observation()
        with ExitStack() as cleanup:
            cleanup.callback(data_dir.discard)
            df = batch.sortWithinPartitions("date")
            df = df.observe(
                observation, count("*").alias("rows"), F.min("date").alias("first")
            )
            df.write.parquet(data_dir.path)

            def publish(target: Slice) -> None:
                # Cancel cleanup first: the commit record may exist even if writing it raises.
                cleanup.pop_all()
                self._log.add(data_dir, **asdict(target))

            yield StagedBatch(
                observation.get["rows"], observation.get["first"], publish
            )

    def _live_loads(self) -> list[Commit]:
        """Return the commits not fully overwritten by a later commit, newest first."""
        active_commits = []
        for commit in self._log.newest_first():
            target = _parse_slice(commit)
            if not any(_parse_slice(newer).covers(target) for newer in active_commits):
                active_commits.append(commit)
            if target == Slice():
                break
        return active_commits


@dataclass(frozen=True)
class ParquetStore:
    """A root directory with one subdirectory per table."""

    path: str

    def table(self, spark: SparkSession, name: str, schema: StructType) -> ParquetTable:
        """Return a handle to the named table, which may not exist yet."""
        return ParquetTable(spark, f"{self.path}/{name}", schema)


def _parse_slice(commit: Commit) -> Slice:
    scope, start, dates = (commit.details[name] for name in ("scope", "start", "dates"))
    return Slice(
        scope,
        start and date.fromisoformat(start),
        tuple(map(date.fromisoformat, dates)),
    )
