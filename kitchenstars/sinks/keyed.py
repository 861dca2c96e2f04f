"""A Parquet table that supports batch upserts by key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit, struct
from pyspark.sql.types import StructType

from kitchenstars.operators.cleaning import conform_to_schema
from kitchenstars.operators.ranking import top_per_group
from kitchenstars.schemas import BOOLEAN, INT, build_schema
from kitchenstars.sinks.buckets import (
    default_bucket_count,
    compute_bucket_id,
    read_buckets,
    write_buckets,
)
from kitchenstars.sinks.loads import Commit, CommitLog
from kitchenstars.workspace import materialized


class UpsertTable:
    """A single-writer, merge-on-read table in which each batch writes only its changed rows.

    Reads return the latest version of each key. Batches may have monotonically increasing IDs.
    Already committed IDs are skipped, so a restarted job or stream neither loses nor duplicates
    changes.

    Rows are hashed into ``buckets`` by the first key column; the first write fixes the bucket
    count. A batch reads and writes only the buckets containing its keys. A bucket is compacted once
    ``compact_after`` batches have updated it, which limits the versions that a read must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 50,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._compact_after = compact_after
        self._buckets_if_new = buckets or default_bucket_count(spark)
        self._stored_schema = build_schema(schema, _version=INT, _live=BOOLEAN)
        self._log = CommitLog(spark, path)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        return self._current(self._loads_by_bucket())

    def last_changes(self) -> DataFrame:
        """Return the rows inserted or updated by the latest batch."""
        partitions = (
            (commit, bucket)
            for commit in self._last_batch()
            for bucket in commit.details["filled"]
        )
        return self._live(self._versions(partitions))

    def upsert(
        self, df: DataFrame, batch: int | None = None, keep: Column | None = None
    ) -> None:
        """Upsert one row per key, deleting keys whose rows do not satisfy ``keep``."""
        if not self._holds(batch):
            self._add(df, batch, keep)
            commits = self._loads_by_bucket()
            self.compact(
                [
                    bucket
                    for bucket in commits
                    if len(commits[bucket]) > self._compact_after
                ]
            )

    def merge(
        self, changes: DataFrame, agg_exprs: Sequence[Column], batch: int | None = None
    ) -> None:
        """Merge ``changes``, one row per non-null key, into the existing rows by aggregation.

        ``agg_exprs`` has one aggregate per updated column. The key must determine all the others.
        """
        commits = self._loads_by_bucket()
        if self._holds(batch) or not commits:
            self.upsert(changes, batch)
            return
        agg_cols = changes.agg(*agg_exprs).columns
        group_cols = [name for name in self.schema.names if name not in agg_cols]
        observation = Observation()
        changes = self._as_next_version(changes)
        changes = changes.observe(
            observation, collect_set(self._bucket()).alias("buckets")
        )
        with materialized(changes) as changes:
            partitions = (
                (commit, bucket)
                for bucket in observation.get["buckets"]
                for commit in commits[bucket]
            )
            matched = self._versions(partitions).join(changes, self.key, "left_semi")
            existing_and_new = self._latest(matched.unionByName(changes), per_key=2)
            self.upsert(existing_and_new.groupBy(group_cols).agg(*agg_exprs), batch)

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Rewrite the current rows of the given buckets (default: all) as a single commit."""
        commits = self._loads_by_bucket()
        if to_compact := {
            bucket: commits[bucket]
            for bucket in commits
            if buckets is None or bucket in buckets
        }:
            self._add(self._current(to_compact), batch=None, complete=list(to_compact))

    def superseded_paths(self) -> list[str]:
        """List paths superseded by compaction or orphaned by crashes, for retention cleanup."""
        active_commits = [
            commit for commits in self._loads_by_bucket().values() for commit in commits
        ]
        return self._log.paths_except([*active_commits, *self._last_batch()])

    def _loads_by_bucket(self) -> dict[int, list[Commit]]:
        """Return the active commits for each bucket, newest first."""
        commits = defaultdict(list)
        compacted_buckets = set()
        for commit in self._log.newest_first():
            for bucket in set(commit.details["filled"]) - compacted_buckets:
                commits[bucket].append(commit)
            compacted_buckets.update(commit.details["complete"])
        return commits

    def _last_batch(self) -> list[Commit]:
        """Return a list containing the latest non-compaction commit, if any."""
        return next(
            (
                [commit]
                for commit in self._log.newest_first()
                if not commit.details["complete"]
            ),
            [],
        )

    def _recorded(self, name: str) -> int | None:
        return next((commit.details[name] for commit in self._log.newest_first()), None)

    def _holds(self, batch: int | None) -> bool:
        last_batch_id = self._recorded("batch")
        return (
            batch is not None and last_batch_id is not None and batch <= last_batch_id
        )

    def _buckets(self) -> int:
        return self._recorded("buckets") or self._buckets_if_new

    def _bucket(self) -> Column:
        return compute_bucket_id(self.key[0], self._buckets())

    def _versions(self, partitions: Iterable[tuple[Commit, int]]) -> DataFrame:
        locations = ((commit.rows, bucket) for commit, bucket in partitions)
        return read_buckets(self.spark, locations, self._stored_schema)

    def _current(self, commits: dict[int, list[Commit]]) -> DataFrame:
        """Build the current snapshot from each bucket's base commit and later deltas.

        Only the deltas are ranked. The base has the most rows, so it is anti-joined on their keys.
        """
        base = self._versions((commits[bucket][-1], bucket) for bucket in commits)
        deltas = self._versions(
            (commit, bucket) for bucket in commits for commit in commits[bucket][:-1]
        )
        key = struct(*self.key)
        unchanged = base.join(
            deltas.select(key.alias("_key")), key == col("_key"), "left_anti"
        )
        return self._live(unchanged).union(self._latest(deltas, per_key=1))

    def _latest(self, versions: DataFrame, per_key: int) -> DataFrame:
        return self._live(
            top_per_group(versions, self.key, [desc("_version")], per_key)
        )

    def _live(self, versions: DataFrame) -> DataFrame:
        return versions.filter("_live").select(self.schema.names)

    def _as_next_version(self, df: DataFrame, keep: Column | None = None) -> DataFrame:
        version = lit(self._log.next_number())
        is_live = lit(True) if keep is None else keep
        return conform_to_schema(
            df.withColumns({"_version": version, "_live": is_live}), self._stored_schema
        )

    def _add(
        self,
        df: DataFrame,
        batch: int | None,
        keep: Column | None = None,
        complete: Sequence[int] = (),
    ) -> None:
        data_dir = self._log.new_folder()
        written_buckets = write_buckets(
            self._as_next_version(df, keep), self._bucket(), data_dir.path
        )
        batch = self._recorded("batch") if batch is None else batch
        self._log.add(
            data_dir,
            batch=batch,
            buckets=self._buckets(),
            filled=written_buckets,
            complete=complete,
        )
