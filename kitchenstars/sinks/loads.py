"""A commit log that makes writes to a Parquet table atomic.

Spark's overwrite modes delete before they rename and cannot overwrite by predicate. Each write
therefore goes to its own directory under ``<table>/rows`` and becomes visible only once a commit
record in ``<table>/loads`` references it. Data files are immutable, so concurrent readers are
unaffected.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from kitchenstars import files


class Commit(NamedTuple):
    """A committed write: its version number, data path, commit record path and metadata."""

    number: int
    rows: str
    record: str
    details: dict[str, Any]


class CommitLog:
    """The log of committed writes for one table."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._rows = f"{table_path}/rows"
        self._records = f"{table_path}/loads"
        self._seen: dict[str, Commit] = {}

    def new_folder(self) -> files.UniqueDirectory:
        """Return a unique data directory for the next commit."""
        return files.UniqueDirectory(self._spark, self._rows, "load")

    def add(self, data_dir: files.UniqueDirectory, **metadata: object) -> None:
        """Commit a data directory. Concurrent commits are ordered by directory name."""
        filename = f"{self.next_number():010d}.{data_dir.name}.json"
        files.write_text(
            self._spark, self._records, filename, json.dumps(metadata, default=str)
        )

    def next_number(self) -> int:
        """Return the version number of the next commit."""
        return next((commit.number + 1 for commit in self.newest_first()), 0)

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits, newest first. Commit records are read lazily and cached."""
        for name in sorted(
            files.list_directory(self._spark, self._records), reverse=True
        ):
            if name not in self._seen:
                (version, dir_name, _), record_path = (
                    name.split("."),
                    f"{self._records}/{name}",
                )
                metadata = json.loads(files.read_text(self._spark, record_path))
                self._seen[name] = Commit(
                    int(version), f"{self._rows}/{dir_name}", record_path, metadata
                )
            yield self._seen[name]

    def paths_except(self, active_commits: Collection[Commit]) -> list[str]:
        """List the data and record paths of superseded commits, plus orphaned data directories.

        An in-progress write also looks orphaned, so call this only when no write is running.
        """
        latest_version = max((commit.number for commit in active_commits), default=0)
        active_paths = {commit.rows for commit in active_commits}
        commits = list(self.newest_first())
        superseded = (
            commit
            for commit in commits
            if commit.number < latest_version and commit.rows not in active_paths
        )
        data_dirs = {
            f"{self._rows}/{name}"
            for name in files.list_directory(self._spark, self._rows)
        }
        orphaned = sorted(data_dirs - {commit.rows for commit in commits})
        return [
            *(path for commit in superseded for path in (commit.rows, commit.record)),
            *orphaned,
        ]
