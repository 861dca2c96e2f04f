"""Storage-independent overwrite operations for tables with a ``date`` column.

Every write stages the full batch, inspects it, and then publishes it atomically. An interrupted
write leaves the table unchanged and is safe to retry.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kitchenstars.functions.values import all_equal, all_not_null, value_or_raise
from kitchenstars.operators.cleaning import conform_to_schema

Scope = Mapping[str, str]


@dataclass(frozen=True)
class Slice:
    """The subset of rows to overwrite. With no filters, it covers the whole table.

    Attributes:
        scope: Match only rows with these column values.
        start: Match only rows on or after this date.
        dates: Match only rows on one of these dates.
    """

    scope: Scope = field(default_factory=dict)
    start: date | None = None
    dates: tuple[date, ...] = ()

    def condition(self) -> Column:
        """Build a predicate that matches the rows in this slice."""
        predicate = all_equal(**self.scope)
        if self.start:
            predicate &= col("date") >= self.start
        if self.dates:
            predicate &= col("date").isin(*self.dates)
        return predicate

    def covers(self, other: Slice) -> bool:
        """Return whether this slice fully contains ``other``."""
        other_start = min(other.dates, default=other.start)
        return (
            self.scope.items() <= other.scope.items()
            and (
                self.start is None
                or (other_start is not None and other_start >= self.start)
            )
            and (
                not self.dates
                or (bool(other.dates) and set(other.dates) <= set(self.dates))
            )
        )

    def shares_scope(self, other: Slice) -> bool:
        """Return whether the scopes of the two slices overlap."""
        return all(
            other.scope.get(name, value) == value for name, value in self.scope.items()
        )


@dataclass(frozen=True)
class WriteResult:
    """The outcome of a write.

    ``cutoff`` is the batch's earliest date. Only the ``replaced`` status means the table changed.
    """

    table: str
    scope: Scope
    status: Literal["replaced", "empty", "refused"]
    n_rows: int
    cutoff: date | None

    def __str__(self) -> str:
        scope = "/".join(self.scope.values()) or "all scopes"
        return f"{self.table} ({scope}): {self.status}, {self.n_rows} rows from {self.cutoff}"


class StagedBatch(NamedTuple):
    """A batch written to staging. ``publish`` atomically overwrites a slice with it."""

    n_rows: int
    first_date: date | None
    publish: Callable[[Slice], None]


class DatedTable(ABC):
    """A table with an explicit schema, created on first write.

    Set ``prepartitioned`` to skip repartitioning when a batch already has evenly sized partitions
    that each span few dates.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""

    @abstractmethod
    def stage(self, batch: DataFrame) -> AbstractContextManager[StagedBatch]:
        """Stage a batch without exposing it to readers. Discard it on exit unless published."""

    def arranged(self, batch: DataFrame) -> DataFrame:
        """Return the batch partitioned for this storage backend."""
        return batch

    def replace(
        self, batch: DataFrame, scope: Scope | None = None, prepartitioned: bool = False
    ) -> WriteResult:
        """Overwrite all rows, or only those in ``scope``. An empty batch deletes them."""
        return self._replace(batch, Slice(scope or {}), prepartitioned)

    def replace_dates(
        self, batch: DataFrame, dates: Iterable[date], scope: Scope | None = None
    ) -> WriteResult:
        """Overwrite the rows for the given dates."""
        target = Slice(scope or {}, dates=tuple(sorted(dates)))
        if not target.dates:
            return WriteResult(self.name, target.scope, "empty", 0, None)
        return self._replace(batch, target)

    def replace_from_date(
        self,
        batch: DataFrame,
        scope: Scope | None = None,
        min_date: date | None = None,
        prepartitioned: bool = False,
    ) -> WriteResult:
        """Overwrite all rows from the batch's earliest date on, including dates not in the batch.

        An empty batch is a no-op. A batch that starts before ``min_date`` is rejected, since a
        single backdated row would delete history that the batch does not rebuild.
        """
        scope = scope or {}
        with self.stage(self._fitted(batch, Slice(scope), prepartitioned)) as (
            n_rows,
            cutoff,
            publish,
        ):
            if cutoff is None:
                return WriteResult(self.name, scope, "empty", n_rows, cutoff)
            if min_date and cutoff < min_date:
                return WriteResult(self.name, scope, "refused", n_rows, cutoff)
            publish(Slice(scope, start=cutoff))
        return WriteResult(self.name, scope, "replaced", n_rows, cutoff)

    def _replace(
        self, batch: DataFrame, target: Slice, prepartitioned: bool = False
    ) -> WriteResult:
        with self.stage(self._fitted(batch, target, prepartitioned)) as (
            n_rows,
            first_date,
            publish,
        ):
            publish(target)
        return WriteResult(self.name, target.scope, "replaced", n_rows, first_date)

    def _fitted(
        self, batch: DataFrame, target: Slice, prepartitioned: bool
    ) -> DataFrame:
        """Conform a batch to the table schema and partition it for writing.

        Rows outside the target slice fail the write, because a rerun would duplicate them.
        """
        in_slice = all_not_null("date") & target.condition()
        date_col = value_or_raise(
            col("date"), in_slice, f"a row for {self.name} lies outside {target}"
        )
        conformed = conform_to_schema(batch, self.schema).withColumn("date", date_col)
        return conformed if prepartitioned else self.arranged(conformed)


class Store(Protocol):
    """A storage backend for named tables, such as a directory or a database."""

    def table(self, spark: SparkSession, name: str, schema: StructType) -> DatedTable:
        """Return a handle to the named table, which may not exist yet."""
