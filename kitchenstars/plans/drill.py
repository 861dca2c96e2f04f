"""Fault injection for crash recovery: interrupt a refresh mid-write, then restart it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from kitchenstars.plans.refresh import RefreshSettings, Report, refresh, stacked_facts
from kitchenstars.plans.runs import folder_settings
from kitchenstars.schemas import STAR_COLUMNS
from kitchenstars.sinks.dated import DatedTable, StagedBatch, Store


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a run."""


@contextmanager
def simulate_interrupted_run(
    spark: SparkSession, settings: RefreshSettings, as_of: date, stop_in: str = "option"
) -> Iterator[None]:
    """Interrupt an incremental run while it writes the ``stop_in`` fact.

    Earlier facts are overwritten and later ones are untouched. Until the context exits, the failed
    write's staged rows remain in the store, as they would after a crash.
    """
    with ExitStack() as cleanup_stack:
        store = _FaultInjectingStore(
            settings.store, settings.tables[stop_in], cleanup_stack
        )
        with suppress(InjectedFailure):
            refresh(
                spark, replace(settings, store=store, parallel_writes=1), as_of=as_of
            )
            raise RuntimeError("the stopped run reported success")
        yield


def simulate_failure_and_restart(
    spark: SparkSession, settings: RefreshSettings, as_of: date
) -> Report:
    """Interrupt an incremental run's second write, then rerun with the same parameters."""
    with simulate_interrupted_run(spark, settings, as_of):
        return refresh(spark, settings, as_of=as_of)


def refresh_facts_restart(
    spark: SparkSession,
    data_dir: str,
    initial_load_date: date = date(2024, 1, 20),
    as_of: date = date(2024, 2, 8),
    output: str | None = None,
) -> DataFrame:
    """Return daily totals of the stored facts after interrupting and restarting a refresh."""
    settings = folder_settings(spark, data_dir, output)
    refresh(spark, settings, fg_history=1, known_before=initial_load_date)
    simulate_failure_and_restart(spark, settings, as_of)
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_orders", "n_reviews", *STAR_COLUMNS)
    )
    stored_facts = stacked_facts(spark, settings)
    return stored_facts.groupBy("fact", "date").agg(
        count("*").alias("n_rows"), *sum_exprs
    )


@dataclass(frozen=True)
class _FaultInjectingStore:
    store: Store
    stop_at: str
    leftovers: ExitStack

    def table(self, spark: SparkSession, name: str, schema: StructType) -> DatedTable:
        table = self.store.table(spark, name, schema)
        return (
            _FaultInjectingTable(table, self.leftovers)
            if name == self.stop_at
            else table
        )


class _FaultInjectingTable(DatedTable):
    def __init__(self, table: DatedTable, cleanup_stack: ExitStack) -> None:
        super().__init__(table.spark, table.name, table.schema)
        self._table = table
        self._leftovers = cleanup_stack

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def stage(self, batch: DataFrame) -> AbstractContextManager[StagedBatch]:
        self._leftovers.enter_context(self._table.stage(batch))
        raise InjectedFailure(f"stopped after staging rows for {self.name}")
