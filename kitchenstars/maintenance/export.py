"""Export the fact tables as plain Parquet for tools that cannot read the commit log."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kitchenstars import files
from kitchenstars.plans.refresh import backfill, refresh, stack
from kitchenstars.plans.runs import folder_settings
from kitchenstars.schemas import FACT_SCHEMAS
from kitchenstars.session import run_concurrently, create_sort_session
from kitchenstars.settings import FACT_TABLES
from kitchenstars.sinks.dated import Store
from kitchenstars.sources.folders import write_partitioned
from kitchenstars.workspace import new_temp_path

EXPORT_PARTITION_COLUMNS = ("country", "app", "date")

log = logging.getLogger(__name__)


class Exporter:
    """Publishes each export atomically as a new directory under a base path.

    Each export replaces the previous one written by this instance. Exports from earlier runs,
    like any other pre-existing files, are left for a retention job to clean up.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._place = base_path
        self._previous: files.UniqueDirectory | None = None

    def export(self, store: Store) -> dict[str, str]:
        """Write a snapshot partitioned by country, app and date, and return each fact's path."""
        export_dir = files.UniqueDirectory(
            self._spark, f"{self._place}/_drafts", "export"
        )
        sort_session = create_sort_session(self._spark)

        def write_fact(fact: str) -> None:
            table = store.table(sort_session, FACT_TABLES[fact], FACT_SCHEMAS[fact])
            if not table.exists():
                raise LookupError(f"there is no table {table.name}")
            # Dated tables are clustered by date, so the file count stays low without a shuffle.
            path = f"{export_dir.path}/{FACT_TABLES[fact]}"
            write_partitioned(
                table.read(), path, EXPORT_PARTITION_COLUMNS, gathered=True
            )

        with ExitStack() as cleanup_on_error:
            cleanup_on_error.callback(export_dir.discard)
            run_concurrently(self._spark, write_fact, FACT_TABLES)
            export_dir.move_into(self._place)
            cleanup_on_error.pop_all()
        if self._previous:
            self._previous.discard()
        self._previous = export_dir
        log.info("exported the facts to %s", export_dir.path)
        return {fact: f"{export_dir.path}/{name}" for fact, name in FACT_TABLES.items()}


def export_fact_tables(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = date(2023, 12, 20),
    as_of: date = date(2024, 1, 15),
    output: str | None = None,
) -> DataFrame:
    """Backfill and export all scopes, refresh one incrementally, and return the new export."""
    output = output or new_temp_path(spark, "facts")
    settings = folder_settings(spark, data_dir, output)
    exporter = Exporter(spark, f"{output}/exports")
    backfill(spark, settings, known_before=loaded_on)
    exporter.export(settings.store)
    refresh(spark, settings, as_of=as_of)
    paths = exporter.export(settings.store)
    return stack(
        {f: spark.read.schema(FACT_SCHEMAS[f]).parquet(paths[f]) for f in paths}
    )
