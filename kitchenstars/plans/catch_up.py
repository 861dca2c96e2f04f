"""Sequential backfill of missed incremental runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kitchenstars import files
from kitchenstars.plans.refresh import RefreshSettings, Report, refresh, report_json
from kitchenstars.plans.runs import folder_settings
from kitchenstars.settings import DEFAULT_APP, DEFAULT_COUNTRY
from kitchenstars.workspace import new_temp_path

FORTNIGHTLY_RUN_DATES = (
    date(2023, 12, 27),
    date(2024, 1, 10),
    date(2024, 1, 24),
    date(2024, 2, 7),
)


def run_backfill(
    spark: SparkSession,
    settings: RefreshSettings,
    run_dates: Iterable[date],
    checkpoint_dir: str,
    country: str = DEFAULT_COUNTRY,
    app: str = DEFAULT_APP,
) -> dict[date, Report]:
    """Run an incremental refresh for each date in order, using input available by end of day.

    Each completed run writes its report to ``checkpoint_dir``, which must be dedicated to this
    country and channel. A restarted backfill resumes after the last completed run.
    """
    last_checkpoint = max(files.list_directory(spark, checkpoint_dir), default="")
    reports = {}
    for run_date in sorted(set(run_dates)):
        report_file = f"{run_date}.json"
        if report_file <= last_checkpoint:
            continue
        reports[run_date] = refresh(
            spark, settings, 0, country, app, run_date, run_date + timedelta(days=1)
        )
        files.write_text(
            spark, checkpoint_dir, report_file, report_json(reports[run_date])
        )
    return reports


def refresh_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = FORTNIGHTLY_RUN_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill and return the product fact; ``as_of`` identifies the run that wrote each row."""
    output = output or new_temp_path(spark, "facts")
    settings = replace(
        folder_settings(spark, data_dir, output, "product"), stamp_rows=True
    )
    run_backfill(spark, settings, run_dates, f"{output}/finished_runs")
    return settings.table(spark, "product").read()
