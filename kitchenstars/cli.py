"""Command-line interface to refresh, export or compact the fact tables, and run or list jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from kitchenstars import audits, maintenance, models, plans, reports, sources, streaming
from kitchenstars.maintenance.export import Exporter
from kitchenstars.plans.refresh import RefreshSettings, refresh, report_json
from kitchenstars.schemas import DATE, FACT_SCHEMAS, build_schema
from kitchenstars.session import build_session
from kitchenstars.settings import (
    DEFAULT_APP,
    DEFAULT_COUNTRY,
    FACT_TABLES,
    ProductEligibility,
    Selection,
    SlotBounds,
)
from kitchenstars.sinks.database import Database
from kitchenstars.sinks.parquet import ParquetStore

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, sources, maintenance, audits, reports, streaming, models)
    for name in package.__all__
}
EXIT_REFUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Exceptions propagate to the caller."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kitchenstars").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("kitchenstars", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    command = subparsers.add_parser(
        "refresh", help="build and store the three rating facts"
    )
    command.set_defaults(command=_refresh)
    add = command.add_argument
    add("--order-lines", required=True, help="path of the order lines")
    add("--reviews", required=True, help="path of the reviews")
    add("--synonyms", help="path of the tag lookup (default: the built-in one)")
    store = command.add_mutually_exclusive_group(required=True)
    store.add_argument("--output", help="folder of the fact tables")
    store.add_argument(
        "--database", type=Path, help="JSON file with the JDBC url and properties"
    )
    add(
        "--history", action="store_true", help="rebuild everything, not just two months"
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        help="day that fixes the two months (default: today)",
    )
    add("--country", default=DEFAULT_COUNTRY)
    add("--app", default=DEFAULT_APP, help="code or name of the sales channel")
    add(
        "--reviews-app",
        default=DEFAULT_APP,
        type=str.upper,
        help="app folder of the reviews",
    )
    add("--slot-starts", type=int, nargs=4, default=SlotBounds().starts, metavar="HOUR")
    add(
        "--min-coeff",
        type=float,
        default=ProductEligibility().min_coeff,
        help="least days per review",
    )
    add(
        "--min-reviews",
        type=int,
        default=ProductEligibility().min_reviews,
        help="reviews to exceed",
    )

    command = subparsers.add_parser(
        "export", help="copy the stored facts to plain Parquet folders"
    )
    command.set_defaults(command=_export)
    command.add_argument("--facts", required=True, help="folder of the fact tables")
    command.add_argument(
        "--output", required=True, help="folder that gets the new export"
    )

    command = subparsers.add_parser(
        "compact", help="rewrite the facts, and list what can be removed"
    )
    command.set_defaults(command=_compact)
    command.add_argument("--facts", required=True, help="folder of the fact tables")

    command = subparsers.add_parser(
        "run", help="run a job and write its result as Parquet"
    )
    command.set_defaults(command=_run)
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--output", required=True, help="new folder for the result and tables"
    )
    command.add_argument(
        "--set",
        nargs="+",
        default=[],
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="arguments of the job or its selection, such as country=CL or split=2024-01-01",
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _refresh(options: argparse.Namespace) -> int:
    if options.database:
        store = Database(**json.loads(options.database.read_text()))
    else:
        store = ParquetStore(options.output)
    settings = RefreshSettings(
        order_lines=options.order_lines,
        reviews=options.reviews,
        store=store,
        synonyms=options.synonyms,
        reviews_app=options.reviews_app,
        bounds=SlotBounds(*options.slot_starts),
        gate=ProductEligibility(options.min_coeff, options.min_reviews),
    )
    report = refresh(
        build_session(),
        settings,
        options.history,
        options.country,
        options.app,
        options.as_of,
    )
    print(report_json(report))
    return (
        EXIT_REFUSED
        if any(result.status == "refused" for result in report.values())
        else 0
    )


def _export(options: argparse.Namespace) -> int:
    print(
        json.dumps(
            Exporter(build_session(), options.output).export(
                ParquetStore(options.facts)
            )
        )
    )
    return 0


def _compact(options: argparse.Namespace) -> int:
    for fact, table_name in FACT_TABLES.items():
        # Include the as_of column so that tables which record each row's run keep it.
        schema = build_schema(FACT_SCHEMAS[fact], as_of=DATE)
        table = ParquetStore(options.facts).table(build_session(), table_name, schema)
        table.compact()
        for path in table.superseded_paths():
            print(path)
    return 0


def _run(options: argparse.Namespace) -> int:
    job, kwargs = JOBS[options.job], dict(options.set)
    parameters = inspect.signature(job).parameters
    if "selection" in parameters:
        selection_fields = [name for name in kwargs if name not in parameters]
        kwargs["selection"] = Selection(
            **{name: kwargs.pop(name) for name in selection_fields}
        )
    if "output" in parameters:
        kwargs["output"] = f"{options.output}/tables"
    job(build_session(), options.data, **kwargs).write.parquet(
        f"{options.output}/result"
    )
    return 0


def _list(_: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:<30}{job.__doc__.splitlines()[0]}")
    return 0


def _parse_assignment(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, _parse_value(value)


def _parse_value(text: str) -> object:
    """Parse a number, date or string, or a comma-separated list of them."""
    if "," in text:
        return [_parse_value(part) for part in text.split(",") if part]
    for parse in (int, float, date.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text
