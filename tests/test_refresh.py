"""Tests for the refresh job: parameters, failure handling, and reruns."""

import json
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from kitchenstars import audits, cli, plans
from kitchenstars.plans.requests import resolve_requests
from kitchenstars.plans.sql import FACT_SLOT_SCORES
from tests.compare import assert_matches_sql
from tests.rows import (
    write_data_folder,
    make_dataframe,
    make_order_line,
    make_review,
    values,
)

JANUARY = date(2024, 1, 15)
LINES = [
    make_order_line(1, "2023-11-20"),
    make_order_line(2, "2023-12-05"),
    make_order_line(3, "2024-01-10"),
    make_order_line(4, "2023-12-06", country="CL"),
    make_order_line(5, "2023-12-07", app="peya"),
]
REVIEWS = [
    make_review(1, 1, "Late", "2023-11-21"),
    make_review(2, 2, "Late", "2024-01-02"),
    make_review(3, 3, "Late", "2024-01-11"),
]


def get_statuses(report):
    return {fact: result.status for fact, result in report.items()}


def test_intermediate_results_reconcile_with_fact_tables(spark, medium):
    def sum_column(df, column):
        return df.groupBy().sum(column).first()[0]

    eligible_df = audits.product_gate_stats(spark, medium).filter("kept").drop("kept")
    assert values(plans.filter_eligible_products(spark, medium)) == values(eligible_df)
    slots_df = plans.fact_slot_scores(spark, medium)
    tagged_df = plans.tag_app(spark, medium).filter("country = 'AR' AND app = 'RP'")
    assert values(tagged_df) == values(slots_df)
    orders_df = plans.distinct_order_scores(spark, medium).filter(
        "order_id IS NOT NULL"
    )
    assert orders_df.count() == sum_column(slots_df, "n_orders")
    options_df = plans.fact_option_scores(spark, medium)
    assert plans.distinct_order_options(spark, medium).count() == sum_column(
        options_df, "n_reviews"
    )
    sales_df = plans.distinct_order_products(spark, medium).join(
        eligible_df, "product_name"
    )
    assert sum_column(sales_df, "score_5") == sum_column(
        plans.fact_product_scores(spark, medium), "score_5"
    )


def test_invalid_export_lines_are_quarantined_with_raw_values(spark, tmp_path):
    def make_export_line(order_id, created="2024-01-08T12:00:00", branch=" 012.0"):
        return make_order_line(
            order_id, created_datetime=created, branch_id=branch, brand_id="10"
        )

    lines = [
        make_export_line("a"),
        make_export_line("b", branch="12"),
        make_export_line("c", branch="1.5"),
    ]
    data_dir = write_data_folder(
        tmp_path / "data", export_lines=[*lines, make_export_line("d", "yesterday")]
    )
    fact_df = plans.refresh_from_exports(spark, data_dir, output=f"{tmp_path}/out")
    assert values(fact_df, "branch_id", "n_orders") == [(12, 2)]
    (quarantine_path,) = tmp_path.glob("out/quarantine-*")
    quarantine_df = spark.read.parquet(str(quarantine_path))
    assert values(
        quarantine_df, "order_id", "created_datetime", "branch_id", "problem"
    ) == [
        ("c", "2024-01-08T12:00:00", "1.5", "branch_id"),
        ("d", "yesterday", " 012.0", "created_datetime"),
    ]


def test_rejected_requests_have_a_reason(spark):
    reasons = {
        '{"app": "web", "app": "peya"}': None,
        '{"country": "AR"} and more': "the payload is not a JSON object",
        '{"country": ["AR"]}': "country is not a string",
        '{"app": "web"}': "app is not one of RP, RAPPI, PY, PEYA",
    }
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 1, 1),
            "payload": payload,
        }
        for request_id, payload in enumerate(reasons)
    ]
    resolved_df = resolve_requests(make_dataframe(spark, "refresh_requests", requests))
    assert values(resolved_df, "request_id", "reason") == list(
        enumerate(reasons.values())
    )


def test_cli_lists_and_runs_jobs(spark, medium, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS)
    cli.main(["run", "fact_slot_scores", "--data", medium, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), medium, FACT_SLOT_SCORES
    )


def test_cli_passes_arguments_to_job_and_selection(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", order_lines=LINES)
    command = [
        "run",
        "repair_late_dates",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main([*command, "--set", "app=PY", "since=2023-12-01"])
    result_df = spark.read.parquet(f"{tmp_path}/out/result")
    assert values(result_df, "app", "date", "rebuilt") == [
        ("PY", date(2023, 12, 7), True)
    ]
    assert (tmp_path / "out/tables").is_dir()
