"""Tests that maintenance jobs are safe to rerun and modify only the intended data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from kitchenstars.maintenance import compact_order_lines, fact_run_history
from kitchenstars.maintenance.changes import build_change_feed
from kitchenstars.maintenance.latest_ratings import latest_rating_table, upsert_reviews
from kitchenstars.maintenance.repair import repair_slot_fact
from kitchenstars.maintenance.run_history import snapshot_as_of
from kitchenstars.operators.facts import slot_fact
from kitchenstars.schemas import SLOT_FACT
from kitchenstars.sinks.parquet import ParquetTable
from tests.rows import (
    write_data_folder,
    make_dataframe,
    make_order_line,
    make_review,
    parse_timestamp,
    values,
)


def test_repair_rebuilds_only_affected_branch_days_and_is_idempotent(spark, tmp_path):
    existing_lines = [
        make_order_line(1, "2023-07-01"),
        make_order_line(2, "2023-07-01", branch_id=2),
        make_order_line(3, "2023-07-02"),
    ]
    lines = make_dataframe(
        spark,
        "order_lines",
        [*existing_lines, make_order_line(4, "2023-07-03", filed="2024-01-02")],
    )
    reviews = make_dataframe(spark, "reviews", [make_review(1, 5, at="2024-01-20")])
    table = ParquetTable(spark, str(tmp_path), SLOT_FACT)
    # Use a sentinel count that no rebuild could produce to identify untouched rows.
    initial_fact = slot_fact(
        make_dataframe(spark, "order_lines", existing_lines), reviews.limit(0)
    )
    table.replace(initial_fact.withColumn("n_orders", lit(99)))
    for _ in range(2):
        repair_slot_fact(table, lines, reviews, since=date(2024, 1, 1))
        assert values(table.read(), "branch_id", "date", "n_orders", "score_5") == [
            (1, date(2023, 7, 1), 1, 1),
            (1, date(2023, 7, 2), 99, 0),
            (1, date(2023, 7, 3), 1, 0),
            (2, date(2023, 7, 1), 99, 0),
        ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1), (1, 2, 2, 0)])
def test_latest_ratings_are_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [make_review(1, 1, at="2023-11-01"), make_review(2, 3, at="2023-11-01")],
        [
            make_review(1, 5, at="2023-12-01"),
            make_review(2, 3, at="2023-12-01"),
            make_review(3, 0),
        ],
        [make_review(1, 4, at="2023-12-01"), make_review(2, 1, reviewed_at=None)],
    ]
    table = latest_rating_table(spark, str(tmp_path))
    for batch_index in order:
        upsert_reviews(table, make_dataframe(spark, "reviews", batches[batch_index]))
    timestamps = parse_timestamp("2023-12-01"), parse_timestamp("2023-11-01")
    assert values(table.read()) == [
        (1, 4, *timestamps, True),
        (2, 3, *timestamps, False),
    ]


def test_run_history_is_idempotent_and_supports_as_of_queries(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        order_lines=[
            make_order_line(1, "2023-10-31"),
            make_order_line(2, "2023-10-31", filed="2023-11-01"),
        ],
        reviews=[make_review(1, 4, at="2024-01-31")],
    )
    for _ in range(2):
        versions = fact_run_history(spark, data_dir, output=f"{tmp_path}/history")
        assert values(versions, "valid_from", "valid_to", "n_orders", "star_sum") == [
            (date(2023, 11, 1), date(2023, 12, 1), 1, 0),
            (date(2023, 12, 1), date(2024, 2, 1), 2, 0),
            (date(2024, 2, 1), None, 2, 4),
        ]
    assert values(
        snapshot_as_of(versions, date(2023, 12, 1)), "n_orders", "star_sum"
    ) == [(2, 0)]


def test_change_feed_excludes_unchanged_rows(spark):
    old = spark.sql("VALUES (1, 1), (2, 1), (3, 1), (4, NULL), (5, NULL) AS t (id, n)")
    new = spark.sql("VALUES (2, 1), (3, 2), (4, NULL), (5, 0), (6, NULL) AS t (id, n)")
    assert values(
        build_change_feed(old, new, ["id"], ["n"]), "id", "change", "new.n"
    ) == [
        (1, "delete", None),
        (3, "update", 2),
        (5, "update", 0),
        (6, "insert", None),
    ]


def test_compaction_writes_one_file_per_small_partition_and_never_overwrites(
    spark, tmp_path
):
    late_lines = [
        make_order_line(1, filed="2024-01-09"),
        make_order_line(2, filed="2024-02-01"),
    ]
    lines = [make_order_line(1), *late_lines, make_order_line(3, "2024-01-09")]
    data_dir = write_data_folder(tmp_path / "data", order_lines=lines)
    original_files = {file: file.read_bytes() for file in Path(data_dir).iterdir()}
    partition_stats = compact_order_lines(spark, data_dir, f"{tmp_path}/clean")
    assert values(partition_stats, "day", "n_rows", "n_removed", "n_moved") == [
        (8, 2, 1, 1),
        (9, 1, 0, 0),
    ]
    assert (
        len(list(tmp_path.glob("clean/country=AR/app=rappi/*/*/day=*/*.parquet"))) == 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        compact_order_lines(spark, data_dir, data_dir)
    assert {
        file: file.read_bytes() for file in Path(data_dir).iterdir()
    } == original_files
