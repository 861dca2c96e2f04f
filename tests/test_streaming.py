"""Tests for streaming jobs: results across micro-batches, out-of-order data, and crash recovery."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kitchenstars import files, streaming
from kitchenstars.sources.folders import PARTITION_COLUMNS, write_partitioned
from kitchenstars.streaming import facts, monitors, replay, sql, stream_review_ingest
from kitchenstars.streaming.matching import BatchBuffer
from kitchenstars.streaming.running import drain, deduplicate_stream, read_stream
from tests.compare import assert_matches_sql
from tests.rows import (
    SYNONYMS,
    make_arrow_table,
    write_data_folder,
    make_dataframe,
    make_order_line,
    make_review,
    parse_timestamp,
    values,
)


class StreamingHarness:
    """Input directories and file source streams for order lines and reviews."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for table in ("order_lines", "reviews"):
            (folder / table).mkdir()
        self.lines = read_stream(spark, f"{folder}/order_lines", "order_lines")
        self.reviews = read_stream(spark, f"{folder}/reviews", "reviews")

    def deliver(self, writer, **tables):
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(table, rows),
                self.folder / table / f"{uuid4()}.parquet",
            )
        drain(self.spark, writer, f"{self.folder}/progress")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@contextmanager
def crash_after_first_write():
    """Fail a micro-batch after its first table update, before the checkpoint is committed."""
    write_text = files.write_text

    def write_and_crash(*args):
        write_text(*args)
        raise OSError("crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", write_and_crash)
        yield


def test_slot_fact_handles_out_of_order_rows_duplicates_and_crash(
    spark, inbox, tmp_path
):
    table = facts.slot_fact_table(spark, f"{tmp_path}/fact")
    writer = facts.maintain_slot_fact(inbox.lines, inbox.reviews, table)

    def read_counts():
        return values(table.read(), "n_orders", "score_1", "score_5", "score_n_orders")

    inbox.deliver(writer, reviews=[make_review(1, 5)])
    assert read_counts() == []
    inbox.deliver(
        writer, order_lines=[make_order_line(1), make_order_line(2), make_order_line(3)]
    )
    assert read_counts() == [(3, 0, 1, 1)]
    late_reviews = [
        make_review(1, 5),
        make_review(1, 1, at="2025-06-01"),
        make_review(2, 1, at="2025-06-01"),
    ]
    with crash_after_first_write():
        inbox.deliver(
            writer,
            order_lines=[make_order_line(1, product="Fries")],
            reviews=late_reviews,
        )
    inbox.deliver(writer)
    assert read_counts() == [(4, 2, 1, 3)]
    inbox.deliver(writer, reviews=[*late_reviews, make_review(3, 5)])
    assert read_counts() == [(4, 2, 2, 4)]


def test_stream_resumes_when_only_one_input_has_new_files(spark, inbox, tmp_path):
    table = facts.slot_fact_table(spark, f"{tmp_path}/fact")
    writer = facts.maintain_slot_fact(inbox.lines, inbox.reviews, table)
    inbox.deliver(writer, order_lines=[make_order_line(1)], reviews=[make_review(2, 5)])
    inbox.deliver(writer, order_lines=[make_order_line(2)])
    inbox.deliver(writer, reviews=[make_review(1, 5)])
    assert values(table.read(), "n_orders", "score_5") == [(2, 2)]


def test_stream_reads_partitioned_inputs(spark, tmp_path):
    streams = []
    for name, rows in {
        "order_lines": [make_order_line(1), make_order_line(2)],
        "reviews": [make_review(1, 5)],
    }.items():
        write_partitioned(
            make_dataframe(spark, name, rows),
            f"{tmp_path}/{name}",
            PARTITION_COLUMNS[name],
        )
        streams.append(read_stream(spark, f"{tmp_path}/{name}", name))
    table = facts.slot_fact_table(spark, f"{tmp_path}/fact")
    drain(spark, facts.maintain_slot_fact(*streams, table), f"{tmp_path}/progress")
    assert values(table.read(), "country", "n_orders", "score_5") == [("AR", 2, 1)]


def test_stream_uses_rocksdb_state_store_and_preserves_session_config(
    spark, inbox, tmp_path
):
    original_conf = spark.conf.getAll
    inbox.deliver(
        deduplicate_stream(inbox.reviews).writeStream.format("noop"),
        reviews=[make_review(1, 5)],
    )
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_synonyms_are_deduplicated_across_batches(spark, inbox, tmp_path):
    table = facts.option_fact_table(spark, f"{tmp_path}/fact")
    lines_df = make_dataframe(
        spark, "order_lines", [make_order_line(1), make_order_line(2)]
    )
    synonyms_df = make_dataframe(spark, "option_synonyms", SYNONYMS)
    writer = facts.maintain_option_fact(lines_df, inbox.reviews, synonyms_df, table)
    inbox.deliver(writer, reviews=[make_review(1, 2, "Food quality")])
    inbox.deliver(
        writer,
        reviews=[
            make_review(order_id, 2, "Put all ingredients") for order_id in (1, 2, 3)
        ],
    )
    assert values(table.read(), "score_option", "n_reviews") == [
        ("Food & Ingredients quality", 2)
    ]


def test_product_gains_loses_and_regains_eligibility(spark, inbox, tmp_path):
    spans_table, eligible_table = facts.product_eligibility_tables(
        spark, f"{tmp_path}/gate"
    )
    writer = facts.maintain_product_eligibility(
        inbox.lines, inbox.reviews, spans_table, eligible_table
    )
    sales = [
        make_order_line(n, datetime(2024, 1, 1) + timedelta(days=4 * n))
        for n in range(7)
    ]
    inbox.deliver(
        writer, order_lines=sales[:6], reviews=[make_review(n, 3) for n in range(5)]
    )
    assert values(eligible_table.read()) == [("Burger", 20, 5, 4.0)]
    with crash_after_first_write():
        inbox.deliver(writer, reviews=[make_review(5, 3)])
    inbox.deliver(writer)
    assert values(eligible_table.read()) == []
    inbox.deliver(writer, order_lines=sales)
    assert values(eligible_table.read()) == [("Burger", 24, 6, 4.0)]


def test_matched_review_replaces_unrated_row(spark, inbox, tmp_path):
    table = monitors.order_rating_table(spark, f"{tmp_path}/matches")
    writer = monitors.maintain_order_ratings(inbox.lines, inbox.reviews, table)
    inbox.deliver(
        writer,
        order_lines=[
            make_order_line(1, "2024-01-01"),
            make_order_line(2, "2024-01-01"),
        ],
    )
    assert values(table.read(), "order_id", "score") == [(1, None), (2, None)]
    at_cutoff = "2024-01-08"
    after_cutoff = "2024-01-08 00:00:00.000001"
    inbox.deliver(
        writer,
        reviews=[make_review(1, 4, at=at_cutoff), make_review(2, 4, at=after_cutoff)],
    )
    inbox.deliver(writer, order_lines=[make_order_line(1, "2024-01-01", "Fries")])
    assert values(table.read(), "order_id", "delay_seconds") == [
        (1, 7 * 86_400),
        (2, None),
    ]


def test_order_split_across_batches_counts_once_per_window(spark, inbox, tmp_path):
    table = monitors.load_window_table(spark, f"{tmp_path}/windows")
    writer = monitors.maintain_load_windows(inbox.lines, table)
    inbox.deliver(
        writer,
        order_lines=[
            make_order_line(1, "2024-01-08 12:00"),
            make_order_line(2, "2024-01-08 12:30"),
        ],
    )
    inbox.deliver(
        writer, order_lines=[make_order_line(1, "2024-01-08 12:00", brand_id=11)]
    )
    assert values(table.read(), "window_start", "n_orders", "n_brands") == [
        (parse_timestamp("2024-01-08 11:30"), 1, 2),
        (parse_timestamp("2024-01-08 12:00"), 2, 2),
        (parse_timestamp("2024-01-08 12:30"), 1, 1),
    ]


def test_alert_is_raised_and_cleared(spark, inbox, tmp_path):
    daily_table, alerts_table = monitors.alert_tables(spark, f"{tmp_path}/alerts")
    lines_df = make_dataframe(
        spark, "order_lines", [make_order_line(order_id) for order_id in range(5)]
    )
    writer = monitors.maintain_alerts(
        lines_df, inbox.reviews, daily_table, alerts_table
    )
    inbox.deliver(
        writer,
        reviews=[
            make_review(0, 1),
            make_review(1, 5),
            make_review(2, 5),
            make_review(3, 5),
        ],
    )
    assert values(alerts_table.read()) == []
    inbox.deliver(
        writer, reviews=[make_review(1, 2), make_review(0, 2, at="2024-01-08 13:00")]
    )
    active_alerts = values(alerts_table.read(), "n_rated", "n_low", "first_low_at")
    assert active_alerts == [(4, 2, parse_timestamp("2024-01-08 13:00"))]
    inbox.deliver(writer, reviews=[make_review(4, 3)])
    assert values(alerts_table.read()) == []


def test_ingest_partitions_reviews_by_month_and_quarantines_invalid_rows(
    spark, tmp_path
):
    reviews = [
        make_review(1, 5, at="2023-11-30", year_month=month)
        for month in ("2023-12", "2024-02")
    ]
    reviews += [
        make_review(None, 5),
        make_review(2, 6),
        make_review(3, 5, reviewed_at=None),
    ]
    data_dir = write_data_folder(tmp_path / "data", reviews=reviews)
    for _ in range(2):
        ingested_df = stream_review_ingest(spark, data_dir, f"{tmp_path}/out")
        assert values(ingested_df, "order_id") == [(1,)]
    assert (tmp_path / "out/reviews/country=AR/app=RP/year_month=2023-11").is_dir()
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert values(quarantine_df, "order_id", "problem") == [
        (None, "order_id"),
        (2, "score"),
        (3, "reviewed_at"),
    ]


@pytest.mark.parametrize("name", streaming.__all__)
def test_replay_resumed_after_first_batch_matches_reference_sql(
    spark, awkward, tmp_path, monkeypatch, name
):
    def drain_and_interrupt(*args):
        drain(*args)
        raise InterruptedError

    job = getattr(streaming, name)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replay, "drain", drain_and_interrupt)
        job(spark, awkward, output=str(tmp_path))
    resumed_df = job(spark, awkward, output=str(tmp_path))
    assert_matches_sql(resumed_df, awkward, getattr(sql, name.upper()))
    assert {
        len(list(input_dir.iterdir())) for input_dir in tmp_path.glob("inbox/*")
    } == {3}


def get_stateful_operators(spark, base_dir):
    metadata_df = spark.read.format("state-metadata").load(f"{base_dir}/progress")
    return {name for (name,) in values(metadata_df, "operatorName")}


def test_slot_fact_matches_reviews_without_join_state(spark, inbox, tmp_path):
    table = facts.slot_fact_table(spark, f"{tmp_path}/fact")
    writer = facts.maintain_slot_fact(inbox.lines, inbox.reviews, table)
    inbox.deliver(
        writer,
        order_lines=[make_order_line(1), make_order_line(None)],
        reviews=[make_review(1, 5)],
    )
    assert values(table.read(), "n_orders", "score_5") == [(1, 1)]
    assert get_stateful_operators(spark, tmp_path) == {"dedupe"}


def test_batch_buffer_stores_each_batch_once_across_retries_and_compactions(
    spark, tmp_path
):
    for batch_id in (0, 0, 1, 2, 2, 3):
        buffer = BatchBuffer(spark, str(tmp_path), compact_after=2)
        batch_df = spark.range(batch_id, batch_id + 1)
        assert values(buffer.before(batch_id, batch_df.schema)) == [
            (n,) for n in range(batch_id)
        ]
        buffer.add(batch_df, batch_id)
    assert len(buffer.superseded_paths()) == 4


def test_ratings_are_matched_without_join_state(spark, inbox, tmp_path):
    table = monitors.order_rating_table(spark, f"{tmp_path}/matches")
    writer = monitors.maintain_order_ratings(inbox.lines, inbox.reviews, table)
    inbox.deliver(writer, order_lines=[make_order_line(1)], reviews=[make_review(1, 5)])
    inbox.deliver(writer, reviews=[make_review(1, 2, at="2024-03-01")])
    assert values(table.read(), "order_id", "score") == [(1, 5)]
    assert get_stateful_operators(spark, tmp_path) == {"dedupe"}


def test_product_eligibility_matches_reviews_without_join_state(spark, inbox, tmp_path):
    spans_table, eligible_table = facts.product_eligibility_tables(
        spark, f"{tmp_path}/gate"
    )
    writer = facts.maintain_product_eligibility(
        inbox.lines, inbox.reviews, spans_table, eligible_table
    )
    inbox.deliver(
        writer,
        order_lines=[make_order_line(1), make_order_line(None, "2024-01-10")],
        reviews=[make_review(1, 5)],
    )
    assert values(spans_table.read().selectExpr("day(last_date)", "n_reviews")) == [
        (10, 1)
    ]
    assert get_stateful_operators(spark, tmp_path) == {"dedupe"}


def test_drained_stream_checkpoints_state_snapshots_without_changelogs(
    spark, inbox, tmp_path
):
    table = monitors.load_window_table(spark, f"{tmp_path}/windows")
    inbox.deliver(
        monitors.maintain_load_windows(inbox.lines, table),
        order_lines=[make_order_line(1)],
    )
    suffixes = {file.suffix for file in (tmp_path / "progress/state").rglob("*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes


def test_load_windows_keep_one_state_row_regardless_of_order_count(
    spark, inbox, tmp_path
):
    table = monitors.load_window_table(spark, f"{tmp_path}/windows")
    writer = monitors.maintain_load_windows(inbox.lines, table)
    inbox.deliver(
        writer, order_lines=[make_order_line(n, brand_id=None) for n in range(30)]
    )
    assert values(table.read(), "n_orders", "n_brands") == [(30, 0)] * 2
    with crash_after_first_write():
        inbox.deliver(
            writer,
            order_lines=[make_order_line(n, brand_id=n % 3) for n in range(20, 50)] * 2,
        )
    inbox.deliver(writer)
    assert values(table.read(), "n_orders", "n_brands") == [(50, 3)] * 2
    assert get_stateful_operators(spark, tmp_path) == {"stateStoreSave"}
