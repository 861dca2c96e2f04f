"""Tests for keyed upserts and merges into a stored table."""

import random

import pytest
from pyspark.sql.functions import col

from kitchenstars.functions.scores import sum_columns
from kitchenstars.schemas import LONG, STRING, build_schema, create_small_df
from kitchenstars.sinks.buckets import BUCKET_COLUMN, compute_bucket_id
from kitchenstars.sinks.keyed import UpsertTable
from tests.rows import delete_paths, values

SCHEMA = build_schema(name=STRING, n=LONG)


def counts(spark, **rows):
    return create_small_df(
        spark, [{"name": name, "n": n} for name, n in rows.items()], SCHEMA
    )


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: UpsertTable(
        spark, str(tmp_path), SCHEMA, ["name"], compact_after=3, buckets=1
    )


def test_upsert_inserts_updates_deletes_and_reinserts_rows(spark, reopen):
    assert reopen().read().isEmpty()
    reopen().upsert(counts(spark, a=1, b=1, c=1))
    reopen().upsert(counts(spark, b=0, c=2, d=0), keep=col("n") > 0)
    assert values(reopen().read()) == [("a", 1), ("c", 2)]
    assert values(reopen().last_changes()) == [("c", 2)]
    reopen().upsert(counts(spark, b=3))
    assert values(reopen().read()) == [("a", 1), ("b", 3), ("c", 2)]


def test_batches_merge_exactly_once_across_restarts_and_compactions(
    spark, reopen, tmp_path
):
    rng, expected = random.Random(0), {}
    for batch_id in range(8):
        increments = {
            name: rng.randint(1, 9) for name in rng.sample("abcdef", batch_id % 4)
        }
        for submitted_id in (batch_id, batch_id, batch_id - 1):
            reopen().merge(counts(spark, **increments), sum_columns("n"), submitted_id)
        expected |= {name: expected.get(name, 0) + n for name, n in increments.items()}
        assert dict(values(reopen().read())) == expected
        delete_paths(reopen().superseded_paths())
    assert len(list(tmp_path.glob("rows/*"))) <= 3


def test_uncommitted_files_from_failed_write_are_ignored(spark, reopen, monkeypatch):
    reopen().merge(counts(spark, a=1), sum_columns("n"), 0)

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("kitchenstars.files.write_text", raise_storage_error)
        reopen().merge(counts(spark, a=10), sum_columns("n"), 1)
    assert values(reopen().read()) == [("a", 1)]
    reopen().merge(counts(spark, a=10), sum_columns("n"), 1)
    assert values(reopen().read()) == [("a", 11)]
    assert len(reopen().superseded_paths()) == 1


def test_merge_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    def reopen(n_buckets):
        return UpsertTable(
            spark, str(tmp_path), SCHEMA, ["name"], compact_after=2, buckets=n_buckets
        )

    initial_counts = {str(n): 1 for n in range(40)}
    reopen(8).upsert(counts(spark, **initial_counts))
    (target_bucket,) = (
        counts(spark, late=1).select(compute_bucket_id("name", 8)).first()
    )
    other_bucket_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("rows/*/*/*.parquet")
        if file.parent.name != f"{BUCKET_COLUMN}={target_bucket}"
    }
    for file in other_bucket_files:
        # Deliberately corrupt the file so that reading it fails the test.
        file.write_text("not Parquet")
    for _ in range(3):
        reopen(5).merge(counts(spark, late=1), sum_columns("n"))
    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    assert len(other_bucket_files) == 7 and reopen(5).superseded_paths()
    delete_paths(reopen(5).superseded_paths())
    assert dict(values(reopen(5).read())) == initial_counts | {"late": 3}
