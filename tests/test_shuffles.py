"""Tests that jobs avoid unnecessary shuffles of wide rows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from kitchenstars.cli import JOBS
from kitchenstars.session import session_settings, create_sort_session
from kitchenstars.sources.folders import (
    PARTITION_COLUMNS,
    ensure_partitioned,
    write_partitioned,
)
from kitchenstars.sources.tables import read_table
from tests.rows import write_data_folder, make_order_line, make_review, values


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the physical plan, upstream first."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def shuffled(spark, tmp_path, monkeypatch):
    """Run a job with auto-broadcast disabled and return shuffle columns for its writes and result."""
    write_shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(writer, *args):
        write_shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args)

    def run_job(name, **options):
        lines = [
            make_order_line(1, "2023-11-08"),
            make_order_line(2),
            make_order_line(2, product="Fries"),
        ]
        reviews = [
            make_review(1, 1, "Cold", at="2023-11-09"),
            make_review(2, 2, "Cold"),
        ]
        data_dir = write_data_folder(
            tmp_path / "data", order_lines=lines, reviews=reviews
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df = JOBS[name](spark, data_dir, **options)
            return [*write_shuffles, *get_shuffle_columns(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    return run_job


def filter_pre_join_line_shuffles(shuffles):
    """Return the shuffles of order lines that have not yet been joined to reviews."""
    return [
        cols
        for cols in shuffles
        if {"order_id", "product_name"} <= cols and "score_1" not in cols
    ]


def test_partitioned_copy_clusters_similar_rows(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, order_lines=[make_order_line(n, brand_id=n % 2) for n in range(6)]
    )
    partitioned_path = Path(
        ensure_partitioned(spark, data_dir, "order_lines").removeprefix("file:")
    )
    (file,) = partitioned_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["order_id"].to_pylist() == [0, 2, 4, 1, 3, 5]


def test_sort_session_inherits_config_without_modifying_parent(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        original_conf = spark.conf.getAll
        assert (
            create_sort_session(spark).conf.get("spark.sql.shuffle.partitions") == "17"
        )
        assert spark.conf.getAll == original_conf


def test_export_avoids_shuffle_and_writes_one_file_per_small_partition(
    shuffled, tmp_path
):
    shuffles = shuffled("export_fact_tables", output=f"{tmp_path}/out")
    assert not any("day_name" in columns for columns in shuffles)
    partition_dirs = list(tmp_path.glob("out/exports/**/date=*"))
    assert partition_dirs and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )


def test_compaction_shuffles_lines_once(shuffled):
    assert len(filter_pre_join_line_shuffles(shuffled("compact_order_lines"))) == 1


def test_detail_join_shuffles_lines_once(shuffled):
    assert len(filter_pre_join_line_shuffles(shuffled("join_orders_reviews"))) == 1


def test_change_feed_shuffles_lines_once_per_build(shuffled):
    assert len(filter_pre_join_line_shuffles(shuffled("fact_change_feed"))) == 2


def test_initial_load_interrupted_run_and_restart_each_shuffle_lines_once(shuffled):
    assert len(filter_pre_join_line_shuffles(shuffled("refresh_facts_restart"))) == 3


def test_quality_check_counts_duplicates_only_after_shuffle(shuffled):
    (columns,) = filter_pre_join_line_shuffles(shuffled("order_lines_quality"))
    assert "count" not in columns


def test_tag_model_selects_low_rated_orders_before_deduplication(shuffled):
    join_columns, dedup_columns = filter_pre_join_line_shuffles(
        shuffled("review_tag_prediction")
    )
    assert "_salt" in join_columns - dedup_columns


def get_parquet_size_bytes(path):
    return sum(
        file.stat().st_size
        for file in Path(path.removeprefix("file:")).rglob("*.parquet")
    )


def test_partitioned_copy_preserves_rows_and_is_smaller_than_default_write(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "data", order_lines=[make_order_line(n) for n in range(5000)]
    )
    lines_df = read_table(spark, data_dir, "order_lines")
    partitioned_path = ensure_partitioned(spark, data_dir, "order_lines")
    write_partitioned(lines_df, f"{tmp_path}/plain", PARTITION_COLUMNS["order_lines"])
    assert values(spark.read.parquet(partitioned_path), *lines_df.columns) == values(
        lines_df
    )
    assert get_parquet_size_bytes(partitioned_path) < 0.75 * get_parquet_size_bytes(
        f"{tmp_path}/plain"
    )


@pytest.fixture
def stored_sales(shuffled, monkeypatch):
    """Run a job and return the compression codec of each column in each sales file it writes."""
    file_codecs = []
    original_write = DataFrameWriter.parquet

    def record_codecs(writer, path):
        original_write(writer, path)
        if "n_vectors" in writer._df.columns:
            footers = map(
                pq.read_metadata, Path(path.removeprefix("file:")).glob("*.parquet")
            )
            for row_group in (
                footer.row_group(0).to_dict() for footer in footers if footer.num_rows
            ):
                file_codecs.append(
                    {
                        col["path_in_schema"]: col["compression"]
                        for col in row_group["columns"]
                    }
                )

    def run_job(name):
        shuffled(name)
        return file_codecs

    monkeypatch.setattr(DataFrameWriter, "parquet", record_codecs)
    return run_job


def test_initial_load_interrupted_run_and_restart_compress_sales_with_zstd(
    stored_sales,
):
    file_codecs = stored_sales("refresh_facts_restart")
    assert len(file_codecs) >= 3
    assert {codec for columns in file_codecs for codec in columns.values()} == {"ZSTD"}
