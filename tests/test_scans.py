"""Tests for reading partitioned and unpartitioned inputs."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kitchenstars.schemas import (
    LINE_PARTITION_COLUMNS,
    REVIEW_PARTITION_COLUMNS,
    MissingColumnsError,
)
from kitchenstars.settings import Selection
from kitchenstars.sources.folders import write_partitioned
from kitchenstars.sources.scans import scan_product_lines, scan_reviews, list_scopes
from tests.rows import (
    make_arrow_table,
    make_dataframe,
    make_order_line,
    make_review,
    parse_timestamp,
    values,
)

JANUARY = Selection(as_of=date(2024, 1, 15))
LINES = [
    make_order_line(1, "2023-11-30"),
    make_order_line(2, "2023-11-30", filed="2023-12-01"),
    make_order_line(3, "2024-03-09"),
    make_order_line(4, "2023-12-05", country="CL"),
    make_order_line(5, "2023-12-05", app="peya"),
    make_order_line(6, "2023-12-05", type="Product"),
]
REVIEWS = [
    make_review(1, 5, at="2023-11-30"),
    make_review(2, 5, at="2023-11-30", year_month="2023-12"),
    make_review(3, 5, at="2024-01-31"),
    make_review(4, 5, at="2024-02-01"),
    make_review(5, 5, at="2024-01-31", app="PY"),
]


@pytest.fixture
def lines_path(spark, tmp_path):
    write_partitioned(
        make_dataframe(spark, "order_lines", LINES),
        f"{tmp_path}/lines",
        LINE_PARTITION_COLUMNS,
    )
    return f"{tmp_path}/lines"


@pytest.fixture
def reviews_path(spark, tmp_path):
    write_partitioned(
        make_dataframe(spark, "reviews", REVIEWS),
        f"{tmp_path}/reviews",
        REVIEW_PARTITION_COLUMNS,
    )
    return f"{tmp_path}/reviews"


def corrupt_parquet_files(path: str, *partitions: str) -> None:
    for partition in partitions:
        (file,) = Path(path).glob(f"**/{partition}/**/*.parquet")
        # Write invalid Parquet so the test fails if this file is read.
        file.write_text("not Parquet")


@pytest.mark.parametrize(
    ("as_of", "months", "start"),
    [
        (date(2024, 1, 15), ("2023-12", "2024-01"), date(2023, 12, 1)),
        (date(2024, 3, 1), ("2024-02", "2024-03"), date(2024, 2, 1)),
        (date(2024, 3, 31), ("2024-02", "2024-03"), date(2024, 2, 1)),
    ],
)
def test_window_covers_previous_and_current_month(as_of, months, start):
    selection = Selection(as_of=as_of)
    assert (selection.window_months, selection.window_start) == (months, start)


def test_line_scan_prunes_partitions_outside_selection(spark, lines_path):
    corrupt_parquet_files(lines_path, "month=11", "country=CL", "app=peya")
    assert values(scan_product_lines(spark, lines_path, JANUARY), "order_id") == [
        (2,),
        (3,),
    ]


def test_review_scan_prunes_partitions_outside_selection(spark, reviews_path):
    corrupt_parquet_files(
        reviews_path, "year_month=2023-11", "year_month=2024-02", "app=PY"
    )
    assert values(scan_reviews(spark, reviews_path, JANUARY), "order_id") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("country", ["UY", "*", "CL/../country=AR"])
def test_missing_country_partition_returns_no_lines(spark, lines_path, country):
    assert scan_product_lines(spark, lines_path, Selection(country)).isEmpty()


def test_scopes_are_derived_from_partition_paths(spark, lines_path):
    assert list_scopes(spark, lines_path) == [
        ("AR", "peya"),
        ("AR", "rappi"),
        ("CL", "rappi"),
    ]


@pytest.mark.parametrize("folders", [REVIEW_PARTITION_COLUMNS, ()])
def test_missing_column_raises_error(spark, tmp_path, folders):
    write_partitioned(
        make_dataframe(spark, "reviews", REVIEWS).drop("score_3"),
        f"{tmp_path}/r",
        folders,
    )
    with pytest.raises(MissingColumnsError, match="score_3"):
        scan_reviews(spark, f"{tmp_path}/r", JANUARY)


def test_scan_preserves_utc_timestamp_and_int32_id_values(spark, tmp_path):
    table = make_arrow_table("order_lines", [make_order_line(1, "2024-01-05 19:00")])
    types = {"order_id": pa.int32(), "created_datetime": pa.timestamp("ms", "UTC")}
    for name, arrow_type in types.items():
        table = table.drop_columns(name).append_column(
            name, table[name].cast(arrow_type)
        )
    pq.write_table(table, tmp_path / "lines")
    lines_df = scan_product_lines(spark, f"{tmp_path}/lines", JANUARY)
    assert values(lines_df, "order_id", "created_datetime") == [
        (1, parse_timestamp("2024-01-05 19:00"))
    ]


def test_missing_dataset_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_reviews(spark, f"{tmp_path}/nowhere", JANUARY)
