"""Helpers for building small test input tables, with defaults for unspecified columns."""

from __future__ import annotations

import shutil
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kitchenstars.schemas import STARS
from kitchenstars.settings import TAG_SYNONYMS
from kitchenstars.sources.tables import TABLE_SCHEMAS, table_path

Row = dict[str, object]
SYNONYMS = [
    {"option": raw, "score_option": canonical}
    for raw, canonical in TAG_SYNONYMS.items()
]


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    """Parse an ISO 8601 string into a datetime, returning other values unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_order_line(
    order_id: object,
    at: str | datetime = "2024-01-08 12:00",
    product: str | None = "Burger",
    filed: str | date | None = None,
    **columns: object,
) -> Row:
    """Build a product line with the default country and app, in its order date's partition by default."""
    partition_date = parse_timestamp(filed or at)
    return {
        "order_id": order_id,
        "created_datetime": parse_timestamp(at),
        "branch_id": 1,
        "branch_name": "Centro",
        "brand_id": 10,
        "brand_name": "Grill",
        "product_name": product,
        "type": "product",
        "country": "AR",
        "app": "rappi",
        "year": partition_date.year,
        "month": partition_date.month,
        "day": partition_date.day,
        **columns,
    }


def make_review(
    order_id: object,
    score: int | None,
    option: str | None = None,
    at: str | datetime = "2024-01-08 14:00",
    **columns: object,
) -> Row:
    """Build a review with the default country and app, and one-hot flags matching its score."""
    return {
        "order_id": order_id,
        "reviewed_at": parse_timestamp(at),
        "rating_type": "RATE_AND_REVIEW_STARS",
        "score": score,
        "option": option,
        **{f"score_{star}": int(star == score) for star in STARS},
        "country": "AR",
        "app": "RP",
        "year_month": f"{parse_timestamp(at):%Y-%m}",
        **columns,
    }


def make_arrow_table(name: str, rows: Sequence[Row]) -> pa.Table:
    """Build an Arrow table from rows, using the named input table's schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: Sequence[Row]) -> DataFrame:
    """Build a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_data_folder(data_dir: Path, **tables: Sequence[Row]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the default synonyms."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables = {"option_synonyms": SYNONYMS, **tables}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def delete_paths(paths: Sequence[str]) -> None:
    """Delete a test table's superseded files and directories, simulating a retention job."""
    for path in map(Path, paths):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns of a small DataFrame (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
