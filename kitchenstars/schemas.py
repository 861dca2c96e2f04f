"""Schemas for the input tables and the three rating fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

STARS = (1, 2, 3, 4, 5)
STAR_COLUMNS = tuple(f"score_{star}" for star in STARS)
TOPPING_COLUMNS = ("topping_id", "topping_name", "topping_units", "topping_price")

# Columns identifying the seller. Names are part of the key, so a renamed branch gets new fact rows.
SELLER_COLUMNS = ("branch_id", "branch_name", "brand_id", "brand_name")

# Grain of the slot fact table. The other calendar columns are derived from date and slot.
SLOT_KEY = (*SELLER_COLUMNS, "date", "country", "slot_time")

LINE_PARTITION_COLUMNS = ("country", "app", "year", "month", "day")
REVIEW_PARTITION_COLUMNS = ("country", "app", "year_month")


class InputError(ValueError):
    """Raised for invalid input. ``source`` is the input path; the message locates the error."""

    def __init__(self, source: str, reason: str) -> None:
        super().__init__(reason)
        self.source = source


class MissingColumnsError(InputError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(
            source, f"{source} lacks the columns {', '.join(missing)}"
        )


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema, optionally extending ``base`` or overriding its column types."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer avoid running tasks for it."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or results whose size is known to the query planner."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows).select(schema.names), schema
    )


ORDER_LINES = build_schema(
    order_id=LONG,
    created_datetime=TIMESTAMP_NTZ,
    branch_id=LONG,
    branch_name=STRING,
    brand_id=LONG,
    brand_name=STRING,
    product_name=STRING,
    type=STRING,
    topping_id=LONG,
    topping_name=STRING,
    topping_units=LONG,
    topping_price=DOUBLE,
    country=STRING,
    app=STRING,
    year=INT,
    month=INT,
    day=INT,
)
REVIEWS = build_schema(
    order_id=LONG,
    reviewed_at=TIMESTAMP_NTZ,
    rating_type=STRING,
    score=INT,
    option=STRING,
    **dict.fromkeys(STAR_COLUMNS, INT),
    country=STRING,
    app=STRING,
    year_month=STRING,
)
EXPORT_LINES = build_schema(
    **dict.fromkeys(ORDER_LINES.names, STRING)
    | dict.fromkeys(("year", "month", "day"), INT)
)
EXPORT_REVIEWS = build_schema(
    **dict.fromkeys(REVIEWS.names, STRING)
    | dict.fromkeys(("score", *STAR_COLUMNS), DOUBLE)
)
OPTION_SYNONYMS = build_schema(option=STRING, score_option=STRING)
REFRESH_REQUESTS = build_schema(
    request_id=LONG, requested_at=TIMESTAMP_NTZ, payload=STRING
)

SLOT_DIMENSIONS = build_schema(
    branch_id=LONG,
    branch_name=STRING,
    brand_id=LONG,
    brand_name=STRING,
    date=DATE,
    country=STRING,
    weekday=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
    is_week=BOOLEAN,
    slot_time=STRING,
    slot_weektime=STRING,
)
_HISTOGRAM_FIELDS = dict.fromkeys(STAR_COLUMNS, LONG)
SLOT_FACT = build_schema(
    SLOT_DIMENSIONS, n_orders=LONG, **_HISTOGRAM_FIELDS, score_n_orders=LONG, app=STRING
)
OPTION_FACT = build_schema(
    SLOT_DIMENSIONS,
    score_option=STRING,
    n_reviews=LONG,
    **_HISTOGRAM_FIELDS,
    app=STRING,
)
PRODUCT_FACT = build_schema(
    SLOT_DIMENSIONS,
    product_name=STRING,
    **_HISTOGRAM_FIELDS,
    n_reviews=LONG,
    app=STRING,
)
FACT_SCHEMAS = {"slot": SLOT_FACT, "option": OPTION_FACT, "product": PRODUCT_FACT}
