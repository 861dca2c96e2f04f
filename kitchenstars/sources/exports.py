"""Type casting for exports that store ids and timestamps as strings and star flags as floats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kitchenstars.functions.values import finite_or_null, parse_id, parse_timestamp
from kitchenstars.schemas import LONG, STAR_COLUMNS, require_columns
from kitchenstars.sources.tables import read_table

_ID_COLUMNS = ("branch_id", "brand_id")


def _parsed_columns() -> dict[str, Column]:
    parsed_ids = {name: parse_id(col(name)) for name in _ID_COLUMNS}
    return {"created_datetime": parse_timestamp(col("created_datetime")), **parsed_ids}


def with_parse_error(lines: DataFrame) -> DataFrame:
    """Add ``problem`` to raw lines: the name of the first column that fails to parse, or null.

    Null ids are allowed, but a null timestamp is an error.
    """
    parsed = _parsed_columns()
    require_columns(lines.columns, parsed, "the export")
    parse_error = when(parsed["created_datetime"].isNull(), "created_datetime")
    for name in _ID_COLUMNS:
        parse_error = parse_error.when(
            col(name).isNotNull() & parsed[name].isNull(), name
        )
    return lines.withColumn("problem", parse_error)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse the timestamp and ids of raw lines. Invalid values become null and set ``problem``."""
    return with_parse_error(lines).withColumns(_parsed_columns())


def parse_export_reviews(reviews: DataFrame) -> DataFrame:
    """Cast floating-point star flags to integers, replacing NaN and infinities with null."""
    require_columns(reviews.columns, STAR_COLUMNS, "the export")
    return reviews.withColumns(
        {name: finite_or_null(col(name)).try_cast(LONG) for name in STAR_COLUMNS}
    )


def cast_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported lines with typed columns and any parse error in ``problem``."""
    return parse_export_lines(read_table(spark, data_dir, "export_lines")).select(
        "order_id",
        "created_datetime",
        *_ID_COLUMNS,
        "product_name",
        "type",
        "country",
        "app",
        "problem",
    )
