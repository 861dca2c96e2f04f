"""Null checks and parsing of loosely typed values."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    lit,
    raise_error,
    regexp_extract,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)
_ID_PATTERN = r"\A(\d+)(\.0)?\z"


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def all_equal(**values: object) -> Column:
    """Check that each named column equals its given value. Null-safe, so never returns null."""
    conditions = (equal_null(name, lit(value)) for name, value in values.items())
    return reduce(and_, conditions, lit(True))


def value_or_raise(value: Column, condition: Column, error_message: str) -> Column:
    """Return ``value``, failing the job on the first row that does not satisfy ``condition``."""
    return when(condition, value).otherwise(raise_error(lit(error_message)))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO datetime without a time zone as ``timestamp_ntz``, returning null if invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_id(text: Column) -> Column:
    """Parse digits with an optional ``.0`` suffix as a bigint, returning null if invalid."""
    return regexp_extract(trim(text), _ID_PATTERN, 1).try_cast("long")


def strict_cast(name: str, data_type: DataType) -> Column:
    """Cast a column, failing the job on values that do not fit the type regardless of ANSI mode."""
    value = col(name)
    if isinstance(data_type, IntegralType):
        number = value.try_cast("decimal(38, 18)")
        cast_value = when(number % 1 == 0, number.try_cast(data_type))
    else:
        cast_value = value.try_cast(data_type)
    error_message = concat(
        lit(f"{name} is not a {data_type.simpleString()}: "), value.cast("string")
    )
    return when(
        value.isNotNull(), coalesce(cast_value, raise_error(error_message))
    ).alias(name)
