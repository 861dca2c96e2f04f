"""Input validation that fails a job before corrupt input is mistaken for a smaller dataset."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kitchenstars import files
from kitchenstars.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    InputError,
    MissingColumnsError,
    require_columns,
)

# One sentinel per column type: an extreme value that never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    INT: "-2147483647",
    LONG: "-9223372036854775807L",
    DOUBLE: "-1.797E308D",
    STRING: "'\U0010ffff no such column'",
    TIMESTAMP_NTZ: "TIMESTAMP_NTZ '0001-01-01 00:00:00.000007'",
}


def require_data_or_success_marker(spark: SparkSession, path: str) -> None:
    """Raise if a directory exists but has neither data files nor a ``_SUCCESS`` marker."""
    if files.contains_files(spark, path) or files.exists(spark, f"{path}/_SUCCESS"):
        return
    if files.exists(spark, path):
        raise InputError(path, f"{path} holds no data")


def validate_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_paths: Sequence[str] = (),
) -> None:
    """Raise if any file in a dataset, or in the given partitions, is unreadable or lacks a column.

    Spark normally fills a missing column with nulls. This check sets a sentinel as the default
    instead and searches for it on the executors. Parquet statistics rule out the sentinels, so for
    a valid file only the footer and the timestamp column are read. The timestamp column has no
    predicate pushdown and is checked in a separate scan.
    """

    def read_parquet(read_schema: StructType | None = None) -> DataFrame:
        reader = spark.read.option("basePath", path) if partition_paths else spark.read
        return reader.load(list(partition_paths) or path, "parquet", read_schema)

    def find_missing_columns(fields: Sequence[StructField]) -> DataFrame:
        sentinels = {
            field.name: _MISSING_COLUMN_SENTINELS[field.dataType] for field in fields
        }
        fields_with_defaults = (
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": sentinels[field.name]},
            )
            for field in fields
        )
        missing_names_sql = ", ".join(
            f"if({name} = {value}, '{name}', NULL)" for name, value in sentinels.items()
        )
        return (
            read_parquet(StructType(list(fields_with_defaults)))
            .filter(
                " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
            )
            .selectExpr("_metadata.file_path", f"concat_ws(', ', {missing_names_sql})")
        )

    try:
        if files.is_file(spark, path):
            require_columns(read_parquet().columns, schema.names, path)
            return
        ts_fields = [field for field in schema if field.dataType == TIMESTAMP_NTZ]
        scans = map(
            find_missing_columns,
            filter(None, [ts_fields, [f for f in schema if f not in ts_fields]]),
        )
        invalid_file = reduce(DataFrame.union, scans).orderBy("file_path").first()
    except (Py4JJavaError, PySparkException) as error:
        if not files.exists(spark, path):
            raise
        error_lines = str(error).splitlines()
        cause = next(
            (line for line in error_lines if "FAILED_READ_FILE" in line), error_lines[0]
        )
        raise InputError(
            path, f"{path} cannot be read: {cause.lstrip(': ')}"
        ) from error
    if invalid_file:
        raise MissingColumnsError(path, "{} lacks the columns {}".format(*invalid_file))
