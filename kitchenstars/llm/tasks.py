"""Utilities for running NumPy code over text columns in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from io import BytesIO
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from kitchenstars.files import write_bytes
from kitchenstars.workspace import new_temp_path

Model = TypeVar("Model")

BATCH_BYTES = 1 << 20
BATCH_ROWS = 512


def iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches capped by bytes and rows. An oversized text gets its own batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            np.searchsorted(offsets, offsets[start] + BATCH_BYTES, side="right") - 1
        )
        stop = int(np.clip(stop_by_bytes, start + 1, start + BATCH_ROWS))
        yield texts[start:stop]
        start = stop


def sanitize_text(col_name: str = "text") -> Column:
    """Make a column safe to decode in Python: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def map_texts(
    spark: SparkSession,
    func: Callable[[Model, pa.Array], pa.Array],
    model: Model,
    return_type: str,
) -> Column:
    """Apply ``func(model, texts)`` to ``text`` as an Arrow UDF. ``model`` must have a fixed size."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            release_memory()
            for batch in iter_batches(texts):
                yield func(broadcast_model.value, batch)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    return arrow_udf(process_batches, return_type).asNondeterministic()(sanitize_text())


def release_memory() -> None:
    """Release unused Arrow pool memory so that peak usage does not accumulate across steps."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_name = temp_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # The package was loaded from an archive, which spark-submit already distributes.
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    temp_dir = new_temp_path(spark, "code")
    filename = f"{package.name}-tasks.zip"
    context.addPyFile(write_bytes(spark, temp_dir, filename, buffer.getvalue()))
