"""Builders for small synthetic corpora, and brute-force reference helpers."""

from __future__ import annotations

import os
from collections.abc import Hashable, Iterable, Sequence
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with ``extra_cols`` to test column name collisions."""
    return with_placeholder_columns(
        table(spark, "doc_id long, text string", rows).coalesce(2), *extra_cols
    )


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def words(
    count: int, seed: Hashable = 0, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def random_text(n_words: int, seed: Hashable = 0) -> str:
    """Generate a string of ``n_words`` random words."""
    return " ".join(words(n_words, seed))


@cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load an unmodified tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode(name: str, text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for the full text."""
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def compute_component_ids(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
