"""Best-fit packing of whole documents into as few fixed-size training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan assigns each length a list
of slots, and the n-th piece of that length goes into the n-th slot.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kitchenstars.llm.packing_plan import Configuration, plan_sequences
from kitchenstars.llm.tasks import map_texts
from kitchenstars.llm.tokens import get_encoder, read_tokenizer_definition
from kitchenstars.workspace import materialize

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only those longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``.
    Each row is treated as a separate document, even if it is a duplicate or its ``doc_id`` is null.
    Other columns are ignored.
    """
    settings = (read_tokenizer_definition(tokenizer), capacity, end_id)
    pieces = map_texts(
        documents.sparkSession, _encode_pieces, settings, "array<binary>"
    )
    return (
        documents.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces within a sequence are contiguous from offset 0. Pieces of equal length, including
    duplicate rows, are interchangeable, and each gets its own slot. All other columns pass through
    one shuffle, so drop any that are not needed. Existing ``sequence_id`` and ``offset`` columns
    are replaced. Empty input returns no rows; a null or out-of-range length raises ``ValueError``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Row ids break ties and salt skewed lengths. Materialize them so retries cannot change them.
    indexed = pieces.select(
        col("length").cast("long").alias("length"),
        monotonically_increasing_id().alias("row"),
        struct("*").alias("piece"),
    )
    salted = materialize(indexed).withColumn("salt", pmod(xxhash64("row"), n_salts))
    counts = materialize(salted.groupBy("length", "salt").count())
    slots = _build_slot_table(
        spark, plan_sequences(_length_histogram(counts, capacity))
    )

    base_rank = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - col(
        "count"
    )
    by_salt = Window.partitionBy("length", "salt").orderBy("row")
    ranked = salted.join(
        counts.withColumn("earlier", base_rank), ["length", "salt"]
    ).withColumn("rank", col("earlier") + row_number().over(by_salt) - 1)
    # Safe to broadcast: the plan has a few configurations per length, regardless of input size.
    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first AND rank < after"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first) DIV copies AS sequence_id",
        "first_offset + (rank - first) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, and each piece's doc id and offset."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _encode_pieces(settings: tuple[str, int, int], texts: pa.Array) -> pa.Array:
    definition, capacity, end_id = settings
    eos = np.array([end_id], ID_TYPE).tobytes()
    step = capacity * ID_TYPE.itemsize
    encoded = (
        ids.astype(ID_TYPE).tobytes() + eos for ids in get_encoder(definition)(texts)
    )
    pieces = [
        [ids[start : start + step] for start in range(0, len(ids), step)]
        for ids in encoded
    ]
    return pa.array(pieces, pa.list_(pa.binary()))


def _length_histogram(counts: DataFrame, capacity: int) -> np.ndarray:
    bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy(bucket).agg(F.sum("count")).collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_table(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build one row per configuration and length, mapping a rank range to sequences and offsets."""
    names = ("length", "first", "after", "copies", "first_sequence", "first_offset")
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, run in groupby(configuration):
            copies = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += copies * n_sequences
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
