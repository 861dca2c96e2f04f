"""Five-stage pipeline that converts raw documents into packed training sequences.

The stages are toxicity filtering, near-duplicate removal, benchmark decontamination, secret
redaction and sequence packing. Each stage's output is materialized as Parquet in the session's
shared directory and read back as the input of the next stage.

Rows with a null id or text are processed like any other row, and null text is packed as an empty
string. The second stage reduces exact duplicates to one row. Extra columns are preserved until
packing, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from kitchenstars.llm import jobs
from kitchenstars.llm.decontamination import drop_contaminated
from kitchenstars.llm.jaccard import drop_near_duplicates
from kitchenstars.llm.packing import tokenize_and_split, pack_pieces
from kitchenstars.llm.secret_labels import build_labelled_findings
from kitchenstars.llm.secret_scan import MASK, redact_secrets, train_secret_model
from kitchenstars.llm.toxicity import drop_toxic
from kitchenstars.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on ``sf_dir``'s labels."""
    return drop_toxic(docs, jobs.toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, and all documents without words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for affected documents. No rows are dropped."""
    redacted = redact_secrets(docs, train_secret_model(build_labelled_findings(docs)))
    redacted_length = when(col("text").contains(MASK), length("text"))
    return redacted.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    pieces = tokenize_and_split(docs, jobs.PACKING_TOKENIZER).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(pieces).select(*jobs.PIECE_COLUMNS, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
