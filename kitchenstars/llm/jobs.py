"""Jobs that run each operator on the full tables of a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from kitchenstars.llm.decontamination import find_contamination
from kitchenstars.llm.embeddings import cluster_embeddings
from kitchenstars.llm.jaccard import cluster_near_duplicates
from kitchenstars.llm.language import train_languages, with_language
from kitchenstars.llm.packing import tokenize_and_split, pack_pieces
from kitchenstars.llm.secret_labels import build_labelled_findings
from kitchenstars.llm.secret_rules import BASE_RULES
from kitchenstars.llm.secret_scan import train_secret_model, with_secrets
from kitchenstars.llm.token_counts import (
    max_prefix_length,
    token_count,
    with_prefix_counts,
)
from kitchenstars.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from kitchenstars.llm.training import is_held_out
from kitchenstars.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).select(
        *PIECE_COLUMNS
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit the token limit."""
    prefix_counts = with_prefix_counts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return prefix_counts.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > limit).alias("over_limit"),
        max_prefix_length(limit).alias("chars_within_limit"),
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the data directory's labels, excluding held-out documents."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_toxicity(documents, toxicity_model(documents, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and family, excluding held-out documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_languages(documents.filter(~is_held_out()))
    return with_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and link count at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    return with_secrets(
        documents, train_secret_model(build_labelled_findings(documents))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        sha2(format_spans(filter_by_kind(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
