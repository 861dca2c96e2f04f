"""Test the five pipeline stages on a synthetic corpus, one case each. The credential is fake."""

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from kitchenstars.llm.jobs import PACKING_TOKENIZER, PIECE_COLUMNS
from kitchenstars.llm.packing import ID_TYPE
from kitchenstars.workspace import materialize
from tests.llm.corpus import documents, encode, random_text, table
from tests.rows import values


def write_input_tables(spark, data_dir, document_rows, label_rows, benchmark_rows):
    docs_df = documents(
        spark, document_rows, "score", "digest", "document", "secrets", "length"
    )
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": table(spark, "doc_id long, toxic int", label_rows),
        "benchmark": table(spark, "item_id long, text string", benchmark_rows),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    benchmark_text = random_text(25, "item")
    texts = {n: random_text(60, n) + " zorbak" * (n < 30) for n in range(100)}
    texts |= {
        100: texts[50],
        101: texts[51] + " more",
        102: f"{random_text(40, 'a')} {benchmark_text}",
    }
    texts |= {103: 'token = "0123456789abcdefXYZ"', 104: None, 105: "", None: "no id"}
    rows = [*texts.items(), (60, texts[60])]
    labels = [(n, int(n < 30)) for n in range(100)]
    docs_df = write_input_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(30), [100, 101], [102], []]
    ):
        docs_df, expected_ids = materialize(
            stage(spark, docs_df, str(tmp_path))
        ), expected_ids.difference(dropped_ids)
        assert docs_df.dtypes == expected_dtypes
        assert {doc_id for (doc_id,) in values(docs_df, "doc_id")} == expected_ids
    texts[103] = 'token = "[REDACTED]"'
    assert values(docs_df.filter("doc_id = 103"), "text", "n_chars") == [
        (texts[103], 20)
    ]

    pieces = values(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)), "doc_id", "ids"
    )
    assert len(pieces) == len(expected_ids)
    for doc_id, token_ids in pieces:
        assert np.frombuffer(token_ids, ID_TYPE).tolist() == [
            *encode(PACKING_TOKENIZER, texts[doc_id]),
            0,
        ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [*PIECE_COLUMNS, "ids"] and packed_df.collect() == []
