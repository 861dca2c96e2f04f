"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, xxhash64

from kitchenstars.llm import char_cnn, jobs
from kitchenstars.llm.secret_labels import (
    generate_synthetic_findings,
    build_labelled_findings,
)
from kitchenstars.llm.secret_rules import BASE_RULES, CANDIDATE_RULES, find_all
from kitchenstars.llm.secret_scan import (
    redact_secrets,
    train_secret_model,
    with_secrets,
)
from kitchenstars.llm.training import is_held_out, sigmoid
from tests.llm.corpus import documents, random_text
from tests.rows import values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
TEXT_FRAGMENTS = [
    "token",
    "toKen",
    "API_KEY",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "AKIA",
    "0123456",
]


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def predict_probabilities(model, findings):
    examples = list(zip(findings.before, findings.value, findings.after))
    return sigmoid(
        model.slope * char_cnn.predict_logits(model.weights, examples) + model.intercept
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(build_labelled_findings(documents(spark, [])))


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "token=", "abcdef012", "ABCDEFG"]),
        max_size=25,
    ).map("".join)
)
def test_base_findings_match_reference_regexes(text):
    (findings,) = find_all(pa.array([text]))
    assert [
        finding[:3] for finding in findings if finding.kind in BASE_RULES
    ] == find_base_spans(text)


def test_gradient_matches_finite_differences_and_batch_examples_are_independent():
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(float) for name, array in char_cnn.init_weights(rng).items()
    }
    examples = [("key = ", "aaaaaaaaaaaZ9", ""), ("", "é-x", " and so on")]
    logits, backward = char_cnn.forward(weights, examples)
    assert logits[1] == pytest.approx(char_cnn.predict_logits(weights, examples[1:])[0])
    for name, gradient in backward(np.ones(2)).items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed_logits, _ = char_cnn.forward(
            weights | {name: weights[name] + delta}, examples
        )
        assert (perturbed_logits - logits).sum() == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_recall_and_calibration_on_unseen_findings(spark, model):
    eval_df = generate_synthetic_findings(spark, 3000, seed=1).where(
        col("kind").isin(*CANDIDATE_RULES)
    )
    eval_df = eval_df.toArrow().to_pandas()
    probabilities = predict_probabilities(model, eval_df)
    is_flagged = probabilities >= eval_df.kind.map(model.thresholds)
    assert (
        is_flagged[eval_df.secret].mean() > 0.96
        and is_flagged[~eval_df.secret].mean() < 0.03
    )
    assert probabilities.mean() == pytest.approx(eval_df.secret.mean(), abs=0.02)


def test_thresholds_are_lowered_to_meet_target_recall_with_noisy_labels(spark):
    noisy_label = col("secret") | (xxhash64("value") % 4 == 0)
    findings_df = generate_synthetic_findings(spark, 1500).withColumn(
        "secret", noisy_label
    )
    assert train_secret_model(findings_df, recall=0.5).thresholds["value"] == 0.5
    high_recall_model = train_secret_model(findings_df, recall=0.99)
    secrets_df = (
        findings_df.where(is_held_out("value"))
        .where("secret AND kind = 'value'")
        .distinct()
    )
    probabilities = predict_probabilities(
        high_recall_model, secrets_df.toArrow().to_pandas()
    )
    assert (
        np.mean(probabilities >= 0.5)
        < 0.99
        <= np.mean(probabilities >= high_recall_model.thresholds["value"])
    )


def test_model_detects_secrets_missed_by_rules_and_ignores_benign_text(spark, model):
    cases = {
        "use ghp_x7Qm2LrT9vKw4ZpB8nYd3HsF6cJa1UeG5oXi here": "use [REDACTED] here",
        "db at postgres://app:Zk4!pQ9x#Lm2Vt@db.example.org/": (
            "db at postgres://app:[REDACTED]@db.example.org/"
        ),
        'token = "0123456789abcdef0123" and 😀 ffffffffffffffff': (
            'token = "[REDACTED]" and 😀 [REDACTED]'
        ),
    }
    benign_texts = [
        "see /usr/share/doc/python3/index.html",
        "call getUserAccountName",
        "note: something",
    ]
    cases |= {text: text for text in benign_texts}
    redacted_df = redact_secrets(documents(spark, enumerate(cases)), model)
    assert [text for _, text in values(redacted_df)] == list(cases.values())


def test_assignment_span_covers_full_match_but_only_value_is_redacted(spark, model):
    docs_df = documents(spark, [(1, '😀 Token = "0123456789abcdef" secret = tiny')])
    findings_df = (
        with_secrets(docs_df, model).select(inline("secrets")).drop("probability")
    )
    assert values(findings_df) == [("assign", 2, 27), ("hex", 11, 27)]
    assert values(redact_secrets(docs_df, model, "*")) == [
        (1, '😀 Token = "*" secret = tiny')
    ]


def test_scan_and_redaction_handle_edge_case_rows(spark, model):
    long_text = random_text(200_000) + " "
    rows = [
        (1, None),
        (2, ""),
        (3, long_text + "f" * 100_000),
        (None, "plain"),
        (None, "plain"),
    ]
    docs_df = documents(spark, rows, "secrets", "end")
    findings_df = with_secrets(docs_df, model).select("doc_id", inline("secrets"))
    assert values(findings_df.drop("probability")) == [
        (3, "hex", len(long_text), len(long_text) + 100_000)
    ]
    expected = [*rows[3:], *rows[:2], (3, long_text + "[REDACTED]")]
    assert values(redact_secrets(docs_df, model)) == [
        (*row, "secrets", "end") for row in expected
    ]
    assert with_secrets(documents(spark, []), model).collect() == []


def test_redacts_all_secrets_in_long_text(spark, model):
    def build_text(secret):
        return "".join(f"é {n} {secret}\n" for n in range(20_000))

    redacted_df = redact_secrets(
        documents(spark, [(1, build_text("0123456789abcdef"))]), model, "*"
    )
    assert values(redacted_df) == [(1, build_text("*"))]


def test_base_rules_apply_without_training_data(spark):
    untrained_model = train_secret_model(generate_synthetic_findings(spark, 0))
    redacted_df = redact_secrets(documents(spark, [(1, "f" * 16)]), untrained_model)
    assert values(redacted_df) == [(1, "[REDACTED]")]


def test_job_counts_and_hashes_base_findings(spark, medium):
    texts = dict(
        values(jobs.read_corpus_table(spark, medium, "documents"), "doc_id", "text")
    )
    rows = jobs.document_secrets(spark, medium).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_RULES
        ]
