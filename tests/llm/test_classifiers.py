"""Test toxicity and language classifiers on held-out data. Insults and languages are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kitchenstars.llm import jobs
from kitchenstars.llm.language import train_languages, with_language
from kitchenstars.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from kitchenstars.llm.training import minimize, sample_texts
from tests.llm.corpus import documents, random_text, table, words
from tests.rows import values

LABEL_SCHEMA = "doc_id long, toxic int"
LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"
# The three languages of the first family differ in one letter each.
ALPHABETS = {"aa": "aeimnrstk", "ab": "aeimnrstp", "ac": "aeimnrstg", "zz": "жщюяфэы"}


def generate_sentences(seed, is_toxic):
    rng = Random(seed)
    sentences = [random_text(8, (seed, i)) for i in range(rng.randint(1, 12))]
    if is_toxic:
        sentences.insert(
            rng.randint(0, len(sentences)),
            f"you Zorbak{random_text(1, seed)} {random_text(3, seed)}",
        )
    return ". ".join(sentences)


def generate_language_text(lang, n_words, seed):
    return " ".join(words(n_words, seed, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = [(n, generate_sentences(n, n % 5 == 0)) for n in range(300)]
    docs += [(300, None), (None, "x"), (301, "")]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [(0, 0), (1, None), (None, 1)]
    return train_toxicity(
        documents(spark, docs, "label", "draw"), table(spark, LABEL_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_language_text(lang, 30, n), lang)
        for n, lang in enumerate(list(ALPHABETS) * 30)
    ]
    rows += [
        rows[0],
        (200, None, "aa"),
        (201, "unlabelled", None),
        (None, "no id", "aa"),
    ]
    return train_languages(
        table(spark, LABELLED_DOC_SCHEMA, rows), {"first": ["aa", "ab", "ac"]}
    )


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 20)
    solution = minimize(
        lambda x: (scales @ (x - 1) ** 2, 2 * scales * (x - 1)), np.zeros(20), 500
    )
    np.testing.assert_allclose(solution, 1, atol=1e-3)


def test_sampling_respects_limits_without_truncating_text(spark):
    rows = [(n, "x" * (10 if n % 2 else 100)) for n in range(200)] + [
        (1, "x" * 10)
    ] * 500
    labels_df = table(spark, "doc_id long, label int", [(n, n % 2) for n in range(200)])
    sample = sample_texts(
        documents(spark, rows), labels_df, max_rows=40, max_characters=1000
    )
    assert [len(text) for text in sample["text"].to_pylist()] == [100] * 5 + [10] * 20
    assert set(sample["label_rows"].to_pylist()) == {100}


def test_learns_toxic_sentences_from_document_labels(spark, toxicity):
    rows = [(n, generate_sentences(n, n % 2)) for n in range(1000, 1040)]
    for row in with_toxicity(documents(spark, rows), toxicity).collect():
        flagged = [row.text[span.start : span.end] for span in row.offending]
        assert flagged == [
            sentence for sentence in row.text.split(". ") if "Zorbak" in sentence
        ]
        assert (row.score >= 0.5) == row.doc_id % 2


def test_toxic_sentence_score_is_independent_of_document_length(spark, toxicity):
    # The insult is made up for the test.
    insult = "you Zorbakus"
    clean = [random_text(8, n) for n in range(20_000)]
    rows = [
        (n, ". ".join([*clean[:n], insult, *clean[n : 2 * n]]))
        for n in (0, 1000, 10_000)
    ]
    docs_df = documents(spark, [*rows, (-1, ". ".join(clean))])
    clean_row, insult_row, *padded_rows = sorted(
        with_toxicity(docs_df, toxicity).collect()
    )
    assert clean_row.score < 0.1 and clean_row.offending == []
    for row in padded_rows:
        assert [row.text[span.start : span.end] for span in row.offending] == [insult]
        assert row.offending[0].score == insult_row.offending[0].score
        assert row.score >= insult_row.score >= 0.5
    assert values(drop_toxic(docs_df, toxicity), "doc_id") == [(-1,)]


def test_toxicity_scoring_handles_edge_cases(spark, toxicity):
    long_text = ". ".join(random_text(8, n) for n in range(25_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (4, long_text),
        (5, long_text + ". zorbakus zorbaka zorbakum"),
    ]
    docs_df = documents(
        spark, [*rows, (None, "fine"), (None, "fine")], "score", "offending"
    )
    scores = values(with_toxicity(docs_df, toxicity), "doc_id", F.round("score", 1))
    assert scores == [(None, 0), (None, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 1)]
    non_toxic_rows = values(drop_toxic(docs_df, toxicity), "doc_id", "score")
    assert non_toxic_rows == [(doc_id, "score") for doc_id in (None, None, 1, 2, 3, 4)]
    assert with_toxicity(documents(spark, []), toxicity).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(2, 1), (3, 0)]])
def test_flags_nothing_as_toxic_without_usable_training_data(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, ""), (3, "other words")])
    model = train_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert drop_toxic(docs_df, model).count() == 3


def test_distinguishes_similar_languages_within_family(spark, languages):
    assert [family.duels.shape[1] for family in languages.families] == [3, 0]
    rows = [
        (n, generate_language_text(lang, 15, -n), lang)
        for n, lang in enumerate(list(ALPHABETS) * 20, 1)
    ]
    for row in with_language(
        table(spark, LABELLED_DOC_SCHEMA, rows), languages
    ).collect():
        assert (row.lang_pred, row.family) == (
            row.lang,
            "zz" if row.lang == "zz" else "first",
        )
        assert 0.5 < row.score <= 1


def test_language_detection_handles_edge_cases(spark, languages):
    long_text = f"{generate_language_text('aa', 20_000, 0)} {generate_language_text('zz', 200_000, 0)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² 😀 !"),
        (4, long_text),
        (None, "ЖЩЮ"),
        (None, "ЖЩЮ"),
    ]
    predictions_df = with_language(documents(spark, rows, "score", "family"), languages)
    assert values(predictions_df, "doc_id", "lang_pred", col("score") > 0) == [
        (None, "zz", True),
        (None, "zz", True),
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        (4, "zz", True),
    ]
    assert with_language(documents(spark, []), languages).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "en")], ("en", 1))]
)
def test_training_handles_zero_or_one_language(spark, rows, expected):
    model = train_languages(table(spark, LABELLED_DOC_SCHEMA, rows))
    predictions_df = with_language(documents(spark, [(1, "b")]), model)
    assert values(predictions_df, "lang_pred", "score") == [expected]


def test_toxicity_job_error_rates_on_held_out_documents(spark, large):
    labels_df = jobs.read_corpus_table(spark, large, "labels")
    predictions_df = (
        jobs.toxicity_scores(spark, large).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(values(predictions_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_language_job_accuracy_on_held_out_documents(spark, medium):
    labels_df = jobs.read_corpus_table(spark, medium, "documents")
    predictions_df = (
        jobs.document_languages(spark, medium)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean(
            [
                pred == label
                for pred, label in values(predictions_df, "lang_pred", "lang")
            ]
        )
        > 0.98
    )
