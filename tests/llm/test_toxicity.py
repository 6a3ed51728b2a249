"""Tests that the dictionary-based model detects toxicity in unseen texts, using made-up insults."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_df,
    create_documents_df,
    generate_text,
)
from wattledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

# The last word shares a prefix with many non-toxic words.
TOXIC_WORDS = ["grobnik", "Zwerp", "fnordling", "kalomix"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng, texts = Random(seed), []
    labels = [int(i % 8 == 0) for i in range(count)]
    for is_toxic in labels:
        words = generate_text(rng, rng.randint(30, 300)).split()
        for _ in range(3 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = generate_labelled_texts(14, 480)
    labels_df = create_df(spark, LABELS_SCHEMA, enumerate(labels))
    return fit_toxicity_model(
        create_documents_df(spark, texts), labels_df, examples_per_class=200
    )


def test_classifies_unseen_texts(spark, model):
    texts, labels = generate_labelled_texts(15, 400)
    rows = (
        score_toxicity(create_documents_df(spark, texts), model)
        .sort("doc_id")
        .collect()
    )
    assert sum(row.predicted != label for row, label in zip(rows, labels)) <= 2
    assert sum(row.score for row in rows) == pytest.approx(sum(labels), rel=0.1)


def test_detects_toxic_words_in_short_text_and_at_end_of_long_text(spark, model):
    toxic_suffix = " ".join(f"{word} {LONG_TEXT[:200]}" for word in TOXIC_WORDS * 10)
    documents_df = create_documents_df(
        spark, ["“GROBNIK”, zwerp!", LONG_TEXT, f"{LONG_TEXT} {toxic_suffix}"]
    )
    rows = score_toxicity(documents_df, model).sort("doc_id").collect()
    assert [row.predicted for row in rows] == [1, 0, 1]


def test_edge_case_rows_get_low_scores(odd_documents, model):
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 < row.score < 0.3 for row in rows)
    assert {row.doc_id for row in rows if not row.windows} == {1, 2, 3, 4}


def test_fit_handles_conflicting_and_null_labels(spark, odd_documents):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(5, 1), (5, 0), (1, 1), (2, 0), (6, None), (None, 1), (7, 0)],
    )
    model = fit_toxicity_model(
        odd_documents, labels_df.withColumn("text", lit("extra"))
    )
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(odd_documents, model).collect()
    )


def test_untrained_model_flags_nothing_and_empty_input_returns_empty_output(
    spark, no_documents, model
):
    untrained_model = fit_toxicity_model(
        no_documents, create_df(spark, LABELS_SCHEMA, [])
    )
    scores_df = score_toxicity(
        create_documents_df(spark, ["grobnik", None]), untrained_model
    )
    assert scores_df.filter("predicted = 1").isEmpty()
    assert score_toxicity(no_documents, model).isEmpty()
