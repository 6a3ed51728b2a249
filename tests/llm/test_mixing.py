"""Test that raking matches all target marginals and sampling follows the fitted probabilities."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.history import recorded
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, create_documents_df
from wattledger.llm import mixing
from wattledger.llm.mixing import Marginal

SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"law": 0.3, "art": 0.7},
}


def test_matches_reference_raking_without_python_udfs(spark):
    rng = np.random.default_rng(4)
    counts = rng.integers(300, 3000, [len(shares) for shares in TARGETS.values()])
    cells = [cell for cell in np.ndindex(counts.shape) for _ in range(counts[cell])]
    categories = [list(shares) for shares in TARGETS.values()]
    rows = [
        (n, *(axis[i] for axis, i in zip(categories, cell)), 10)
        for n, cell in enumerate(cells)
    ]
    marginals = [Marginal(col(name), shares) for name, shares in TARGETS.items()]
    with recorded(spark) as history:
        marked_df = mixing.mark_sample(
            create_df(spark, SCHEMA, rows), marginals, col("tokens"), 0.2
        )
    result = marked_df.toArrow().sort_by("doc_id")

    fitted = counts.astype(float)
    for _ in range(100):
        for axis, shares in enumerate(TARGETS.values()):
            view = np.moveaxis(fitted, axis, -1)
            view *= (
                0.2
                * counts.sum()
                * np.array(list(shares.values()))
                / view.sum(axis=(0, 1))
            )
    expected = (fitted / counts)[tuple(np.array(cells).T)]
    assert result["probability"].to_numpy() == pytest.approx(expected, rel=2e-3)
    sample = result.filter(result["sampled"])
    for name, shares in TARGETS.items():
        values = sample[name].to_pylist()
        assert {v: values.count(v) / len(values) for v in shares} == pytest.approx(
            shares, abs=0.025
        )
    assert "Join" in history.plans and not re.search(
        "Python|Arrow|Pandas", history.plans
    )


def test_redistributes_shortfall_from_saturated_cell(spark):
    rows = [(0, "a", "en", "", 900), (1, "a", "de", "", 300), (2, "b", "en", "", 390)]
    docs_df = create_df(spark, SCHEMA, [*rows, (3, "b", "de", "", 10)])
    marginals = [
        Marginal(col("source"), power=0),
        Marginal(col("lang"), {"en": 3, "de": 2}),
    ]
    marked_df = mixing.mark_sample(docs_df, marginals, col("tokens"), keep=0.375).sort(
        "doc_id"
    )
    weighted_tokens = [row.tokens * row.probability for row in marked_df.collect()]
    assert weighted_tokens == pytest.approx([70, 230, 290, 10], rel=0.02)


def test_warns_on_infeasible_target_and_excludes_unlisted_category(spark):
    rows = [(0, "a", "en", "", 900), (1, "b", "en", "", 50), (2, "c", "en", "", 50)]
    marginals = [Marginal(col("source"), {"a": 1, "b": 1, "absent": 5})]
    with pytest.warns(mixing.TargetsMissed):
        marked_df = mixing.mark_sample(
            create_df(spark, SCHEMA, rows), marginals, col("tokens")
        )
    probs = [row.probability for row in marked_df.sort("doc_id").collect()]
    assert probs == pytest.approx([250 / 900, 1, 0])


def test_word_count_and_topic_classification(spark):
    texts = [
        None,
        "",
        " a\tb\n",
        "MIT License, see https://example.org",
        "write to a@example.org",
    ]
    result_df = create_documents_df(spark, texts).select(
        mixing.word_count(), mixing.classify_topic()
    )
    assert result_df.collect() == list(
        zip([0, 0, 2, 4, 3], ["general"] * 3 + ["legal", "correspondence"])
    )


def test_samples_edge_case_rows_and_preserves_columns(odd_documents):
    marginals = [
        Marginal(col("source")),
        Marginal(col("lang")),
        Marginal(mixing.classify_topic()),
    ]
    marked_rows = mixing.mark_sample(
        odd_documents, marginals, mixing.word_count()
    ).collect()
    assert [row.probability for row in marked_rows] == pytest.approx(
        [0.5] * len(EDGE_CASE_ROWS)
    )
    sample_df = mixing.sample_to_targets(odd_documents, marginals, mixing.word_count())
    sampled_ids = {row.doc_id for row in marked_rows if row.sampled}
    assert set(sample_df.collect()) == {
        r for r in odd_documents.collect() if r.doc_id in sampled_ids
    }


def test_empty_input_returns_no_rows(no_documents):
    marginals = mixing.tempered_marginals(mixing.classify_topic())
    assert mixing.sample_to_targets(
        no_documents, marginals, mixing.word_count()
    ).isEmpty()
