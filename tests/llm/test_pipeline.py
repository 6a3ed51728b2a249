"""Test that each pipeline stage drops only the rows it is meant to."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_df, generate_text
from wattledger.session import materialise

pytestmark = pytest.mark.filterwarnings("ignore::wattledger.llm.mixing.TargetsMissed")
STAGES = dict(corpus_pipeline.STAGES)


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


def test_sequential_stages_match_end_to_end_run(spark, tmp_path):
    rng = Random(16)
    bb_syllables = "sch ung ei ö".split()
    rows = [(n, generate_text(rng, 100), "aa", "web", None) for n in range(150)]
    rows += [
        (n, generate_text(rng, 100, bb_syllables), "bb", f"src{n % 2}", None)
        for n in range(150, 200)
    ]
    texts_to_drop = ["1 2 3", rows[0][1].replace(" ", "\n"), f"{rows[1][1]} kalo misu"]
    rows += [(n, text, "aa", "web", None) for n, text in enumerate(texts_to_drop, 200)]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    dropped_by_stage = {}
    for name, stage in STAGES.items():
        input_ids = collect_doc_ids(docs_df)
        docs_df = materialise(stage(spark, docs_df, data_dir))
        dropped_by_stage[name] = input_ids - collect_doc_ids(docs_df)
    unsampled_ids = dropped_by_stage.pop("mixing")
    assert list(dropped_by_stage.values()) == [{200}, {201}, {202}, set()]
    assert 80 < len(unsampled_ids) < 120 and len(unsampled_ids - set(range(150))) < 20
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        docs_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {1, 2, 3, 4}),
        ("exact_dedup", {2, 6}),
        ("jaccard_join", {6}),
        ("mixing", None),
    ],
)
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, odd_documents, name, dropped
):
    filtered_df = materialise(STAGES[name](spark, odd_documents, ""))
    assert filtered_df.dtypes == odd_documents.dtypes
    assert set(filtered_df.collect()) <= set(odd_documents.collect())
    assert (
        dropped is None
        or collect_doc_ids(odd_documents) - collect_doc_ids(filtered_df) == dropped
    )


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
