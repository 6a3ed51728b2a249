"""Test exact deduplication against its SQL definition, for any number of heavy-hitter counters."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import LONG_TEXT, create_documents_df
from wattledger.llm.exact_dedup import (
    drop_exact_duplicates,
    frequent_winners,
    mark_duplicates,
)
from wattledger.llm.queries import EXACT_COPIES_SQL
from wattledger.session import settings

SKEWED_TEXTS = (
    ["hot text"] * 300 + ["warm"] * 120 + [f"rare {i // 2}" for i in range(480)]
)
Random(1).shuffle(SKEWED_TEXTS)


@pytest.mark.parametrize("counters", [1, 8, 10_000])
def test_result_matches_sql_for_any_number_of_counters(spark, tmp_path, counters):
    variants = [
        "hot \t text",
        "hot\vtext",
        " hot text",
        "Hot text",
        "hot text",
        None,
        "",
    ]
    docs_df = create_documents_df(
        spark, [*SKEWED_TEXTS, *variants, LONG_TEXT, LONG_TEXT + "."]
    )
    expected = run_sql(tmp_path, EXACT_COPIES_SQL, documents=docs_df.toArrow())
    assert_tables_equal(mark_duplicates(docs_df.repartition(5), counters), expected)


def test_broadcasts_only_frequent_digests_with_exact_counts(spark):
    digests_df = (
        create_documents_df(spark, SKEWED_TEXTS)
        .toDF("doc_id", "text_sha256")
        .repartition(3)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        frequent_df = frequent_winners(digests_df, counters=8)
    assert_rows_equal(
        frequent_df,
        [
            (t, SKEWED_TEXTS.index(t), SKEWED_TEXTS.count(t))
            for t in ("hot text", "warm")
        ],
    )


def test_marks_duplicates_in_edge_case_rows(odd_documents):
    marked_df = mark_duplicates(odd_documents).filter(
        "group_size > 1 OR doc_id IS NULL"
    )
    expected = [(1, 1, 2, True), (2, 1, 2, False), (None, None, 1, True)]
    expected += [(5, 5, 3, True), (5, 5, 3, False), (6, 5, 3, False)]
    assert_rows_equal(marked_df.drop("text_sha256"), expected)


@pytest.mark.parametrize("counters", [1, 100])
def test_deduplicates_identical_rows_and_preserves_columns(odd_documents, counters):
    deduped_df = drop_exact_duplicates(odd_documents, counters)
    assert deduped_df.columns == odd_documents.columns
    expected_df = odd_documents.filter(~coalesce(col("doc_id").isin(2, 6), lit(False)))
    assert Counter(deduped_df.collect()) == Counter(set(expected_df.collect()))


def test_empty_input_returns_no_rows(no_documents):
    assert (
        mark_duplicates(no_documents).count()
        == drop_exact_duplicates(no_documents).count()
        == 0
    )
