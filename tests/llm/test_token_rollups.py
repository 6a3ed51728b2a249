"""Tests that incremental totals match a full recompute and that batch commits are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import create_df
from wattledger.llm.token_rollups import (
    GROUP_KEYS,
    TokenRollup,
    UnbalancedBatchError,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from wattledger.sources import filesystem

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture
def counted(spark, tokenizer):
    return lambda *rows: count_tokens(create_df(spark, SCHEMA, rows), tokenizer)


def test_totals_reflect_inserts_deletes_and_updates(spark, output, counted):
    first_doc = (1, "one two", "web", "en")
    second_doc = (2, "three", "web", "en")
    third_doc = (3, "a b c", "books", None)
    rollup = TokenRollup(spark, output)
    rollup.commit(
        "load/1", build_insert_deltas(counted(first_doc, second_doc, third_doc))
    )
    rollup.commit("purge", build_delete_deltas(counted(third_doc)))
    rollup.commit(
        "fix=2",
        build_update_deltas(counted(second_doc), counted((2, "ja ja ja", "web", "de"))),
    )
    assert rollup.batches() == ["load/1", "purge", "fix=2"]
    assert_rows_equal(
        rollup.totals().drop("tokenizer"),
        [("web", "en", 1, 2, 7), ("web", "de", 1, 3, 8)],
    )
    snapshot_df = rollup.totals(after="load/1").drop("tokenizer")
    assert_rows_equal(snapshot_df, [("web", "en", 2, 3, 12), ("books", None, 1, 3, 5)])


def test_commit_is_idempotent_across_failure_and_retries(
    spark, output, counted, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    deltas_df = build_insert_deltas(counted((1, "one two", "web", "en")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", raise_interrupted)
        TokenRollup(spark, output).commit("load", deltas_df)
    assert TokenRollup(spark, output).totals().isEmpty()
    assert [TokenRollup(spark, output).commit("load", deltas_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows_equal(
        TokenRollup(spark, output).totals().select("documents", "tokens"), [(1, 2)]
    )


def test_rejects_delete_that_does_not_match_committed_totals(spark, output, counted):
    rollup = TokenRollup(spark, output)
    rollup.commit("load", build_insert_deltas(counted((1, "one two", "web", "en"))))
    with pytest.raises(UnbalancedBatchError):
        rollup.commit("purge", build_delete_deltas(counted((1, "one", "web", "en"))))
    assert rollup.batches() == ["load"]


def test_migrates_edge_case_rows_to_new_tokenizer(
    spark, output, odd_documents, tokenizer, multilingual
):
    old_df, new_df = (
        count_tokens(odd_documents, file) for file in (tokenizer, multilingual)
    )
    rollup = TokenRollup(spark, output)
    rollup.commit("load", build_insert_deltas(old_df))
    rollup.commit("switch", build_update_deltas(old_df, new_df))
    agg_exprs = [
        count("*").alias("documents"),
        *(F.sum(name).alias(name) for name in ("tokens", "bytes")),
    ]
    assert_tables_equal(rollup.totals(), new_df.groupBy(*GROUP_KEYS).agg(*agg_exprs))
    assert_rows_equal(
        new_df.filter("doc_id IN (1, 2, 5)").select("tokens"), [(0,), (0,), (5,), (5,)]
    )


def test_commits_empty_batch(spark, output, no_documents, tokenizer):
    rollup = TokenRollup(spark, output)
    assert rollup.commit(
        "nothing", build_insert_deltas(count_tokens(no_documents, tokenizer))
    )
    assert rollup.totals().isEmpty() and rollup.batches() == ["nothing"]
