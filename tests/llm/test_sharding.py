"""Tests that label propagation produces balanced shards with few cross-shard links."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col, lit

from tests.history import recorded
from tests.llm.corpus import EDGE_CASE_ROWS, create_df
from wattledger.llm.sharding import build_group_links, shard_documents


def assert_contiguous_slots(rows) -> None:
    shard_counts = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, count in shard_counts.items() for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_colocates_groups_in_balanced_shards_without_python_udfs(spark):
    rng = Random(2)
    nodes = [(n, rng.randrange(400), int(rng.lognormvariate(6, 1))) for n in range(600)]
    documents_df = create_df(spark, "doc_id long, kin long, size long", nodes)
    with recorded(spark) as history:
        rows = shard_documents(
            documents_df, build_group_links(documents_df, "kin"), col("size"), 4
        ).collect()
    assert_contiguous_slots(rows)
    assert len({(row.kin, row.shard) for row in rows}) == len({row.kin for row in rows})
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(4)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert "Join" in history.plans and not re.search(
        "Python|Arrow|Pandas", history.plans
    )


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark):
    documents_df = create_df(
        spark, "doc_id long, kin long", [(n, max(n, 200)) for n in range(603)]
    )
    rows = shard_documents(
        documents_df, build_group_links(documents_df, "kin"), lit(1), 8
    ).collect()
    assert_contiguous_slots(rows)
    assert sorted(Counter(row.shard for row in rows).values()) == [75] * 5 + [76] * 3
    assert max(Counter(row.shard for row in rows if row.kin == 200).values()) >= 75


def test_detects_communities_in_connected_graph(spark):
    rng = Random(3)
    links = [
        (n, rng.randrange(100) + n // 100 * 100) for n in range(200) for _ in range(12)
    ]
    links += [(rng.randrange(100), rng.randrange(100, 200)) for _ in range(40)]
    documents_df = spark.range(200).toDF("doc_id")
    sharded_df = shard_documents(
        documents_df, create_df(spark, "a long, b long", links), lit(1), shards=2
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded_df.collect()}
    assert Counter(shard_by_doc_id.values()) == {0: 100, 1: 100}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in links) <= 40


def test_assigns_every_row_given_edge_case_rows_and_links(spark, odd_documents):
    links_df = create_df(
        spark, "a long, b long", [(5, 6), (6, 5), (5, 5), (1, None), (2, 404)]
    )
    sharded_df = shard_documents(odd_documents, links_df, col("n_chars"), shards=3)
    rows = sharded_df.drop("text").collect()
    assert sharded_df.columns == odd_documents.columns and {
        row.size for row in rows
    } == {"extra"}
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert_contiguous_slots(rows)


def test_empty_input_returns_empty_output(no_documents):
    assert shard_documents(
        no_documents, build_group_links(no_documents, "text"), lit(1)
    ).isEmpty()
