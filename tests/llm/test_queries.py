"""Tests for the corpus queries, run against the sample tables."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, run_sql
from tests.llm.test_neighbours import validate_and_measure_recall
from wattledger.llm import queries


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def join_with_input(result_df, folder: str, table_name: str):
    return result_df.toPandas().merge(
        pq.read_table(f"{folder}/{table_name}.parquet").to_pandas()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, folder, query, sql):
    expected = run_sql(
        folder, sql, documents=pq.read_table(f"{folder}/documents.parquet")
    )
    assert_tables_equal(query(spark, folder), expected)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, folder):
    pdf = join_with_input(queries.balanced_shards(spark, folder), folder, "documents")
    encoded_texts = pdf.text.str.encode("utf-8")
    assert list(pdf["size"]) == [len(text) + 1 for text in encoded_texts]
    assert list(pdf.text_crc32) == [crc32(text) for text in encoded_texts]
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.02 * shard_sizes.mean()
    assert pdf.groupby("text").shard.nunique().max() == 1


def test_identifies_language_of_held_out_documents(spark, folder):
    pdf = join_with_input(
        queries.document_languages(spark, folder), folder, "documents"
    )
    assert list(pdf.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.99


def test_detects_held_out_toxic_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    pdf = join_with_input(queries.toxicity_scores(spark, folder), folder, "labels")
    assert list(pdf.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in pdf.doc_id
    ]
    held_out_pdf = pdf[pdf.held_out]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.03


def test_high_quality_documents_score_closer_to_target(spark, folder):
    pdf = join_with_input(queries.quality_likeness(spark, folder), folder, "labels")
    good_scores, poor_scores = (
        pdf.score[pdf.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (good_scores[:, None] < poor_scores).mean() > 0.85


def test_temperature_sampling_flattens_language_distribution(spark, folder):
    pdf = queries.tempered_mix(spark, folder).toPandas()
    target_weights = pdf.groupby("lang").tokens.sum() ** 0.7
    sampled_shares = (pdf.tokens * pdf.probability).groupby(
        pdf.lang
    ).sum() / pdf.tokens.sum()
    assert list(sampled_shares) == pytest.approx(
        list(0.5 * target_weights / target_weights.sum()), rel=0.01
    )


def test_sequence_packing_wastes_under_half_a_percent(spark, folder):
    pdf = (
        queries.packed_pieces(spark, folder)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = pdf.groupby("sequence_id").length.cumsum()
    assert (
        list(pdf.offset + pdf.length) == list(end_offsets) and end_offsets.max() <= 2048
    )
    assert pdf.length.sum() > 0.995 * 2048 * pdf.sequence_id.nunique()


def test_nearest_neighbours_meet_recall_target(spark, folder):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert (
        validate_and_measure_recall(
            vectors, queries.embedding_neighbours(spark, folder), 20
        )
        >= 0.9
    )
