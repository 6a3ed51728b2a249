"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from wattledger.llm import corpus_counts
from wattledger.llm.jaccard_join import drop_near_duplicates, similar_documents
from wattledger.session import settings


def brute_force_groups(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a] | shingle_sets[b])
        ) >= Fraction(str(threshold)):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                groups[a] | groups[b],
            )
            for member in merged:
                groups[member] = merged
    return [
        (doc_id, len(shingles), min(rows[member][0] for member in group), degree)
        for (doc_id, _), shingles, group, degree in zip(
            rows, shingle_sets, groups, degrees
        )
    ]


def generate_near_duplicates(rng: Random, num_texts: int) -> list[str]:
    """Generate texts by mutating a few seed texts, so that similarities straddle any threshold."""
    word_lists = [
        generate_text(rng, num_words).split()
        for num_words in (1, 2, 6, 15, 40, 40, 120)
    ]
    while len(word_lists) < num_texts:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "abcDÉé", k=rng.randrange(3)
            )
        word_lists.append(words)
    return [" ".join(words) for words in word_lists]


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, 0.5), (3, 0.9), (5, 0.8), (2, 1.0)]
)
def test_matches_brute_force_with_small_blocks_shards_and_chunks(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(corpus_counts, "KEYS_PER_SHARD", 100)
    texts = generate_near_duplicates(Random(width), 350)
    docs_df = create_documents_df(spark, texts).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = similar_documents(
            docs_df, width, threshold, 6000, probes_per_lane=20
        )
    assert_rows_equal(
        result_df, brute_force_groups(list(enumerate(texts)), width, threshold)
    )


def test_matches_brute_force_with_large_cluster_and_shared_passage(spark):
    rng = Random(9)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    texts = [
        original.replace(rng.choice(original.split()), f"x{n % 90}", 1)
        for n in range(200)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randrange(8))}" for _ in range(200)]
    texts += [generate_text(rng, 30) for _ in range(200)]
    result_df = similar_documents(
        create_documents_df(spark, texts), width=3, threshold=0.9
    )
    assert_rows_equal(result_df, brute_force_groups(list(enumerate(texts)), 3, 0.9))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "A b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    result_df = similar_documents(
        create_documents_df(spark, texts), width=1, threshold=0.9
    )
    assert_rows_equal(
        result_df, [(0, 10, 0, 1), (1, 9, 0, 1), (2, 9, 2, 0), (3, 8, 3, 0)]
    )


def test_edge_case_rows_match_brute_force(odd_documents):
    expected = brute_force_groups([row[:2] for row in EDGE_CASE_ROWS], 5, 0.8)
    assert_rows_equal(similar_documents(odd_documents), expected)


def test_compares_long_texts_in_full_and_keeps_smallest_id(spark):
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = [
        f"new start {LONG_TEXT[99:]}",
        LONG_TEXT,
        first_half + generate_text(Random(1), 60_000),
        None,
        None,
    ]
    deduped_df = drop_near_duplicates(create_documents_df(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == [
        0,
        2,
        3,
        4,
    ]


def test_empty_input_returns_no_rows_and_blank_texts_never_match(spark, no_documents):
    assert similar_documents(no_documents).isEmpty()
    assert_rows_equal(
        similar_documents(create_documents_df(spark, ["", None])),
        [(0, 0, 0, 0), (1, 0, 1, 0)],
    )
