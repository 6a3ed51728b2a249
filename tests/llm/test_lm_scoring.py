"""Test scores against leave-one-out target and general n-gram models refitted per document."""

from __future__ import annotations

from collections import Counter
from math import log2
from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    create_documents_df,
    generate_text,
)
from wattledger.llm import corpus_counts
from wattledger.llm.lm_scoring import cross_entropy_difference


def compute_reference_scores(
    rows: list[tuple],
    target_ids: set[int],
    order: int,
    words: int,
    smoothing: float = 5,
) -> list[tuple]:
    texts = [(text or "").lower().encode().split() for _, text in rows]
    word_counts = Counter(word for text in texts for word in text)
    count_cutoff = max([1, *sorted(word_counts.values(), reverse=True)[words:]])
    vocab = {word for word, count in word_counts.items() if count > count_cutoff}
    tokens = [
        ["begin", *(w if w in vocab else "unknown" for w in text), "end"]
        for text in texts
    ]
    ngram_counts = [
        Counter(
            tuple(t[pos : pos + n])
            for n in range(1, order + 1)
            for pos in range(len(t) - n + 1)
        )
        for t in tokens
    ]

    def cross_entropy(
        doc_tokens: list, train_indices: list[int], target_size: int
    ) -> float:
        counts = sum((ngram_counts[i] for i in train_indices), Counter())
        scale = target_size / max(sum(len(tokens[i]) - 1 for i in train_indices), 1)
        total_bits = 0.0
        for pos in range(1, len(doc_tokens)):
            prob = (scale * counts[doc_tokens[pos],] + 1) / (
                target_size + len(vocab) + 2
            )
            for start in range(pos - 1, max(pos - order, -1), -1):
                ngram = tuple(doc_tokens[start : pos + 1])
                context_count = scale * counts[ngram[:-1]]
                prob = (scale * counts[ngram] + smoothing * prob) / (
                    context_count + smoothing
                )
            total_bits -= log2(prob)
        return total_bits / (len(doc_tokens) - 1)

    scores = []
    for doc_index, (doc_id, _) in enumerate(rows):
        general_indices = [i for i in range(len(rows)) if i != doc_index]
        target_indices = [i for i in general_indices if rows[i][0] in target_ids]
        target_size = sum(len(tokens[i]) - 1 for i in target_indices)
        target_ce, general_ce = (
            cross_entropy(tokens[doc_index], indices, target_size)
            for indices in (target_indices, general_indices)
        )
        scores.append(
            (
                doc_id,
                len(tokens[doc_index]) - 1,
                target_ce,
                general_ce,
                target_ce - general_ce,
            )
        )
    return scores


def ids(spark, values):
    return create_df(spark, "doc_id long", [(value,) for value in values])


@pytest.mark.parametrize("order", [1, 2, 3, 16])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(corpus_counts, "KEYS_PER_SHARD", 50)
    rng = Random(order)
    texts = [generate_text(rng, rng.randrange(60), "a B é".split()) for _ in range(40)]
    scores_df = cross_entropy_difference(
        create_documents_df(spark, texts), ids(spark, range(12)), order, 23, 5.0
    )
    assert_rows_equal(
        scores_df,
        compute_reference_scores(
            list(enumerate(texts)), set(range(12)), order, words=20
        ),
    )


def test_large_vocabulary_includes_every_repeated_word(spark):
    # Synthetic corpus: 70,000 words that occur twice (half in the target) and two that occur once.
    target_text, other_text = (
        " ".join(f"{letter}{n}" for n in range(35_000)) for letter in "ab"
    )
    texts = [target_text, f"{target_text} once", other_text, f"{other_text} alone"]
    scores_df = cross_entropy_difference(
        create_documents_df(spark, texts), ids(spark, [0, 1])
    )
    assert_rows_equal(
        scores_df,
        compute_reference_scores(
            list(enumerate(texts)), {0, 1}, 2, 70_000, smoothing=1000
        ),
    )
    assert [row.score < 0 for row in scores_df.sort("doc_id").collect()] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("order", [2, 4])
def test_word_ids_are_consistent_across_blocks_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr(corpus_counts, "KEYS_PER_SHARD", 50)
    rng = Random(order)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(30)]
    docs_df = create_documents_df(spark, texts).repartition(5)
    scores_df = cross_entropy_difference(
        docs_df, ids(spark, range(9)), order, smoothing=5.0
    )
    assert_rows_equal(
        scores_df,
        compute_reference_scores(
            list(enumerate(texts)), set(range(9)), order, words=6000
        ),
    )


def test_blank_texts_are_scored_on_end_token(spark):
    texts = ["", None, " "]
    scores_df = cross_entropy_difference(
        create_documents_df(spark, texts), ids(spark, [0]), smoothing=5.0
    )
    assert_rows_equal(
        scores_df, compute_reference_scores(list(enumerate(texts)), {0}, 2, words=0)
    )


def test_word_order_alone_distinguishes_in_domain_texts(spark):
    texts = ["one two three " * 20] * 6 + ["three two one " * 20] * 6
    scores_df = cross_entropy_difference(
        create_documents_df(spark, texts), ids(spark, range(4)), smoothing=5.0
    )
    assert [row.score < 0 for row in scores_df.sort("doc_id").collect()] == [
        True
    ] * 6 + [False] * 6


def test_edge_case_rows_match_reference(spark, odd_documents):
    target_df = ids(spark, [5, 5, 2, None, 404])
    scores_df = cross_entropy_difference(odd_documents, target_df, smoothing=5.0)
    assert_rows_equal(
        scores_df,
        compute_reference_scores(
            [row[:2] for row in EDGE_CASE_ROWS], {2, 5}, 2, words=65_533
        ),
    )


def test_empty_input_returns_no_rows_and_empty_target_scores_zero(spark, no_documents):
    assert cross_entropy_difference(no_documents, ids(spark, [1])).isEmpty()
    scores_df = cross_entropy_difference(
        create_documents_df(spark, ["a b a", None]), no_documents
    )
    assert_rows_equal(scores_df.select("tokens", "score"), [(4, 0.0), (1, 0.0)])
