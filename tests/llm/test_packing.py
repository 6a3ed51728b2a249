"""Test that packing round-trips token ids and the genetic algorithm beats best-fit decreasing."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, create_documents_df
from wattledger.llm.genetic import Island
from wattledger.llm.packing import (
    Search,
    build_sequences,
    split_into_pieces,
    pack_pieces,
)

PIECES_SCHEMA = "doc_id long, piece int, length long, offset string"


def generate_triplet_lengths(num_bins: int) -> list[int]:
    """Generate triplets that exactly fill bins of size 100 but that best-fit packs suboptimally."""
    rng, lengths = Random(5), []
    for _ in range(num_bins):
        first = rng.randint(38, 44)
        second = rng.randint(25, 31)
        lengths += [first, second, 100 - first - second]
    return lengths


def test_edge_case_rows_round_trip_through_sequences(odd_documents, tokenizer):
    packed_df = pack_pieces(
        split_into_pieces(odd_documents, tokenizer), search=Search(block_pieces=50)
    )
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences.values())
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length],
        )
        for p in packed_df.collect()
    )

    reference_tokenizer = Tokenizer.from_buffer(tokenizer.content)
    expected = Counter()
    reference_tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected[doc_id, piece, start, token_ids[start:end].tobytes()] += 1
    assert actual == expected


def test_splits_only_documents_exceeding_capacity(spark, tokenizer):
    pieces_df = split_into_pieces(
        create_documents_df(spark, [" a" * n for n in (7, 8, 15)]),
        tokenizer,
        capacity=8,
    )
    expected = [(0, 0, 0, 8), (1, 0, 0, 1), (1, 1, 1, 8), (2, 0, 0, 8), (2, 1, 8, 8)]
    assert sorted(pieces_df.drop("ids").collect()) == expected


def test_genetic_search_beats_best_fit_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(40)
    pieces_df = create_df(
        spark,
        PIECES_SCHEMA,
        [(n, 0, length, "extra") for n, length in enumerate(lengths)],
    )
    packed_df = pack_pieces(pieces_df, capacity=100)
    (best_fit_bins,) = Island(np.array(lengths), 100, np.random.default_rng(0)).found(1)
    assert (
        40
        <= packed_df.select("sequence_id").distinct().count()
        < best_fit_bins.max() + 1
    )
    assert_tables_equal(pack_pieces(pieces_df.repartition(7), capacity=100), packed_df)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80), st.integers(0, 99))
def test_crossover_assigns_every_item_once_within_capacity(lengths, seed):
    island = Island(np.array(lengths), 30, np.random.default_rng(seed))
    bin_loads = np.bincount(island.cross(*island.found(2)), lengths)
    assert (
        bin_loads.sum() == sum(lengths)
        and 0 < bin_loads.min()
        and bin_loads.max() <= 30
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_df(spark, PIECES_SCHEMA, [(1, 0, length, None)]), capacity=100
        )


def test_empty_input_returns_no_rows(no_documents, tokenizer):
    assert build_sequences(
        pack_pieces(split_into_pieces(no_documents, tokenizer))
    ).isEmpty()
