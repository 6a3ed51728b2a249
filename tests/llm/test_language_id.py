"""Test the forward algorithm against brute-force segmentation, and language ID on unseen texts."""

from __future__ import annotations

from math import log, prod
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    create_documents_df,
    generate_text,
)
from wattledger.llm.language_id import (
    LanguageModel,
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_languages,
    filter_by_language,
)

PIECES = sorted(
    {b" a", b"ab", b"ba", b"aba", b"bab\xc3", *(bytes([b]) for b in range(256))}
)
WORDS = ["a", "abab", "babé", "ababababa", "z"]
SYLLABLES = {
    "aa": "ka lo mi su".split(),
    "bb": "sch ung ei ö".split(),
    "cc": "жи ло да".split(),
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@pytest.fixture(scope="module")
def model(spark, multilingual) -> LanguageModel:
    rng, languages = Random(6), [*SYLLABLES] * 20
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    labelled_df = create_df(spark, "doc_id long, text string, lang string", rows)
    return fit_language_model(labelled_df, multilingual, documents_per_language=10)


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(7).dirichlet(np.ones(len(PIECES)))
    trie = PieceTrie.of(PIECES)
    word_counts = np.arange(1, len(WORDS) + 1)
    log_likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        segmentations = enumerate_segmentations(f" {word}".encode())
        likelihood = sum(prod(probs[piece_ids]) for piece_ids in segmentations)
        log_likelihoods.append(log(likelihood))
        for piece_ids in segmentations:
            np.add.at(
                expected_counts, piece_ids, count * prod(probs[piece_ids]) / likelihood
            )
    scorer = LanguageModel(trie, ("only",), probs[:, None])
    assert scorer.log_likelihoods(pa.array(WORDS))[:, 0] == pytest.approx(
        log_likelihoods
    )
    assert Lattice(trie, pa.array(WORDS)).expected_uses(
        probs, word_counts
    ) == pytest.approx(expected_counts)


def test_tie_resolves_to_first_language():
    uniform_model = LanguageModel(
        PieceTrie.of(PIECES), ("aa", "bb"), np.full((len(PIECES), 2), 0.001)
    )
    assert uniform_model.predict(pa.array(["abba"])).to_pylist() == [
        {"name": "aa", "score": 0.5}
    ]


def test_identifies_unseen_texts_using_all_words(spark, model):
    rng = Random(8)
    texts = [generate_text(rng, 3, SYLLABLES[lang]).upper() for lang in SYLLABLES]
    texts.append(
        f"{generate_text(rng, 3000, SYLLABLES['cc'])} {generate_text(rng, 7000, SYLLABLES['aa'])}"
    )
    rows = (
        identify_languages(create_documents_df(spark, texts), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [*SYLLABLES, "aa"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 1, 0.7], abs=0.02)


def test_filter_drops_mixed_language_non_alphabetic_and_excluded_texts(spark, model):
    texts = ["kalo misu", "schung eiö", "жило дажи", "kalomi schung жилода", "42", None]
    docs_df = create_documents_df(spark, texts)
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [
        0,
        1,
        2,
    ]
    assert filter_by_language(docs_df, model, languages=["bb"]).collect() == [
        (1, texts[1])
    ]


def test_fits_and_predicts_on_edge_case_rows(odd_documents, multilingual):
    model = fit_language_model(odd_documents, multilingual, iterations=1)
    rows = identify_languages(odd_documents, model).collect()
    assert model.languages == ("de", "en", "fi") and len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row[1:] == ("und", 0)} == {1, 2, 3, 4}
    assert {row[:2] for row in rows} >= {(5, "en"), (7, "fi"), (-9, "de"), (None, "en")}
    assert all(0 <= row.score <= 1 for row in rows)


def test_fits_and_predicts_on_empty_input(spark, no_documents, multilingual, model):
    empty_model = fit_language_model(no_documents, multilingual)
    assert identify_languages(
        create_documents_df(spark, ["word"]), empty_model
    ).collect() == [(0, "und", 0)]
    assert identify_languages(no_documents, model).isEmpty()
