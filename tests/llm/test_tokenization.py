"""Tests that encoding with cached fragments matches the reference tokenizers on full texts."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattledger.llm import tokenization
from wattledger.llm.tokenization import Encoder, TokenizerFile

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'1aZé東  　\x85\x1c\U0001f600",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), max_size=6
)
TOKENIZER_FILES = [
    tokenization.MODEL_TOKENIZER,
    tokenization.MULTILINGUAL_TOKENIZER,
    "word_bpe_49k.json",
]


@cache
def encoders(name: str):
    tokenizer_file = TokenizerFile.read(name)
    if name.endswith(".tiktoken"):
        pattern = tokenization.SPLIT_PATTERN
        ranks = tokenizer_file.ranks()
        reference = tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return Encoder(tokenizer_file), reference.encode_ordinary
    reference = Tokenizer.from_buffer(tokenizer_file.content)
    reference.encode_special_tokens = True
    return (
        Encoder(tokenizer_file),
        lambda text: reference.encode(text, add_special_tokens=False).ids,
    )


def assert_ids_match_reference(name: str, texts: list[str]) -> None:
    encoder, reference_encode = encoders(name)
    token_ids, token_counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [
        text_ids.tolist()
        for text_ids in np.split(token_ids, np.cumsum(token_counts))[:-1]
    ]
    assert actual == [reference_encode(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert_ids_match_reference(name, texts)


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 10)
    for text in ("first some words", "then other words", "first again"):
        assert_ids_match_reference(TOKENIZER_FILES[0], [text])


def test_version_changes_with_file_content():
    assert (
        TokenizerFile("a.json", b"1").version != TokenizerFile("a.json", b"2").version
    )
