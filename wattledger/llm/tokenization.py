"""Encode text as token IDs using the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from wattledger.llm.batches import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    to_binary,
)

MODEL_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

REMEMBERED_BYTES = 16 << 20
BYTES_PER_CALL = 256 << 10


@dataclass(frozen=True)
class TokenizerFile:
    """A `.json` file for the `tokenizers` library, or a `.tiktoken` file of byte-level BPE ranks.

    The content is read once and serialised with the tasks, so executors need no local copy.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read a tokenizer file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )

    @property
    def version(self) -> str:
        """Version identifier built from the file stem and a content hash."""
        return f"{Path(self.name).stem}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def ranks(self) -> dict[bytes, int]:
        """Parse a `.tiktoken` file into a mapping from token bytes to rank (token ID)."""
        lines = map(bytes.split, self.content.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}


class Encoder:
    """Encodes texts as token IDs. Special tokens are never added, and are read as ordinary text.

    Byte-level BPE never merges across the start of a word, so texts are split there and only
    uncached fragments are sent to the tokenizer. Other tokenizers receive whole texts.
    """

    def __init__(self, file: TokenizerFile):
        loader = (
            _load_tiktoken_tokenizer
            if file.name.endswith(".tiktoken")
            else _load_json_tokenizer
        )
        self._tokenize, self._splits_words = loader(file)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all `texts` and the token count of each text."""
        data, text_offsets = from_binary(texts)
        split_mask = (
            _find_word_starts(data, text_offsets)
            if self._splits_words
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        fragment_offsets = np.flatnonzero(split_mask)
        fragments = (
            to_binary(data, fragment_offsets).view(pa.string()).dictionary_encode()
        )
        cache_idx = self._remember(fragments.dictionary)[fragments.indices.to_numpy()]
        lengths = self._lengths[cache_idx]
        token_ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_idx], lengths)
        ]
        return token_ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(fragment_offsets, text_offsets)]
        )

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Tokenize any cache misses in the distinct `fragments`; return each fragment's cache index."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_idx = np.array(pc.index_in(fragments, self._known).fill_null(-1))
        uncached = fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached))
        token_ids, lengths = [self._ids], [self._lengths]
        for chunk in slice_by_bytes(uncached, BYTES_PER_CALL):
            encoded = self._tokenize(uncached[chunk].to_pylist())
            token_ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        self._known = pa.concat_arrays([self._known, uncached])
        self._ids, self._lengths = np.concatenate(token_ids), np.concatenate(lengths)
        return cache_idx

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64)


def _load_json_tokenizer(
    file: TokenizerFile,
) -> tuple[Callable[[list[str]], list[list[int]]], bool]:
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(file.content)
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    splits_words = (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in config["added_tokens"])
    )

    # Avoid the batch API, which would start one thread per core in every task.
    def tokenize(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return tokenize, splits_words


def _load_tiktoken_tokenizer(
    file: TokenizerFile,
) -> tuple[Callable[[list[str]], list[list[int]]], bool]:
    encoding = tiktoken.Encoding(
        file.name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=file.ranks(),
        special_tokens={},
    )
    return lambda texts: list(map(encoding.encode_ordinary, texts)), True


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where `SPLIT_PATTERN` always splits, regardless of context."""

    def is_one_of(byte_values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))[data]

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == ord(" ")) & ~is_one_of(WHITESPACE_LEAD_BYTES)[1:]
    # Ignore the lookahead at the last byte of a text, since it reads into the next text.
    split_mask[text_offsets - 1] = False
    split_mask[1:-1] |= (
        is_one_of(string.ascii_letters.encode())[:-1] & is_one_of(b".,!\n")[1:]
    )
    return split_mask
