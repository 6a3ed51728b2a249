"""Train toxic and ordinary zstandard dictionaries and compare how well they compress text windows.

Toxic text consists almost entirely of ordinary words, so dictionaries of each class's most frequent
strings would differ mostly by noise. These instead hold the word stems that are far more frequent
in one class than in the other. Words are reversed, with their first character repeated. A match
must then include the start of a word to reach the minimum length, and it begins at the character
that distinguishes the stem.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wattledger.llm.batches import (
    EncodedWords,
    segment_ids,
    concat_ranges,
    to_list_array,
)

STEM_LENGTHS = range(4, 11)
WINDOW_WORDS = 24
FIRST_CHAR_REPEATS = 3

# Minimum ratio of a stem's document frequency in one class to its frequency in the other.
MIN_CLASS_RATIO = 20

# Minimum total text weight a new stem must cover. Each selected stem halves its texts' weights.
MIN_COVERAGE = 1.5

# This byte never occurs in a word.
PAD_BYTE = b"\x01"

# Entries are spaced a window apart, so one match's offset cannot yield spurious matches in the next.
# They are aligned to every third position, which takes priority in zstandard's hash table.
SLOT_BYTES = 15 * WINDOW_WORDS

# A small dictionary would get a small hash table, where colliding stems evict each other.
PADDING = PAD_BYTE * (3 << 16)

# Literals are stored uncompressed, so each byte matched in the dictionary saves a full byte.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": STEM_LENGTHS[0] + FIRST_CHAR_REPEATS,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 1,
    "window_log": 20,
}

# zstandard stores a block raw unless it compresses enough, sizes its tables by the block, and does
# not search its last bytes. Each window therefore gets a long zero prefix and an incompressible suffix.
OPENING, CLOSING = bytes(512), bytes(range(2, 11))


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls,
        inverted_index: dict[bytes, np.ndarray],
        is_toxic: np.ndarray,
        train_mask: np.ndarray,
    ) -> CompressionDictionaries:
        """Train on the texts in `train_mask`, given an inverted index from stem to text indices.

        For each stem in one dictionary, the other holds its near matches: the stem inside a word,
        and the stem without its last letter. Uninformative matches thus cost the same with both.
        """
        toxic_stems = _select_discriminative_stems(
            inverted_index, train_mask & is_toxic, train_mask & ~is_toxic
        )
        ordinary_stems = _select_discriminative_stems(
            inverted_index, train_mask & ~is_toxic, train_mask & is_toxic
        )
        encoded_stems = _encode_words(
            pa.array(toxic_stems + ordinary_stems, pa.binary())
        ).to_pylist()
        entries = [_pad_to_slot(b"") + _pad_to_slot(stem) for stem in encoded_stems]
        near_matches = [
            _pad_to_slot(stem[:-FIRST_CHAR_REPEATS]) + _pad_to_slot(PAD_BYTE + stem[1:])
            for stem in encoded_stems
        ]
        num_toxic = len(toxic_stems)
        return cls(
            b"".join([PADDING, *entries[:num_toxic], *near_matches[num_toxic:]]),
            b"".join([PADDING, *near_matches[:num_toxic], *entries[num_toxic:]]),
        )

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and the window count per text."""
        words = EncodedWords.of_letters(texts)
        window_counts = -(-words.counts // WINDOW_WORDS)
        remaining_words = (
            words.counts[segment_ids(window_counts)]
            - concat_ranges(0, window_counts) * WINDOW_WORDS
        )
        window_words = to_list_array(
            _encode_words(words.distinct).take(words.index),
            np.minimum(remaining_words, WINDOW_WORDS),
        )
        window_texts = pc.binary_join(window_words, b" ")
        windows = pc.binary_join_element_wise(
            OPENING, window_texts, CLOSING, b" "
        ).to_pylist()
        return (
            _lengths(windows, self.ordinary) - _lengths(windows, self.toxic),
            window_counts,
        )


def stems(texts: pa.Array) -> pa.Array:
    """Return each text's distinct stems: word prefixes, where a trailing space marks a whole word."""
    words = EncodedWords.of_letters(texts)
    terminated_words = (
        word + b" " for word in words.distinct.cast(pa.binary()).to_pylist()
    )
    stems_by_word = [
        [word[:size] for size in STEM_LENGTHS if size <= len(word)]
        for word in terminated_words
    ]
    word_ids_by_text = to_list_array(words.index, words.counts).to_pylist()
    stems_by_text = [
        list({stem for word_id in set(word_ids) for stem in stems_by_word[word_id]})
        for word_ids in word_ids_by_text
    ]
    return pa.array(stems_by_text, pa.list_(pa.binary()))


def _select_discriminative_stems(
    inverted_index: dict[bytes, np.ndarray],
    target_mask: np.ndarray,
    other_mask: np.ndarray,
) -> list[bytes]:
    """Greedily cover the target texts with the stems that best separate them from the other class.

    Rare words in an already covered text are not selected, however often that text is duplicated.
    """
    min_odds = MIN_CLASS_RATIO * target_mask.sum() / max(other_mask.sum(), 1)
    weights, selected = target_mask.astype(float), []

    def smoothed_odds(texts: np.ndarray) -> float:
        return target_mask[texts].sum() / (other_mask[texts].sum() + 0.5)

    ranked = sorted(
        (-smoothed_odds(texts), len(stem), stem)
        for stem, texts in inverted_index.items()
    )
    for stem in (stem for neg_odds, _, stem in ranked if -neg_odds >= min_odds):
        # Score a stem only on the texts not covered by selected stems that have it as a prefix.
        texts = reduce(
            np.setdiff1d,
            (inverted_index[s] for s in selected if s.startswith(stem)),
            inverted_index[stem],
        )
        is_discriminative = (
            smoothed_odds(texts) >= min_odds and weights[texts].sum() >= MIN_COVERAGE
        )
        if is_discriminative and not stem.startswith(tuple(selected)):
            selected.append(stem)
            weights[texts] /= 2
    return selected


def _encode_words(words: pa.Array) -> pa.Array:
    words = words.cast(pa.binary())
    repeated_first_chars = pc.binary_repeat(
        pc.binary_slice(words, 0, 1), FIRST_CHAR_REPEATS
    )
    return pc.binary_join_element_wise(
        pc.binary_reverse(words), repeated_first_chars, b""
    )


def _pad_to_slot(content: bytes) -> bytes:
    return content.ljust(SLOT_BYTES, PAD_BYTE)


def _lengths(windows: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS),
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )
