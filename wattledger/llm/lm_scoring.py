"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from the target documents and a background model from the whole
corpus. Both use the same vocabulary, order and smoothing, and the corpus counts are scaled down to
the size of the target. Scoring is leave-one-out: a document's own n-grams are excluded from both
models, so it gains no advantage from being in the target.

The vocabulary grows with the corpus, so it is never held in a single process. Word ids are assigned
by the shards that count the words, and a second corpus-wide aggregation counts n-grams of those ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattledger.llm.batches import (
    EncodedWords,
    from_planes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_bytes,
    to_planes,
)
from wattledger.llm.columns import text_or_empty
from wattledger.llm.corpus_counts import (
    SHUFFLE_CLEANUP_CONF,
    BlockCounts,
    count_across_corpus,
    estimate_num_shards,
)
from wattledger.operators.relational import lookup_join
from wattledger.session import materialise, materialised, settings

# Special token ids, which precede word ids. No n-gram of order two or more starts with END (0).
END, BEGIN, UNKNOWN = range(3)
FIRST_WORD_ID = 3

TOKENS_PER_BLOCK = 1 << 19

# Approximate occurrences of each distinct word in a block. Only affects the number of shards.
OCCURRENCES_PER_WORD = 8

# Fibonacci hashing multiplier: it distributes keys evenly and, being odd, maps them one-to-one.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@materialised
def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    vocabulary_size: int | None = None,
    smoothing: float = 1000.0,
) -> DataFrame:
    """Return `doc_id`, `tokens`, `target_bits`, `background_bits` and `score` for each input row.

    `target` holds the `doc_id` of each in-domain document. Tokens are the lowercased words of the
    full text plus an end token. Bits are per token, and `score` is `target_bits - background_bits`,
    so lower means more similar to the target. Unigrams use add-one smoothing, and each higher order
    adds `smoothing` pseudo-counts distributed according to the next lower order.

    The vocabulary is every word that occurs at least twice in the corpus, identified by a 64-bit
    hash. Words seen once have no count outside their own document, so both models map them to a
    single unknown token. The vocabulary is limited to the most frequent words only if
    `vocabulary_size` is set.

    Null or empty text is scored on its end token alone. Duplicate rows are treated as separate
    documents, and a null `doc_id` is never in the target. If the target is empty, all scores are 0.
    Other columns are ignored, and empty input produces empty output.
    """
    texts_df = documents.select(col("doc_id").cast("long"), text_or_empty())
    target_ids_df = target.select("doc_id").distinct().withColumn("wanted", lit(1))
    with settings(documents.sparkSession, SHUFFLE_CLEANUP_CONF):
        frequencies, num_words = _word_histogram(texts_df)
        rare_cutoff = _find_rare_word_cutoff(frequencies, num_words, vocabulary_size)
        estimated_keys = int(frequencies @ num_words) // OCCURRENCES_PER_WORD
        vocabulary = _Vocabulary(
            int(num_words[frequencies > rare_cutoff].sum()),
            rare_cutoff,
            estimate_num_shards(estimated_keys),
        )
        encoded_df = count_across_corpus(
            texts_df, vocabulary, estimated_keys, to_planes, from_planes
        )
        labelled_df = materialise(
            lookup_join(encoded_df, target_ids_df, ["doc_id"]).fillna({"wanted": 0})
        )
    num_tokens = col("tokens")
    stats = labelled_df.agg(
        F.max("last_id"), F.sum(num_tokens * col("wanted")), F.sum(num_tokens)
    ).first()
    models = _NgramModels(
        order,
        smoothing,
        vocabulary.size + 2,
        vocabulary.id_type,
        *(n or 0 for n in stats),
    )
    estimated_keys = models.corpus_tokens * order // 2
    labelled_df = labelled_df.select("doc_id", "ids", "wanted")
    return count_across_corpus(
        labelled_df, models, estimated_keys, to_planes, from_planes
    )


def _word_histogram(texts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word frequencies, descending, and the number of words with each."""
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word string, n long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    histogram = (
        materialise(word_counts_df.groupBy("n").count())
        .toArrow()
        .sort_by([("n", "descending")])
    )
    return histogram["n"].to_numpy(), histogram["count"].to_numpy()


def _find_rare_word_cutoff(
    frequencies: np.ndarray, num_words: np.ndarray, vocabulary_size: int | None
) -> int:
    """Return the highest out-of-vocabulary frequency. Tied words are kept or dropped together."""
    if vocabulary_size is None:
        return 1
    return int(
        frequencies[np.cumsum(num_words) > vocabulary_size - FIRST_WORD_ID].max(
            initial=1
        )
    )


def _split_lowercase_words(texts: pa.Array) -> EncodedWords:
    return EncodedWords.of(pc.utf8_lower(texts))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words = _split_lowercase_words(batch["text"][chunk])
            yield pa.record_batch(
                [words.distinct, np.bincount(words.index)], ["word", "n"]
            )


@dataclass(frozen=True)
class _Vocabulary:
    """Counts words and encodes texts as ids of the `size` words above the `too_rare` cutoff.

    Each shard ranks its words by descending frequency, and ids are assigned round-robin across
    shards. This keeps ids nearly contiguous and gives frequent words small ids. A row's `last_id`
    is an upper bound on its ids.
    """

    size: int
    too_rare: int
    shards: int

    key_type = np.dtype(np.uint64)
    answer_type = np.dtype(np.uint32)
    result_schema = "doc_id long, ids binary, tokens long, last_id long"

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every id, even if all words hash to one shard."""
        return np.min_scalar_type(FIRST_WORD_ID + self.size * self.shards)

    def tally(self, batch: pa.RecordBatch) -> Iterator[BlockCounts]:
        for chunk in slice_by_bytes(batch["text"]):
            words = _split_lowercase_words(batch["text"][chunk])
            word_bytes = words.distinct.cast(pa.binary()).to_pylist()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
            keys, inverse = np.unique(hashes, return_inverse=True)
            index = inverse.astype(np.uint32)[words.index]
            doc_ids = batch["doc_id"][chunk].to_pylist()
            block_state = (
                doc_ids,
                to_planes(index, lengths_to_offsets([len(index)])),
                words.counts,
            )
            yield BlockCounts(keys, np.bincount(index)[:, None], block_state)

    def answer(self, totals: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.argsort(-totals[:, 0], kind="stable")) + 1
        return np.where(totals[:, 0] > self.too_rare, ranks, 0).astype(np.uint32)

    def finish(
        self, block_state: tuple, key_values: np.ndarray, shard_ids: np.ndarray
    ) -> pa.Table:
        doc_ids, planes, lengths = block_state
        index, _ = from_planes(planes, np.uint32)
        ranks = key_values.astype(np.int64)
        ids = np.where(
            ranks > 0, FIRST_WORD_ID + (ranks - 1) * self.shards + shard_ids, UNKNOWN
        )
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "ids": to_planes(
                    ids.astype(self.id_type)[index], lengths_to_offsets(lengths)
                ),
                "tokens": lengths + 1,
                "last_id": np.full(len(lengths), ids.max(initial=UNKNOWN)),
            }
        )


@dataclass(frozen=True)
class _NgramModels:
    """Counts n-grams in two columns, target and corpus, and scores documents from the totals."""

    order: int
    smoothing: float
    outcomes: int
    id_type: np.dtype
    last_id: int
    target_tokens: int
    corpus_tokens: int

    answer_type = np.dtype((np.int64, 2))
    result_schema = "doc_id long, tokens long, target_bits double, background_bits double, score double"

    @property
    def key_type(self) -> np.dtype:
        """The key dtype: uint32 if it can represent every possible n-gram, otherwise uint64."""
        return np.dtype(
            np.uint32 if (self.last_id + 1) ** self.order <= 2**32 else np.uint64
        )

    def tally(self, batch: pa.RecordBatch) -> Iterator[BlockCounts]:
        for chunk in slice_by_bytes(
            batch["ids"], TOKENS_PER_BLOCK * self.id_type.itemsize
        ):
            ids, offsets = from_planes(batch["ids"][chunk], self.id_type)
            lengths = np.diff(offsets)
            is_target = batch["wanted"][chunk].to_numpy()
            keys, index = self._ngrams(ids, lengths)
            target_index = index[:, np.repeat(is_target > 0, lengths + 2)]
            counts = [
                np.bincount(idx.ravel(), minlength=len(keys))
                for idx in (target_index, index)
            ]
            planes = to_planes(ids, lengths_to_offsets([len(ids)]))
            block_state = (
                batch["doc_id"][chunk].to_pylist(),
                planes,
                lengths,
                is_target,
            )
            yield BlockCounts(keys, np.stack(counts, axis=1), block_state)

    def answer(self, totals: np.ndarray) -> np.ndarray:
        return totals.astype(np.int64)

    def finish(
        self, block_state: tuple, key_values: np.ndarray, shard_ids: np.ndarray
    ) -> pa.Table:
        doc_ids, planes, lengths, is_target = block_state
        ids, _ = from_planes(planes, self.id_type)
        _, index = self._ngrams(ids, lengths)
        row_ids = segment_ids(lengths + 2)
        positions = concat_ranges(0, lengths + 2)
        num_tokens = lengths + 1
        in_doc_counts = [
            _occurrence_counts(ngrams * len(lengths) + row_ids) for ngrams in index
        ]
        other_target_tokens = self.target_tokens - is_target * num_tokens

        def compute_cross_entropy(
            totals: np.ndarray, in_model: np.ndarray, scale: np.ndarray
        ) -> np.ndarray:
            counts = [
                (totals[i] - n * in_model[row_ids]) * scale[row_ids]
                for i, n in zip(index, in_doc_counts)
            ]
            probs = (counts[0] + 1) / (other_target_tokens + self.outcomes)[row_ids]
            for context_len in range(1, self.order):
                context_counts = np.roll(counts[context_len - 1], 1)
                higher_order_probs = (counts[context_len] + self.smoothing * probs) / (
                    context_counts + self.smoothing
                )
                probs = np.where(positions >= context_len, higher_order_probs, probs)
            return (
                np.bincount(row_ids, np.where(positions > 0, -np.log2(probs), 0))
                / num_tokens
            )

        ones = np.ones(len(lengths))
        target_bits = compute_cross_entropy(key_values[:, 0], is_target, ones)
        background_bits = compute_cross_entropy(
            key_values[:, 1],
            ones,
            other_target_tokens / (self.corpus_tokens - num_tokens).clip(1),
        )
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "tokens": num_tokens,
                "target_bits": target_bits,
                "background_bits": background_bits,
                "score": target_bits - background_bits,
            }
        )

    def _ngrams(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and, per order, the key index of the n-gram at each position.

        Each n-gram ends at its position, and its key is a hash of the integer whose digits are its
        token ids. N-grams that would start before the text map to the sentinel (BEGIN, BEGIN),
        which no text contains. Unused low bits stay zero so that they compress away in a shuffle.
        """
        base = self.last_id + 1
        key_bits = 8 * self.key_type.itemsize
        required_bits = min((base**self.order - 1).bit_length(), key_bits)
        multiplier = (
            HASH_MULTIPLIER >> 64 - required_bits | 1
        ) << key_bits - required_bits
        base = base if base**self.order <= 1 << key_bits else HASH_MULTIPLIER
        offsets = lengths_to_offsets(lengths + 2)
        sequence = np.full(offsets[-1], END, self.key_type)
        sequence[offsets[:-1]] = BEGIN
        sequence[concat_ranges(offsets[:-1] + 1, lengths)] = ids
        positions = concat_ranges(0, lengths + 2)
        ngram_codes = [sequence]
        for context_len in range(1, self.order):
            higher_order_codes = np.roll(ngram_codes[-1], 1) * base + sequence
            ngram_codes.append(
                np.where(
                    positions >= context_len, higher_order_codes, BEGIN * base + BEGIN
                )
            )
        keys, index = np.unique(
            np.concatenate(ngram_codes) * multiplier, return_inverse=True
        )
        return keys, index.reshape(self.order, -1)


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in `values`."""
    _, index, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[index]
