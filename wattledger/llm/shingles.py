"""Build word shingle sets for documents, ordered by exact document frequency in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from wattledger.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    slice_by_bytes,
    to_list_array,
)
from wattledger.llm.columns import text_or_empty
from wattledger.llm.corpus_counts import BlockCounts, count_across_corpus

BYTES_PER_WORD = 6

# A token packs a shingle's frequency level, shard ID and sequence number within the shard. The
# level is floor(log2(document frequency)), so tokens sort from rare to common.
NUMBER_BITS = 26
LEVEL_SHIFT = 56


def build_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size`, sorted `shared` tokens and `digest`.

    Shingles unique to one row only count towards its size. A row with too many unique shingles to
    reach the similarity `threshold` with any other row gets no tokens and a null digest. Rows with
    equal digests have the same size and tokens. Shingles are identified by 64-bit hashes.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return count_across_corpus(
        texts, _ShingleCountingOperator(width, threshold), total_bytes // BYTES_PER_WORD
    )


@dataclass(frozen=True)
class _ShingleCountingOperator:
    width: int
    threshold: Fraction

    key_type = np.dtype(np.uint64)
    answer_type = np.dtype(np.uint32)
    result_schema = "doc_id long, size long, shared array<long>, digest binary"

    def tally(self, batch: pa.RecordBatch) -> Iterator[BlockCounts]:
        for chunk in slice_by_bytes(batch["text"]):
            doc_ids = batch["doc_id"][chunk].to_pylist()
            hashes, row_idx = self._shingles(
                EncodedWords.of(pc.ascii_lower(batch["text"][chunk]))
            )
            keys, key_idx = np.unique(hashes, return_inverse=True)
            postings = np.sort(key_idx * len(doc_ids) + row_idx)
            key_idx, row_idx = np.divmod(
                postings[np.diff(postings, prepend=-1) > 0], len(doc_ids)
            )
            counts = np.bincount(key_idx)
            min_dtype = np.min_scalar_type(len(doc_ids))
            yield BlockCounts(
                keys,
                counts[:, None],
                (doc_ids, counts.astype(min_dtype), row_idx.astype(min_dtype)),
            )

    def answer(self, totals: np.ndarray) -> np.ndarray:
        level = np.log2(totals[:, 0]).astype(np.int64)
        return np.where(
            level > 0, level << NUMBER_BITS | np.cumsum(level > 0), 0
        ).astype(np.uint32)

    def finish(
        self, block_state: tuple, shingle_codes: np.ndarray, shard_ids: np.ndarray
    ) -> pa.Table:
        doc_ids, counts, row_idx = block_state
        sizes = np.bincount(row_idx, minlength=len(doc_ids))
        level, seq_num = np.divmod(shingle_codes.astype(np.int64), 1 << NUMBER_BITS)
        tokens = np.repeat(
            level << LEVEL_SHIFT | shard_ids << NUMBER_BITS | seq_num, counts
        )
        is_shared = tokens >> LEVEL_SHIFT > 0
        shared_counts = np.bincount(row_idx[is_shared], minlength=len(doc_ids))
        shared_counts[
            shared_counts * self.threshold.denominator
            < sizes * self.threshold.numerator
        ] = 0
        keep_mask = is_shared & (shared_counts[row_idx] > 0)
        tokens = tokens[keep_mask][np.lexsort((tokens[keep_mask], row_idx[keep_mask]))]
        digests = [
            (
                xxhash.xxh3_128_digest(doc_tokens.tobytes(), seed=size)
                if len(doc_tokens)
                else None
            )
            for doc_tokens, size in zip(
                np.split(tokens, lengths_to_offsets(shared_counts)[1:-1]),
                sizes.tolist(),
            )
        ]
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "size": sizes,
                "shared": to_list_array(tokens, shared_counts),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    def _shingles(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's hash and row index. Short texts are padded to form one shingle."""
        vocabulary = words.distinct.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        offsets = lengths_to_offsets(np.maximum(words.counts, self.width))
        padded = np.zeros(offsets[-1] + self.width, np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.index]
        hashes = padded[: offsets[-1]]
        for shift in range(1, self.width):
            hashes = splitmix64(hashes) + padded[shift : shift + offsets[-1]]
        counts = np.where(words.counts > 0, np.diff(offsets) - self.width + 1, 0)
        return hashes[concat_ranges(offsets[:-1], counts)], segment_ids(counts)
