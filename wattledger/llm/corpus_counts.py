"""Exact corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

A join with one row per n-gram would work, but would shuffle several times the corpus size. Instead,
each block of documents pre-aggregates its n-grams and sends one array to each shard of the key
space. Each shard sums the counts and responds to each array in the same key order. No count table
is broadcast or collected, and an n-gram found in every document costs its shard one entry per block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from wattledger.llm.batches import from_binary, iter_key_runs, to_binary

KEYS_PER_SHARD = 1 << 19
MESSAGE_SCHEMA = "shard long, block long, data binary"

# Counting shuffles a few times the corpus size. The files are not needed once the result is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BlockCounts:
    """A block's sorted, distinct, uniformly distributed `keys` and one row of `counts` per key.

    `notes` holds block metadata that is passed through to `CountingOperator.finish`.
    """

    keys: np.ndarray
    counts: np.ndarray
    notes: Any


class CountingOperator(Protocol):
    """Defines which keys an operator counts and how it computes its result from the totals."""

    key_type: np.dtype
    answer_type: np.dtype
    result_schema: str

    def tally(self, batch: pa.RecordBatch) -> Iterator[BlockCounts]:
        """Split a batch into size-bounded blocks and count the keys in each."""

    def answer(self, totals: np.ndarray) -> np.ndarray:
        """Compute the response value for each key in a shard from that key's row of totals."""

    def finish(
        self, metadata: Any, responses: np.ndarray, shards: np.ndarray
    ) -> pa.Table:
        """Build a block's result from the response for each key and the shard that sent it."""


def estimate_num_shards(expected_keys: int) -> int:
    """Return the number of shards needed for the expected number of keys."""
    return expected_keys // KEYS_PER_SHARD + 1


def count_across_corpus(
    df: DataFrame,
    operator: CountingOperator,
    expected_keys: int,
    serialise: Callable = to_binary,
    deserialise: Callable = from_binary,
) -> DataFrame:
    """Count keys across `df` and return the operator's results for all blocks.

    `expected_keys` only determines the number of shards. `serialise` and `deserialise` convert
    arrays to and from the binary strings that are shuffled.
    """
    shards = estimate_num_shards(expected_keys)
    num_partitions = min(
        shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def finalise_block(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        metadata = pickle.loads(zstandard.decompress(messages["data"][0].as_py()))
        responses, bounds = deserialise(
            messages["data"].combine_chunks()[1:], operator.answer_type
        )
        shard_ids = np.repeat(messages["shard"].to_numpy()[1:], np.diff(bounds))
        return operator.finish(metadata, responses, shard_ids)

    # Each shard reads its requests twice: to aggregate, then to respond. Sorting lets Spark spill them.
    passes = sequence((col("shard") < 0).cast("int"), lit(1))
    return (
        # A deterministic row order ensures that a retried task builds identical blocks.
        df.sortWithinPartitions(*df.columns)
        .mapInArrow(
            lambda batches: _emit_requests(batches, operator, shards, serialise),
            f"{MESSAGE_SCHEMA}, counts binary",
        )
        .repartitionById(num_partitions, pmod("shard", lit(num_partitions)).cast("int"))
        .withColumn("answering", explode(passes))
        .withColumn("counts", when(col("answering") == 0, col("counts")))
        .sortWithinPartitions("shard", "answering")
        .mapInArrow(
            lambda batches: _emit_responses(batches, operator, serialise, deserialise),
            MESSAGE_SCHEMA,
        )
        .groupBy("block")
        .applyInArrow(finalise_block, operator.result_schema)
    )


def _emit_requests(
    batches: Iterable[pa.RecordBatch],
    operator: CountingOperator,
    shards: int,
    serialise: Callable,
) -> Iterator[pa.RecordBatch]:
    """For each block, yield its metadata under a negative shard ID and a request per shard it uses."""
    column_names = ["shard", "block", "data", "counts"]
    partition_id = TaskContext.get().partitionId()
    blocks = (block for batch in batches for block in operator.tally(batch))
    for block_index, block in enumerate(blocks):
        block_id = (partition_id << 32) + block_index
        metadata = zstandard.compress(pickle.dumps(block.notes), 1)
        yield pa.record_batch(
            [[-1 - partition_id - block_index], [block_id], [metadata], [b""]],
            column_names,
        )
        shard_ids = (block.keys >> 8 * block.keys.itemsize - 32).astype(
            np.int64
        ) * shards >> 32
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        bounds = np.append(starts, len(shard_ids))
        payloads = [
            serialise(values, bounds)
            for values in (block.keys, block.counts.astype("u4"))
        ]
        yield pa.record_batch(
            [shard_ids[starts], np.full(len(starts), block_id), *payloads], column_names
        )


def _emit_responses(
    batches: Iterable[pa.RecordBatch],
    operator: CountingOperator,
    serialise: Callable,
    deserialise: Callable,
) -> Iterator[pa.RecordBatch]:
    def shard_pass_key(requests: pa.RecordBatch) -> np.ndarray:
        return 2 * requests["shard"].to_numpy() + requests["answering"].to_numpy()

    chunks = (
        batch[run] for batch in batches for run in iter_key_runs(shard_pass_key(batch))
    )
    for (shard_id, is_response_pass), requests in groupby(
        chunks, lambda chunk: divmod(shard_pass_key(chunk)[0], 2)
    ):
        if not is_response_pass:
            keys, totals = _sum_counts_by_key(requests, operator.key_type, deserialise)
            responses = operator.answer(totals)
            continue
        for chunk in requests:
            data = chunk["data"]
            if shard_id >= 0:
                requested_keys, bounds = deserialise(data, operator.key_type)
                data = serialise(
                    responses[np.searchsorted(keys, requested_keys)], bounds
                )
            yield chunk.select(["shard", "block"]).append_column("data", data)


def _sum_counts_by_key(
    requests: Iterable[pa.RecordBatch], key_type: np.dtype, deserialise: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct keys and their totals.

    Partial counts are merged periodically, so memory scales with the number of distinct keys.
    """

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, np.stack(
            [np.bincount(inverse, column) for column in counts.T], axis=1
        )

    partial_counts, num_unmerged = [], 0
    for chunk in requests:
        keys, counts = (
            deserialise(chunk["data"], key_type)[0],
            deserialise(chunk["counts"], "u4")[0],
        )
        partial_counts.append((keys, counts.reshape(len(keys), -1)))
        num_unmerged += len(keys)
        if num_unmerged > 2 * KEYS_PER_SHARD:
            partial_counts, num_unmerged = [merge_counts(partial_counts)], 0
    return merge_counts(partial_counts)
