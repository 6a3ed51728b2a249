"""Bin-pack tokenized documents into fixed-length sequences with an island-model genetic algorithm.

`split_into_pieces` tokenizes, `pack_pieces` assigns each piece a sequence and offset, and
`build_sequences` concatenates the token ids. Pieces are distributed round-robin into bounded-size
blocks with similar length distributions. Several islands, each a separate Spark group, evolve
packings of a block to minimise its sequence count. Between epochs, a shuffle migrates each island's
best packing to the next island. After the last epoch, the best packing of each block is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from wattledger.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_bytes,
    to_binary,
)
from wattledger.llm.columns import text_or_empty, row_as_struct
from wattledger.llm.genetic import Island
from wattledger.llm.tokenization import Encoder, TokenizerFile
from wattledger.operators.relational import with_prefix_sum
from wattledger.session import materialise, materialised

CAPACITY = 2048
LENGTH_BANDS = 32
PACKINGS_SCHEMA = "block long, island int, lengths array<int>, packing array<int>"


@dataclass(frozen=True)
class Search:
    """Search budget for the genetic algorithm. Every piece is placed regardless of the settings."""

    block_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` and split into `doc_id, piece, start, length, ids` rows.

    Only documents longer than `capacity` are split, and only their first piece can be shorter than
    `capacity`. `ids` contains little-endian uint32 values. Null or empty text produces just
    `end_id`. Duplicate rows produce duplicate pieces, other columns are ignored, and empty input
    produces empty output.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                ids, token_counts = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                    "<u4", copy=False
                )
                piece_counts = token_counts // capacity + 1
                doc_idx = segment_ids(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                first_length = (token_counts % capacity + 1)[doc_idx]
                length = np.where(piece_idx == 0, first_length, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": first_length + piece_idx * capacity - length,
                        "length": length,
                        "ids": to_binary(ids, lengths_to_offsets(length)),
                    }
                )

    return documents.select(col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@materialised
def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, search: Search = Search()
) -> DataFrame:
    """Add `sequence_id` and `offset` columns, replacing existing columns with those names.

    `pieces` needs `doc_id`, `piece` and `length` columns. A length that is not between 1 and
    `capacity` raises `ValueError`. Ties are broken by a hash and the seed, so the result does not
    depend on partitioning.
    """
    keyed_df = materialise(
        pieces.select(monotonically_increasing_id().alias("key"), row_as_struct())
    )
    lengths_df = keyed_df.select("key", "row.doc_id", "row.piece", "row.length")
    total_count, valid_count = lengths_df.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    assigned_df = materialise(
        _distribute_round_robin(
            lengths_df, capacity, blocks=max(-(-total_count // search.block_pieces), 1)
        )
    )
    placements_df = _select_best_placements(
        _evolve_packings(assigned_df, capacity, search)
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    return (
        keyed_df.join(assigned_df.join(placements_df, ["block", "position"]), "key")
        .select(row.withField("offset", col("offset")).alias("row"))
        .select("row.*")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's `length` and `ids`, plus its pieces' `doc_ids` and start `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _distribute_round_robin(
    lengths_df: DataFrame, capacity: int, blocks: int
) -> DataFrame:
    """Assign each piece a `block` and a `position` within it, round-robin in length band order."""
    band = floor(col("length") * LENGTH_BANDS / capacity)
    return with_prefix_sum(
        lengths_df, lit(1), key=["doc_id", "piece"], tiers=[band]
    ).select(
        "key",
        col("length").cast("int"),
        (col("total_before") % blocks).alias("block"),
        expr(f"total_before div {blocks}").alias("position"),
    )


def _evolve_packings(
    assigned_df: DataFrame, capacity: int, search: Search
) -> DataFrame:
    """Run the genetic algorithm and return each island's packings after the last epoch."""
    sorted_pieces = sort_array(collect_list(struct("position", "length")))
    packings_df = (
        assigned_df.groupBy("block")
        .agg(sorted_pieces["length"].alias("lengths"))
        .withColumn("island", explode(lit(list(range(search.islands)))))
    )

    def run_epoch(group: pa.Table) -> pa.Table:
        block, island_id, epoch = (
            group[name][0].as_py() for name in ("block", "island", "epoch")
        )
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([search.seed, block, island_id, epoch])
        island = Island(lengths, capacity, rng)
        population = _sort_packings(group) if epoch else island.found(search.population)
        population = island.evolve(population, search.generations)[: search.population]
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % search.islands
        ]
        return pa.table(
            {
                "block": [block] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(target_islands),
                "packing": [
                    packing.astype(np.int32) for packing in [*population, population[0]]
                ],
            }
        )

    # There are few rows but each is expensive, so stop Spark from coalescing the partitions.
    num_partitions = int(
        assigned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for epoch in range(search.epochs):
        islands_df = packings_df.withColumn("epoch", lit(epoch)).repartition(
            num_partitions, "block", "island"
        )
        packings_df = islands_df.groupBy("block", "island").applyInArrow(
            run_epoch, PACKINGS_SCHEMA
        )
    return packings_df


def _select_best_placements(packings_df: DataFrame) -> DataFrame:
    """Return the sequence id and offset of each position, using the best packing of its block."""

    def compute_placements(candidates: pa.Table) -> pa.Table:
        block = candidates["block"][0].as_py()
        lengths = candidates["lengths"][0].values.to_numpy()
        best_packing = min(_sort_packings(candidates), key=np.max).astype(np.int64)
        positions = np.argsort(best_packing, kind="stable")
        bins = best_packing[positions]
        starts = lengths_to_offsets(lengths[positions])[:-1]
        return pa.table(
            {
                "block": np.full(len(best_packing), block),
                "position": positions,
                "sequence_id": (block << 32) + bins,
                "offset": starts - starts[np.searchsorted(bins, bins)],
            }
        )

    return packings_df.groupBy("block").applyInArrow(
        compute_placements, "block long, position long, sequence_id long, offset long"
    )


def _sort_packings(packings: pa.Table) -> list[np.ndarray]:
    """Sort a group's packings so that their order is deterministic across shuffle retries."""
    return sorted((entry.values.to_numpy() for entry in packings["packing"]), key=bytes)
