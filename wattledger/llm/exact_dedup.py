"""Skew-resistant exact deduplication that keeps heavily duplicated texts out of the shuffle.

Misra-Gries summaries find candidate hot digests, and an exact count verifies them and selects the
`doc_id` to keep for each. These ids are broadcast, so duplicates of hot keys are resolved map-side.
All other rows are shuffled by digest, and no group among them exceeds `1 / counters` of the corpus.

Texts are compared in full after collapsing each run of whitespace to one space; null is treated as
empty. Each duplicate group keeps the row with the smallest `doc_id` (nulls last), and exactly one
copy if that row is repeated. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    sha2,
)

from wattledger.llm.columns import WHITESPACE, text_or_empty, row_as_struct
from wattledger.session import materialise, materialised

MAX_COUNTERS = 10_000


def mark_duplicates(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Other columns are ignored. `counters` limits the broadcast size and does not affect the result.
    """
    digests = materialise(_with_digest(documents))
    flagged_df = _join_hot_key_winners(digests, frequent_winners(digests, counters))
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled_df = flagged_df.filter(~col("beaten")).withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(_dedup_window()) == 1,
        }
    )
    hot_duplicates_df = flagged_df.filter("beaten").withColumn("kept", lit(False))
    return shuffled_df.unionByName(hot_duplicates_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Deduplicate documents by normalised text, leaving all columns unchanged."""
    hot_keys_df = frequent_winners(materialise(_with_digest(documents)), counters)
    return (
        _join_hot_key_winners(_with_digest(documents, row_as_struct()), hot_keys_df)
        .filter(~col("beaten"))
        .withColumn("place", row_number().over(_dedup_window()))
        .filter(col("place") == 1)
        .select("row.*")
    )


@materialised
def frequent_winners(digests: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the `keep_id` and `group_size` of each hot `text_sha256`.

    A digest is hot if it occurs in more than `1 / (counters + 1)` of the rows, so the result has
    at most `counters` rows.
    """
    summaries_df = materialise(
        digests.select("text_sha256").mapInArrow(
            partial(_misra_gries, counters=counters),
            "text_sha256 string, estimate long",
        )
    )
    # Each decrement of a digest also decrements `counters` others. A hot digest therefore retains
    # more than `1 / (counters + 1)` of the remaining total, which at most `counters` digests can.
    total_estimate = summaries_df.agg(F.sum("estimate")).first()[0] or 0
    candidates_df = (
        summaries_df.groupBy("text_sha256")
        .agg(F.sum("estimate").alias("estimate"))
        .filter(col("estimate") * (counters + 1) > total_estimate)
    )
    return (
        digests.join(broadcast(candidates_df), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") * (counters + 1) > digests.count())
    )


def _misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's Misra-Gries summary of at most `counters` digests, batch by batch."""
    summary = pa.schema(
        {"text_sha256": pa.string(), "estimate": pa.int64()}
    ).empty_table()
    for batch in batches:
        incoming = pa.table(
            [batch[0], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        merged = pa.concat_tables([summary, incoming]).group_by(
            "text_sha256", use_threads=False
        )
        totals = merged.aggregate([("estimate", "sum")])
        estimates = totals["estimate_sum"].to_numpy()
        if len(estimates) > counters:
            estimates = (
                estimates - np.partition(estimates, -counters - 1)[-counters - 1]
            )
        summary = pa.table([totals["text_sha256"], estimates], schema=summary.schema)
        summary = summary.filter(estimates > 0)
    yield from summary.to_batches()


def _with_digest(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    # Single spaces are already normalised. Skipping them saves one replacement per word.
    normalised = regexp_replace(
        text_or_empty(), rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return documents.select(
        "doc_id", sha2(normalised, 256).alias("text_sha256"), *extra_cols
    )


def _join_hot_key_winners(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    is_duplicate = col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )
    return df.join(broadcast(hot_keys_df), "text_sha256", "left").withColumn(
        "beaten", is_duplicate
    )


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(asc_nulls_last("doc_id"))
