"""A stream-stream join that handles arbitrarily late data on either side.

Spark's built-in stream-stream join must either drop late rows or keep both streams in the state
store indefinitely. This join stores their history in a date-partitioned table instead, and each
micro-batch reads only its own and adjacent polling slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from wattledger.days import Days
from wattledger.functions.times import DAY, POLL_INTERVAL, time_bucket_index, utc_day
from wattledger.operators import temporal
from wattledger.session import cached, run_concurrently
from wattledger.sources.estate import Estate
from wattledger.sources.store import (
    append_batch,
    read_previous_batches,
    read_table_or_empty,
    replace_table,
)
from wattledger.sources.streams import run_stream


def stream_power_cpu_pairs(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Join each incoming power reading to the CPU samples in its polling interval.

    A pair is appended by the micro-batch in which its second row arrives. Each micro-batch writes
    only to its own partitions, so a retry does not create duplicates.
    """
    spark = estate.spark
    table = f"{output}/power_cpu_pairs"
    history_path = f"{table}.history"
    power_df = temporal.select_power_points(estate.stream("readings"))
    cpu_df = temporal.select_load_points(estate.stream("cpu_samples"))

    def join_power_to_cpu(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return temporal.interval_join(
            left_df.filter(col("ts").isNotNull()).select(*power_df.columns),
            right_df.filter(col("sample_ts").isNotNull()).select(*cpu_df.columns),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_df:
            old_df = read_adjacent_slot_history(new_df, history_path, batch_id)
            pairs_df = join_power_to_cpu(new_df, new_df.unionByName(old_df)).union(
                join_power_to_cpu(old_df, new_df)
            )
            run_concurrently(
                spark,
                lambda: append_batch(new_df, history_path, batch_id),
                lambda: replace_table(pairs_df, f"{table}/batch={batch_id}"),
            )

    points_df = power_df.unionByName(cpu_df, allowMissingColumns=True)
    event_ts = coalesce("ts", "sample_ts")
    slotted_df = points_df.withColumns(
        {
            "period": utc_day(event_ts),
            "slot": time_bucket_index(event_ts, POLL_INTERVAL),
        }
    )
    run_stream(slotted_df.writeStream.foreachBatch(process_batch), table, every)
    return read_table_or_empty(
        spark, table, points_df.select(*temporal.PAIR_COLUMNS).schema
    )


def read_adjacent_slot_history(
    points_df: DataFrame, history_path: str, batch_id: int
) -> DataFrame:
    """Read points from previous batches in the same slots as `points_df` or adjacent ones."""
    # Safe to collect: the number of distinct slots is bounded by the time range.
    batch_slots = points_df.select("slot").distinct().collect()
    slots = sorted({slot + offset for (slot,) in batch_slots for offset in (-1, 0, 1)})
    days = Days.of(
        datetime.fromtimestamp(s * POLL_INTERVAL, timezone.utc).date() for s in slots
    )
    history_df = read_previous_batches(
        points_df.sparkSession, history_path, points_df.schema, days, batch_id
    )
    # Per-day range predicates let the scan skip files for other hours; a long IN list does not.
    range_filters = (
        f"slot BETWEEN {first} AND {last}"
        for first, last in _get_daily_slot_ranges(slots)
    )
    slot_filter = (
        f"({' OR '.join(range_filters)}) AND slot IN ({', '.join(map(str, slots))})"
    )
    return history_df.filter(slot_filter if slots else "false")


def _get_daily_slot_ranges(slots: Iterable[int]) -> list[tuple[int, int]]:
    slots_by_day = (
        list(group)
        for _, group in groupby(slots, lambda slot: slot * POLL_INTERVAL // DAY)
    )
    return [(day_slots[0], day_slots[-1]) for day_slots in slots_by_day]
