"""Incremental aggregations persisted in a table instead of Spark's state store.

Readings can arrive days late and must all be counted. A watermark would drop them, and without one
the state store would grow without bound. Instead, each micro-batch is pre-aggregated and merged
into only the affected date partitions, so its cost scales with those rather than the full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.days import Days
from wattledger.session import cached
from wattledger.sources.store import MergedTable, get_distinct_days
from wattledger.sources.streams import run_stream


def run_sum_stream(
    stream_df: DataFrame,
    table: MergedTable,
    keys: Sequence[str],
    *,
    derived: Mapping[str, Column] | None = None,
    publish: Callable[[Days], object] | None = None,
    every: str | None = None,
) -> None:
    """Maintain running sums of all non-key columns in `table`, grouped by `keys`.

    `derived` columns, such as an average, are computed from the sums and stored alongside them.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in stream_df.columns if name not in keys
    ]

    def sum_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*sum_exprs).withColumns(dict(derived or {}))

    run_merge_stream(
        stream_df,
        table,
        condense=sum_by_keys,
        combine=lambda existing_df, updates_df: sum_by_keys(
            existing_df.unionByName(updates_df)
        ),
        publish=publish,
        every=every,
    )


def run_merge_stream(
    stream_df: DataFrame,
    table: MergedTable,
    *,
    condense: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    also_affected: Callable[[DataFrame, date], Iterable[date]] | None = None,
    prepare: Callable[[Days], object] | None = None,
    publish: Callable[[Days], object] | None = None,
    every: str | None = None,
) -> None:
    """Run a stream that merges each micro-batch into `table` exactly once.

    `condense` pre-aggregates a micro-batch into updates with a `period` column. Their days are
    rewritten, along with any that `also_affected` returns given the updates and their earliest day.
    `combine` takes the existing rows for those days and the updates, and returns the merged rows.
    `prepare` and `publish` are called with the affected days before and after the merge,
    respectively. Both may run again on a retry.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(condense(batch_df)) as updates_df:
            affected_days = get_distinct_days(updates_df)
            if not affected_days:
                return
            if also_affected:
                affected_days += also_affected(updates_df, affected_days[0])
            days = Days.of(affected_days)
            if prepare:
                prepare(days)
            table.merge(
                f"batch-{batch_id}",
                days,
                lambda existing_df: combine(existing_df, updates_df),
            )
        if publish:
            publish(days)

    run_stream(stream_df.writeStream.foreachBatch(merge_batch), table.path, every)
