"""Streaming collector that tracks the outcome of every console response."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.days import Days
from wattledger.functions.times import utc_day
from wattledger.operators import polling
from wattledger.operators.keys import CONSOLE_DAY_KEY
from wattledger.plans import collection
from wattledger.session import run_concurrently
from wattledger.sources.estate import Estate
from wattledger.sources.landing import SERVER_PAGE, filter_by_kind
from wattledger.sources.store import (
    append_batch,
    clear_batches,
    read_previous_batches,
    read_day_partitions,
    replace_days,
)
from wattledger.streaming.poll_lists import run_stream_with_inventory

POLL_LIST_SCHEMA = "period date, hostname string, vendor string"
PAGE_COUNTS_SCHEMA = "period date, count bigint"


def stream_power_collection(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Update the poll list and its hosts' readings and failed polls as files land.

    All responses are stored without their bodies. Each micro-batch appends the responses of listed
    hosts. It reprocesses a whole day only if it contains inventory files for that day, since those
    can add or remove hosts. Returns the outcome of every response received so far.
    """
    spark = estate.spark
    history_path = f"{output}/classified_responses"
    targets_path = f"{output}/live_poll_targets"
    page_counts_path = f"{output}/live_page_counts"
    readings_path = f"{output}/listed_readings"
    failures_path = f"{output}/listed_failures"
    polls_df = polling.classify_responses(estate.stream("poll_responses"))
    polls_df = polls_df.withColumn("period", utc_day("collected_at"))

    def refresh_days(days: Days) -> None:
        inventory = estate.during(days)
        page_counts_df = (
            filter_by_kind(inventory["landed_files"], SERVER_PAGE)
            .groupBy("period")
            .count()
        )
        run_concurrently(
            spark,
            lambda: replace_days(
                collection.poll_targets(inventory), targets_path, days
            ),
            lambda: replace_days(page_counts_df, page_counts_path, days),
        )
        for table in (readings_path, failures_path):
            clear_batches(spark, table, days)

    def process_batch(
        batch_df: DataFrame, data_days: Days, inventory_days: Days, batch_id: int
    ) -> None:
        if inventory_days:
            refresh_days(inventory_days)
        history_df = read_previous_batches(
            spark, history_path, polls_df.schema, inventory_days, batch_id
        )
        targets_df = read_day_partitions(
            spark, targets_path, POLL_LIST_SCHEMA, data_days | inventory_days
        )
        matched_df = batch_df.unionByName(history_df).join(
            targets_df, CONSOLE_DAY_KEY, "left_semi"
        )
        run_concurrently(
            spark,
            lambda: append_batch(batch_df, history_path, batch_id),
            lambda: append_batch(
                polling.select_readings(matched_df, "period"), readings_path, batch_id
            ),
            lambda: append_batch(
                polling.select_failures(matched_df, "period"), failures_path, batch_id
            ),
        )

    run_stream_with_inventory(estate, polls_df, history_path, process_batch, every)
    return polling.compute_response_outcomes(
        read_day_partitions(spark, history_path, polls_df.schema),
        read_day_partitions(spark, targets_path, POLL_LIST_SCHEMA),
        read_day_partitions(spark, page_counts_path, PAGE_COUNTS_SCHEMA),
    )
