"""Append-only streams that process rows independently and write each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.days import Days
from wattledger.functions.times import utc_day
from wattledger.operators import polling
from wattledger.plans import collection
from wattledger.session import cached, run_concurrently
from wattledger.sources.estate import Estate
from wattledger.sources.schemas import INPUT_SCHEMAS
from wattledger.sources.store import append_batch, read_table_or_empty
from wattledger.sources.streams import run_stream
from wattledger.streaming.poll_lists import run_poll_list_filter_stream

ACTIVE_READINGS_SCHEMA = (
    f"{INPUT_SCHEMAS['readings']}, vendor string, console_fqdn string"
)


def stream_power_readings(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Parse incoming console responses into readings and route failed polls to a separate table."""
    readings_path = f"{output}/live_readings"
    failures_path = f"{output}/live_poll_failures"

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("period", utc_day("collected_at"))) as polls_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_batch(
                    polling.select_readings(polls_df, "period"), readings_path, batch_id
                ),
                lambda: append_batch(
                    polling.select_failures(polls_df, "period"), failures_path, batch_id
                ),
            )

    classified_df = polling.classify_responses(estate.stream("poll_responses"))
    run_stream(
        classified_df.writeStream.foreachBatch(route_batch), failures_path, every
    )
    return read_table_or_empty(estate.spark, readings_path, INPUT_SCHEMAS["readings"])


def stream_active_readings(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Filter incoming readings to hosts on that day's poll list, adding vendor and console.

    A reading that arrives before its host's inventory files is buffered until those files land.
    """
    table = f"{output}/active_readings"

    def build_poll_list(days: Days) -> DataFrame:
        return collection.poll_targets(estate.during(days))

    def write_batch(matched_df: DataFrame, batch_id: int) -> None:
        append_batch(matched_df.drop("hostname"), table, batch_id)

    join_key_cols = {"period": utc_day("ts"), "hostname": col("servername")}
    readings_df = (
        estate.stream("readings").dropna(subset="servername").withColumns(join_key_cols)
    )
    run_poll_list_filter_stream(
        estate, readings_df, table, build_poll_list, write_batch, every
    )
    return read_table_or_empty(estate.spark, table, ACTIVE_READINGS_SCHEMA)
