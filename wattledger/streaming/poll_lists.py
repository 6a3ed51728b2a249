"""Streams filtered by a poll list that can change while they run.

Inventory files and the rows they apply to can arrive in either order. Landed files are therefore
read as a second stream, which tells each micro-batch which days' poll lists to recompute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattledger.days import Days
from wattledger.operators.keys import CONSOLE_DAY_KEY
from wattledger.session import cached, run_concurrently
from wattledger.sources import filesystem
from wattledger.sources.estate import Estate
from wattledger.sources.landing import filter_inventory_files
from wattledger.sources.store import (
    append_batch,
    read_previous_batches,
    read_day_partitions,
)
from wattledger.sources.streams import run_stream

ADMISSIONS_SCHEMA = (
    "period date, hostname string, vendor string, console_fqdn string, batch bigint"
)


def run_stream_with_inventory(
    estate: Estate,
    stream_df: DataFrame,
    table: str,
    batch_handler: Callable[[DataFrame, Days, Days, int], None],
    every: str | None = None,
) -> None:
    """Run a stream that has a `period` column together with the stream of inventory files.

    `batch_handler` receives each micro-batch's data rows, their days, the days with new inventory
    files, and the batch ID. A retried batch receives the same arguments.
    """
    inventory_events_df = filter_inventory_files(estate.stream("landed_files")).select(
        "period"
    )
    combined_df = stream_df.withColumn("is_notice", lit(False)).unionByName(
        inventory_events_df.withColumn("is_notice", lit(True)), allowMissingColumns=True
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            day_flags = batch_df.select("period", "is_notice").distinct().collect()
            data_days = Days.of(
                day for day, is_inventory in day_flags if not is_inventory
            )
            inventory_days = Days.of(
                day for day, is_inventory in day_flags if is_inventory
            )
            batch_handler(
                batch_df.filter("NOT is_notice").drop("is_notice"),
                data_days,
                inventory_days,
                batch_id,
            )

    run_stream(combined_df.writeStream.foreachBatch(dispatch_batch), table, every)


def run_poll_list_filter_stream(
    estate: Estate,
    stream_df: DataFrame,
    table: str,
    build_poll_list: Callable[[Days], DataFrame],
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Pass each row to `write_batch` once, as soon as its `hostname` is on that day's poll list.

    `build_poll_list` returns the poll list for the given days. Its `vendor` and `console_fqdn`
    columns are added to the rows unless the stream already has them. Rows of unlisted hosts are
    buffered in a date-partitioned table. A second table records the micro-batch that admitted each
    host-day, which is also the batch that emits its buffered rows. Both tables are append-only, so
    an admitted host-day is never removed.
    """
    spark = estate.spark
    admissions_path = f"{table}.admitted"
    buffer_path = f"{table}.waiting"

    def read_admitted_hosts(days: Days) -> DataFrame:
        hosts_df = read_day_partitions(spark, admissions_path, ADMISSIONS_SCHEMA, days)
        return hosts_df.drop(*set(stream_df.columns) - set(CONSOLE_DAY_KEY))

    def admit_new_hosts(days: Days, batch_id: int) -> None:
        # More files may land before a retry, so reuse the staged result instead of recomputing it.
        marker_path = f"{admissions_path}.staging/{batch_id}"
        staging_path = f"{admissions_path}.staging/rows"
        if not filesystem.exists(spark, marker_path):
            existing_hosts_df = read_admitted_hosts(days).filter(
                col("batch") < batch_id
            )
            new_hosts_df = build_poll_list(days).join(
                existing_hosts_df, CONSOLE_DAY_KEY, "left_anti"
            )
            new_hosts_df.write.mode("overwrite").parquet(staging_path)
            filesystem.touch(spark, marker_path)
        append_batch(
            spark.read.schema(ADMISSIONS_SCHEMA).parquet(staging_path),
            admissions_path,
            batch_id,
        )

    def process_batch(
        batch_df: DataFrame, data_days: Days, inventory_days: Days, batch_id: int
    ) -> None:
        if inventory_days:
            admit_new_hosts(inventory_days, batch_id)
        hosts_df = read_admitted_hosts(data_days)
        new_hosts_df = read_admitted_hosts(inventory_days).filter(f"batch = {batch_id}")
        buffered_df = read_previous_batches(
            spark, buffer_path, stream_df.schema, inventory_days, batch_id
        )
        matched_df = batch_df.join(hosts_df, CONSOLE_DAY_KEY).unionByName(
            buffered_df.join(new_hosts_df, CONSOLE_DAY_KEY)
        )
        run_concurrently(
            spark,
            lambda: write_batch(matched_df.drop("batch"), batch_id),
            lambda: append_batch(
                batch_df.join(hosts_df, CONSOLE_DAY_KEY, "left_anti"),
                buffer_path,
                batch_id,
            ),
        )

    run_stream_with_inventory(estate, stream_df, table, process_batch, every)
