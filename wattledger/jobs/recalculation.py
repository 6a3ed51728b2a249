"""Incremental jobs that import new readings and recalculate only the affected days."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from wattledger.days import Days
from wattledger.jobs.calculation import (
    calculate_emissions,
    read_workload_emissions,
    read_server_energy,
)
from wattledger.jobs.collection import COLLECTED_CSV_DIR, collect_power
from wattledger.jobs.power_files import IMPORTED_READINGS_TABLE, load_power_csv
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.sources import filesystem
from wattledger.sources.estate import Estate
from wattledger.sources.schemas import INPUT_SCHEMAS
from wattledger.sources.store import (
    get_distinct_days,
    create_empty_df,
    read_table_or_empty,
    replace_table,
    list_partition_days,
)
from wattledger.sources.streams import read_parquet_stream, run_stream

RESTATEMENT_SCHEMA = """
    period date, servername string, late_readings bigint, origin_before string,
    origin_after string, energy_before_mwh double, energy_after_mwh double, batch bigint"""


def responses_to_emissions(
    estate: Estate, output: str, power_curve: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw console responses to workload emissions.

    The collected readings are used instead of the readings table. Each stage (collect, import,
    calculate) checkpoints its progress, so a rerun resumes after an interruption. Only days with
    new readings are calculated. Returns all stored emissions.
    """
    collect_power(estate, output)
    load_power_csv(estate, output, f"{output}/{COLLECTED_CSV_DIR}")
    estate_without_readings = estate.with_tables(
        readings=create_empty_df(estate.spark, INPUT_SCHEMAS["readings"])
    )

    def calculate_batch(batch_df: DataFrame, days: Days, batch_id: int) -> None:
        calculate_emissions(estate_without_readings, output, days, power_curve)

    _process_new_imports(estate, output, "calculated_imports", calculate_batch)
    return read_workload_emissions(estate.spark, output)


def restate_late_readings(
    estate: Estate,
    output: str,
    source: str | None = None,
    power_curve: str | None = None,
) -> DataFrame:
    """Import late-arriving CSV files and restate the previously calculated days they affect.

    Each delivery is logged. Returns every server-day with a late reading so far, with its origin
    and energy before the first delivery and after the last. Files already processed have no
    effect. For days calculated with a saved `power_curve`, the same curve must be passed here.
    """
    spark = estate.spark
    log_path = f"{output}/restatements"
    load_power_csv(estate, output, source)

    def read_energy_totals(days: Days, suffix: str) -> DataFrame:
        return (
            read_server_energy(spark, output, days)
            .groupBy(*SERVER_DAY_KEY, col("origin").alias(f"origin_{suffix}"))
            .agg(F.sum("energy_mwh").alias(f"energy_{suffix}_mwh"))
        )

    def restate_batch(batch_df: DataFrame, days: Days, batch_id: int) -> None:
        late_counts = batch_df.groupBy(*SERVER_DAY_KEY).agg(
            count("*").alias("late_readings")
        )
        before_df = late_counts.join(
            read_energy_totals(days, "before"), SERVER_DAY_KEY, "left"
        )
        # Snapshot the previous values only once, since a retry may find them already overwritten.
        snapshot_path = f"{log_path}.before/batch={batch_id}"
        if not filesystem.is_write_complete(spark, snapshot_path):
            replace_table(before_df, snapshot_path)
        calculate_emissions(estate, output, days, power_curve)
        snapshot_df = spark.read.schema(before_df.schema).parquet(snapshot_path)
        replace_table(
            snapshot_df.join(read_energy_totals(days, "after"), SERVER_DAY_KEY),
            f"{log_path}/batch={batch_id}",
        )

    _process_new_imports(estate, output, "restatements", restate_batch)
    return _aggregate_net_changes(
        read_table_or_empty(spark, log_path, RESTATEMENT_SCHEMA)
    )


def _aggregate_net_changes(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy(*SERVER_DAY_KEY).agg(
        F.sum("late_readings").alias("late_readings"),
        min_by("origin_before", "batch").alias("origin_before"),
        max_by("origin_after", "batch").alias("origin_after"),
        min_by("energy_before_mwh", "batch").alias("energy_before_mwh"),
        max_by("energy_after_mwh", "batch").alias("energy_after_mwh"),
    )


def _process_new_imports(
    estate: Estate,
    output: str,
    name: str,
    handler: Callable[[DataFrame, Days, int], None],
) -> None:
    """Call `handler` with the imported readings that consumer `name` has not seen, and their days."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := Days.of(get_distinct_days(batch_df)):
            handler(batch_df, days, batch_id)

    table_path = f"{output}/{IMPORTED_READINGS_TABLE}"
    if list_partition_days(estate.spark, table_path):
        readings_stream = read_parquet_stream(
            estate.spark, table_path, INPUT_SCHEMAS["readings"]
        ).select(*SERVER_DAY_KEY)
        run_stream(
            readings_stream.writeStream.foreachBatch(process_batch), f"{output}/{name}"
        )
