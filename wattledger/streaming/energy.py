"""Streaming aggregations of power, energy and emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from wattledger.days import Days
from wattledger.functions.arithmetic import coalesce_zero
from wattledger.functions.power import interval_mwh
from wattledger.functions.times import HOUR, MINUTE, time_bucket_start, utc_day
from wattledger.operators import emissions, meters, telemetry
from wattledger.operators.energy import ACTUAL, is_actual
from wattledger.operators.keys import SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.plans import attribution
from wattledger.sources.estate import Estate
from wattledger.sources.store import MergedTable, read_day_partitions, replace_days
from wattledger.streaming.merging import run_merge_stream, run_sum_stream

# Averages cannot be merged incrementally, so the tables store the underlying sum and count.
DAILY_POWER_SCHEMA = """
    period date, servername string, avg_watts double, measured_minutes double,
    reading_count bigint, watts_sum double, watts_count bigint"""
SERVER_HOURS_SCHEMA = """
    period date, servername string, hour_start timestamp, watts_sum double, watts_count bigint"""
SITE_HOURS_SCHEMA = """
    hour_start timestamp, datacenter string, server_count bigint, energy_mwh double,
    location_tco2e double, period date"""
HOST_ENERGY_SCHEMA = """
    period date, servername string, datacenter string, origin string, energy_mwh double,
    reading_count bigint"""


def stream_daily_power(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Maintain daily average power per server. Late readings update the day of their event time."""
    table = MergedTable(estate.spark, f"{output}/live_daily_power", DAILY_POWER_SCHEMA)
    watts = col("averageconsumedwatts")
    measures_df = estate.stream("readings").select(
        utc_day("ts").alias("period"),
        "servername",
        col("intervalinmin").alias("measured_minutes"),
        lit(1).alias("reading_count"),
        watts.alias("watts_sum"),
        watts.isNotNull().cast("int").alias("watts_count"),
    )
    derived_cols = {"avg_watts": try_divide("watts_sum", "watts_count")}
    run_sum_stream(
        measures_df, table, SERVER_DAY_KEY, derived=derived_cols, every=every
    )
    return table.read().drop("watts_sum", "watts_count")


def stream_host_energy(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a host energy table, replacing rated estimates with measurements as they arrive.

    Inventory days missing from the table are seeded with rated estimates at stream startup, or
    otherwise when their first reading arrives.
    """
    table = MergedTable(estate.spark, f"{output}/live_host_energy", HOST_ENERGY_SCHEMA)

    def seed_rated_estimates(days: Days) -> None:
        if missing_days := days.without(table.days()):
            rated_df = attribution.build_rated_host_energy(estate.during(missing_days))
            zero_count = lit(0).cast("bigint").alias("reading_count")
            table.add_days(
                rated_df.select(
                    *SERVER_DAY_KEY, "datacenter", "origin", "energy_mwh", zero_count
                )
            )

    def merge_measurements(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        renamed_df = updates_df.withColumnsRenamed(
            {"energy_mwh": "new_mwh", "reading_count": "new_count"}
        )
        prior_measured_mwh = when(is_actual(), col("energy_mwh")).otherwise(0.0)
        return existing_df.join(renamed_df, SERVER_DAY_KEY, "left").select(
            *SERVER_DAY_KEY,
            "datacenter",
            when(col("new_count") > 0, ACTUAL).otherwise(col("origin")).alias("origin"),
            coalesce(prior_measured_mwh + col("new_mwh"), "energy_mwh").alias(
                "energy_mwh"
            ),
            (col("reading_count") + coalesce_zero("new_count")).alias("reading_count"),
        )

    readings_df = estate.stream("readings").drop("minconsumedwatts", "maxconsumedwatts")
    seed_rated_estimates(estate.days)
    run_merge_stream(
        readings_df,
        table,
        condense=telemetry.interval_energy,
        combine=merge_measurements,
        prepare=seed_rated_estimates,
        every=every,
    )
    return table.read()


def stream_site_hours(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Maintain hourly measured energy and location-based emissions per site.

    Each server contributes its average power for the hour, regardless of polling frequency.
    """
    site_hours_path = f"{output}/live_site_hours"
    table = MergedTable(
        estate.spark, f"{output}/live_server_hours", SERVER_HOURS_SCHEMA
    )

    def publish(days: Days) -> None:
        replace_days(
            _aggregate_site_hours(estate.during(days), table.read(days)),
            site_hours_path,
            days,
        )

    readings_df = telemetry.filter_positive_readings(estate.stream("readings")).select(
        utc_day("ts").alias("period"),
        "servername",
        time_bucket_start("ts", HOUR).alias("hour_start"),
        col("averageconsumedwatts").alias("watts_sum"),
        lit(1).alias("watts_count"),
    )
    run_sum_stream(
        readings_df,
        table,
        [*SERVER_DAY_KEY, "hour_start"],
        publish=publish,
        every=every,
    )
    return read_day_partitions(estate.spark, site_hours_path, SITE_HOURS_SCHEMA).drop(
        "period"
    )


def _aggregate_site_hours(estate: Estate, server_hours_df: DataFrame) -> DataFrame:
    server_sites_df = (
        estate["servers"]
        .filter(col("datacenter").isNotNull())
        .groupBy(*SERVER_DAY_KEY)
        .agg(F.min("datacenter").alias("datacenter"))
    )
    factors_df = emissions.resolve_location_factor(
        meters.aggregate_daily_meters(estate["meters"]),
        estate["sites"],
        estate["factors"],
    )
    energy_mwh = interval_mwh(
        F.sum(col("watts_sum") / col("watts_count")), HOUR / MINUTE
    )
    totals_df = (
        server_hours_df.join(server_sites_df, SERVER_DAY_KEY)
        .groupBy(*SITE_DAY_KEY, "hour_start")
        .agg(count("*").alias("server_count"), energy_mwh.alias("energy_mwh"))
    )
    return totals_df.join(factors_df, SITE_DAY_KEY, "left").select(
        *totals_df.columns, (col("energy_mwh") * col("factor")).alias("location_tco2e")
    )
