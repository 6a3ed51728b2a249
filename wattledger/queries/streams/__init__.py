"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.session import create_scratch_folder
from wattledger.sources.estate import Estate
from wattledger.streaming import appends, collector, energy, health, pairs


def stream_power_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each console response's outcome from a collector that tracks incoming poll lists."""
    return collector.stream_power_collection(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings appended from the console response stream."""
    return appends.stream_power_readings(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed readings for hosts on that day's poll list, with vendor and console."""
    return appends.stream_active_readings(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of daily mean power per server."""
    return energy.stream_daily_power(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_host_energy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live host energy table after upserting measured values over rated estimates."""
    return energy.stream_host_energy(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_hourly_site_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of hourly measured energy and location-based emissions per site."""
    return energy.stream_site_hours(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's reporting sessions, using a one-hour inactivity gap."""
    return health.stream_reporting_sessions(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_poll_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hour sliding windows in which at least half of a console's polls failed."""
    return health.stream_poll_alerts(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )


def stream_power_cpu_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed reading to the streamed CPU samples within its polling interval."""
    return pairs.stream_power_cpu_pairs(
        Estate(spark, data_dir), create_scratch_folder(spark, "live")
    )
