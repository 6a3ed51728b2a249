"""Ingestion queries for inventory documents, console responses and power files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.catalog import run_job
from wattledger.operators import discovery, polling
from wattledger.plans import collection as plan
from wattledger.session import create_scratch_folder
from wattledger.sources.estate import Estate


def server_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active servers from the landed pages, classified as physical, virtual or unknown."""
    return discovery.extract_server_records(
        plan.load_server_pages(Estate(spark, data_dir))
    )


def vm_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active virtual server's services as a JSON string, per import day."""
    return discovery.vm_services(plan.load_server_pages(Estate(spark, data_dir)))


def device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console address, vendor and model from each host's latest lookup per day."""
    return discovery.extract_device_records(
        plan.load_device_lookups(Estate(spark, data_dir))
    )


def host_consoles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active physical hosts per day with their console details, pollable or not."""
    return plan.build_host_consoles(Estate(spark, data_dir))


def pollable_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physical hosts that have a console and a vendor, including unsupported vendors."""
    return discovery.filter_pollable_devices(
        plan.build_host_consoles(Estate(spark, data_dir))
    )


def inventory_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable inventory files and servers of an unknown type."""
    estate = Estate(spark, data_dir)
    return discovery.inventory_problems(
        plan.load_server_pages(estate), plan.load_device_lookups(estate)
    )


def poll_target_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory refresh and return the console URLs to poll for each day."""
    return _run_in_scratch_folder("refresh-poll-targets", spark, data_dir)


def host_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's physical hosts and return the registry with their last known consoles."""
    return _run_in_scratch_folder("update-host-registry", spark, data_dir)


def polled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed power readings from the console responses."""
    return polling.extract_power_metrics(Estate(spark, data_dir)["poll_responses"])


def poll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of failed polls."""
    return _run_in_scratch_folder("record-poll-failures", spark, data_dir)


def polling_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each active physical host did or did not produce a reading on each day."""
    estate = Estate(spark, data_dir)
    return polling.build_polling_funnel(
        plan.build_host_consoles(estate), estate["poll_responses"]
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages of three or more consecutive polls without a reading, with recovery times."""
    return polling.detect_poll_outages(Estate(spark, data_dir)["poll_responses"])


def power_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector for the poll targets and return its CSV output as string columns."""
    return _run_in_scratch_folder("collect-power", spark, data_dir)


def power_json_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landed JSON power exports to CSV and return the output as string columns."""
    return _run_in_scratch_folder("convert-power-json", spark, data_dir)


def power_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed readings from the landed CSV files, each with its source file path."""
    return _run_in_scratch_folder("load-power-csv", spark, data_dir)


def _run_in_scratch_folder(job: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return run_job(job, Estate(spark, data_dir), create_scratch_folder(spark, job))
