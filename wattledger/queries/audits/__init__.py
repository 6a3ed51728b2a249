"""Data quality and reconciliation queries for inputs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.quality import quarantine_readings, validate_inputs
from wattledger.operators import audits, energy, telemetry
from wattledger.plans import attribution, calculation
from wattledger.session import create_scratch_folder
from wattledger.sources.estate import Estate


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, duplicates, conflicting keys and invalid values per input table."""
    return validate_inputs(
        Estate(spark, data_dir), create_scratch_folder(spark, "validation")
    )


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and quarantined readings per day, with the quarantine reasons."""
    return quarantine_readings(
        Estate(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def measured_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the servers measured on each day, including those missing from the inventory."""
    return telemetry.measured_servers(Estate(spark, data_dir)["readings"])


def unmeasured_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's unmeasured inventory servers and when they were last measured."""
    servers = Estate(spark, data_dir)["servers"]
    return energy.unmeasured_servers(servers, measured_servers(spark, data_dir))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measured energy dropped for lack of a matching inventory server, with the reason."""
    estate = Estate(spark, data_dir)
    return audits.find_orphan_readings(
        telemetry.aggregate_daily_power(estate["readings"]), estate["servers"]
    )


def orphan_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VMs and applications allocated no energy because their machine is unknown that day."""
    estate = Estate(spark, data_dir)
    return audits.orphan_workloads(
        estate["servers"], estate["vms"], estate["app_instances"]
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more hours in which a server reported constant power."""
    return telemetry.stuck_sensors(Estate(spark, data_dir)["readings"])


def power_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server-days whose mean power is an outlier against that server's baseline."""
    return telemetry.detect_power_anomalies(
        telemetry.aggregate_daily_power(Estate(spark, data_dir)["readings"])
    )


def gap_filled_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy on a 20-minute grid, robust to over-polling and short gaps."""
    return telemetry.compute_gap_filled_energy(Estate(spark, data_dir)["readings"])


def measurement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measured share of energy and the servers contributing none, per site and day."""
    return audits.measurement_coverage(
        calculation.server_energy(Estate(spark, data_dir))
    )


def energy_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rated, extrapolated and interval energy of measured hosts per hardware model."""
    return energy.compare_rated_to_measured(
        attribution.build_hosts_with_readings(Estate(spark, data_dir))
    )


def site_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily calculation's workload energy with each site's metered energy."""
    estate = Estate(spark, data_dir)
    return audits.reconcile_site_energy(
        estate["meters"], calculation.workload_emissions(estate)
    )


def allocation_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report host energy double-counted, lost or shifted by the daily VM allocation, per site."""
    return audits.compute_allocation_leakage(
        *calculation.build_server_energy_and_weights(Estate(spark, data_dir))
    )
