"""Queries for the end-to-end daily calculation and its individual stages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import recalculation
from wattledger.jobs.attribution import POWER_CURVE_TABLE, calibrate_power_curve
from wattledger.jobs.calculation import (
    calculate_day,
    calculate_emissions,
    recalibrate_emissions,
)
from wattledger.operators import allocation, energy, overheads, telemetry, utilisation
from wattledger.plans import calculation as plan
from wattledger.session import create_scratch_folder
from wattledger.sources.estate import Estate

DEFAULT_TARGET_DAY = date(2024, 4, 17)


def workload_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy, overheads and both Scope 2 emissions per VM and bare-metal host."""
    return calculate_emissions(
        Estate(spark, data_dir), create_scratch_folder(spark, "calculation")
    )


def daily_carbon_run(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_TARGET_DAY
) -> DataFrame:
    """Return one day's workload emissions, as written by the scheduled run."""
    return calculate_day(
        Estate(spark, data_dir), create_scratch_folder(spark, "calculation"), day
    )


def responses_to_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workload emissions for the polled days from raw console responses, via CSV."""
    output_dir = create_scratch_folder(spark, "collection")
    return recalculation.responses_to_emissions(Estate(spark, data_dir), output_dir)


def late_readings_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each server's energy after restating with late-arriving CSV files."""
    estate = Estate(spark, data_dir)
    output_dir = create_scratch_folder(spark, "restatement")
    calculate_emissions(estate, output_dir)
    return recalculation.restate_late_readings(estate, output_dir)


def recalibrated_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workload's energy and emissions under the learned and standard power curves."""
    estate = Estate(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recalibration")
    calibrate_power_curve(estate, output_dir)
    return recalibrate_emissions(
        estate, output_dir, f"{output_dir}/{POWER_CURVE_TABLE}"
    )


def daily_server_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's mean power, measured minutes and reading count per day."""
    return telemetry.aggregate_daily_power(Estate(spark, data_dir)["readings"])


def power_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every utilisation report with the share of nameplate power drawn at that load."""
    return utilisation.with_power_factor(Estate(spark, data_dir)["utilisation"])


def actual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour energy of the inventory servers measured on each day."""
    estate = Estate(spark, data_dir)
    return energy.actual_energy(
        estate["servers"], telemetry.aggregate_daily_power(estate["readings"])
    )


def rated_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily energy of unmeasured inventory servers, with utilisation and power factor."""
    estate = Estate(spark, data_dir)
    daily_power = telemetry.aggregate_daily_power(estate["readings"])
    return energy.rated_energy(estate["servers"], daily_power, estate["utilisation"])


def server_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventory server's daily energy from readings, falling back to rated power."""
    return plan.server_energy(Estate(spark, data_dir))


def vm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each VM's cluster and the weight used to allocate that cluster's energy."""
    return plan.vm_weights(Estate(spark, data_dir))


def cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum host energy and VM weight per cluster and day."""
    estate = Estate(spark, data_dir)
    return allocation.compute_cluster_totals(
        plan.server_energy(estate), plan.vm_weights(estate)
    )


def workload_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cluster energy to VMs by weight; unclustered workloads get their host's energy."""
    return allocation.allocate_cluster_energy(
        *plan.build_server_energy_and_weights(Estate(spark, data_dir))
    )


def workload_energy_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workload's energy with the host, cluster and weight values it derives from."""
    return allocation.trace_cluster_energy(
        *plan.build_server_energy_and_weights(Estate(spark, data_dir))
    )


def bottom_up_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum server energy per day, site and equipment type, including unmetered sites."""
    return overheads.aggregate_energy_by_type(
        plan.server_energy(Estate(spark, data_dir))
    )


def rated_power_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equipment type's share of its site's nameplate power, per day."""
    return overheads.rated_power_split(Estate(spark, data_dir)["servers"])


def overhead_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metered IT and building energy to allocate per site and equipment type."""
    estate = Estate(spark, data_dir)
    rated_power_shares = overheads.rated_power_split(estate["servers"])
    return overheads.overhead_pools(
        estate["meters"], plan.server_energy(estate), rated_power_shares
    )
