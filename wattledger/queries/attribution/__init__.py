"""Queries that attribute energy from hosts to VMs and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.attribution import attribute_to_applications, upsert_utilisation
from wattledger.operators import applications, meters, telemetry, utilisation
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.plans import attribution as plan
from wattledger.session import materialise, create_scratch_folder
from wattledger.sources.estate import Estate


def host_rated_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per host and day, with model and rated power from the hardware register."""
    return plan.rated_hosts(Estate(spark, data_dir))


def monthly_cpu_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean monthly CPU utilisation from its valid raw samples."""
    return utilisation.aggregate_monthly_cpu(Estate(spark, data_dir)["cpu_samples"])


def utilisation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw sample averages into the monthly utilisation table and return the result."""
    return upsert_utilisation(
        Estate(spark, data_dir), create_scratch_folder(spark, "utilisation")
    )


def machine_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly utilisation and power factor per host and VM, imputing missing values."""
    estate = Estate(spark, data_dir)
    return utilisation.compute_machine_utilisation(
        estate["servers"], estate["vms"], estate["utilisation"]
    )


def interval_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily energy by summing its reading intervals."""
    return telemetry.interval_energy(Estate(spark, data_dir)["readings"]).drop(
        "reading_count"
    )


def rated_host_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host-day's energy from rated power and utilisation, including those inputs."""
    return plan.build_rated_host_energy(Estate(spark, data_dir)).select(
        *SERVER_DAY_KEY,
        "model",
        "rated_watts",
        "cpu_util",
        "imputed",
        "pf",
        "energy_mwh",
    )


def host_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per host and day: summed intervals if measured, else the rated estimate."""
    return plan.host_energy(Estate(spark, data_dir))


def conserved_workload_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate host energy to VMs without loss or double counting."""
    _, workloads = plan.build_host_and_workload_energy(Estate(spark, data_dir))
    return workloads.drop("type")


def conserved_workload_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workload energy totals and emissions that reconcile with each site's meters."""
    return plan.workload_emissions(Estate(spark, data_dir))


def mapped_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application instances, excluding supporting infrastructure services."""
    return applications.drop_infrastructure_services(
        Estate(spark, data_dir)["app_instances"]
    )


def application_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's bottom-up energy per site and day."""
    _, app_energy = plan.build_host_and_application_energy(Estate(spark, data_dir))
    return app_energy


def application_overheads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each site's overheads to applications, by instance count and by energy."""
    estate = Estate(spark, data_dir)
    host_days, app_energy = plan.build_host_and_application_energy(estate)
    data_gap = meters.compute_data_gap(estate["meters"], host_days)
    return applications.application_overheads(materialise(app_energy), data_gap)


def application_category_overheads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate IT overhead to applications by each site's compute, storage and other fractions."""
    estate = Estate(spark, data_dir)
    host_days, app_energy = plan.build_host_and_application_energy(estate)
    data_gap = meters.compute_data_gap(estate["meters"], host_days)
    gaps_by_type = meters.split_gap_by_fractions(data_gap, estate["sites"])
    return applications.allocate_category_overheads(
        materialise(app_energy), gaps_by_type
    )


def application_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's energy, overheads and emissions per site and day."""
    return attribute_to_applications(
        Estate(spark, data_dir), create_scratch_folder(spark, "attribution")
    )
