"""Reports for dashboards and for application and service owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.days import Days
from wattledger.jobs.calculation import publish_footprint_report, publish_service_report
from wattledger.operators import discovery, reports
from wattledger.plans import attribution, calculation, collection
from wattledger.session import create_scratch_folder
from wattledger.sources.estate import Estate


def footprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard of monthly energy and emissions by estate, site, cluster and server."""
    return publish_footprint_report(
        Estate(spark, data_dir), create_scratch_folder(spark, "report")
    )


def service_footprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service dashboard: monthly totals by site, cluster and server, plus a remainder."""
    return publish_service_report(
        Estate(spark, data_dir), create_scratch_folder(spark, "report")
    )


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up host energy by day, week and year, per server and for the whole estate."""
    return reports.roll_up_energy(attribution.host_energy(Estate(spark, data_dir)))


def top_emitting_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 applications by location-based emissions for each month."""
    footprint_df = attribution.application_footprint(Estate(spark, data_dir))
    return reports.rank_applications_by_emissions(footprint_df)


def application_emission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each application's weekly emissions change into energy and intensity effects."""
    return reports.compute_emission_changes(
        attribution.application_footprint(Estate(spark, data_dir))
    )


def service_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily energy and emissions for the services that the inventory lists on VMs."""
    estate = Estate(spark, data_dir)
    memberships_df = discovery.extract_service_memberships(
        collection.load_server_pages(estate)
    )
    # Services only exist on days with server pages, so skip the calculation for all other days.
    filtered_estate = estate.during(Days.of(collection.list_refresh_days(estate)))
    return reports.service_emissions(
        calculation.workload_emissions(filtered_estate), memberships_df
    )


def idle_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that were idle for a whole month, with their energy consumption."""
    estate = Estate(spark, data_dir)
    return reports.find_idle_servers(
        estate["cpu_samples"], attribution.host_energy(estate)
    )
