"""The attribution method: compute each application's footprint from hardware and readings.

Unlike the daily calculation, it deduplicates to one row per host and day, imputes missing
utilisation, sums reading intervals instead of extrapolating, and conserves energy at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.operators import (
    allocation,
    applications,
    emissions,
    energy,
    hosts,
    meters,
    overheads,
    telemetry,
    utilisation,
)
from wattledger.operators.keys import SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.operators.relational import lookup_join
from wattledger.session import materialise, materialise_all
from wattledger.sources.estate import Estate


def rated_hosts(estate: Estate) -> DataFrame:
    """Return one row per host and day, with its model and rated power."""
    return hosts.build_rated_hosts(estate["servers"], estate["hardware"])


def build_rated_host_energy(estate: Estate) -> DataFrame:
    """Return every host-day with its utilisation and rated energy estimate, ignoring readings."""
    return _with_energy_estimate(estate, rated_hosts(estate))


def build_hosts_with_readings(estate: Estate) -> DataFrame:
    """Return rated host energy, with `avg_watts` and `interval_mwh` where readings exist."""
    measurements = telemetry.aggregate_power_and_energy(estate["readings"])
    hosts_with_readings = rated_hosts(estate).join(measurements, SERVER_DAY_KEY, "left")
    return _with_energy_estimate(estate, hosts_with_readings)


def host_energy(estate: Estate) -> DataFrame:
    """Compute the measured or rated energy of every host-day."""
    return energy.compute_host_energy(build_hosts_with_readings(estate))


def build_vms_with_load(estate: Estate) -> DataFrame:
    """Return every placed VM row with its reported or imputed utilisation."""
    return _with_load(
        estate, allocation.filter_placed_vms(estate["vms"]), "vms", "vm_name"
    )


def build_host_and_workload_energy(estate: Estate) -> tuple[DataFrame, DataFrame]:
    """Return the energy per host-day and its allocation to workloads."""
    host_days, placements = materialise_all(
        host_energy(estate), _build_placements(estate)
    )
    return host_days, allocation.allocate_pool_energy(host_days, placements)


def build_host_and_application_energy(estate: Estate) -> tuple[DataFrame, DataFrame]:
    """Return the energy per host-day and its allocation per site, day and application."""
    instances = estate["app_instances"]
    host_days, workloads = build_host_and_workload_energy(estate)
    tenant_counts = applications.count_tenants_per_machine(instances)
    energy_per_tenant = materialise(
        applications.compute_energy_per_tenant(workloads, tenant_counts)
    )
    return host_days, applications.allocate_to_applications(
        energy_per_tenant, instances
    )


def with_site_factors(estate: Estate, site_days: DataFrame) -> DataFrame:
    """Add the applicable location-based and market-based emission factors to each site-day."""
    return emissions.resolve_emission_factors(
        site_days, estate["sites"], estate["factors"]
    )


def workload_emissions(estate: Estate) -> DataFrame:
    """Allocate each site's metered energy to its workloads and compute their emissions."""
    host_days, workloads = build_host_and_workload_energy(estate)
    workloads = materialise(workloads.drop("clustername"))
    site_days = with_site_factors(
        estate, meters.aggregate_daily_meters(estate["meters"])
    )
    allocated = overheads.allocate_metered_energy(workloads, host_days, site_days)
    return emissions.with_emissions(
        allocated.select(
            *workloads.columns, "workload_share", "total_mwh", "loc_m", "mar_m"
        )
    )


def unmetered_site_emissions(estate: Estate) -> DataFrame:
    """Estimate the energy of unmetered site-days and compute emissions using national factors."""
    estimates = meters.estimate_unmetered_energy(estate["meters"], host_energy(estate))
    with_country = estimates.join(
        hosts.resolve_site_countries(rated_hosts(estate)), SITE_DAY_KEY, "left"
    )
    with_factors = lookup_join(
        with_country,
        emissions.get_min_factors_by_country(estate["factors"]),
        ["country"],
    )
    return emissions.with_emissions(
        with_factors.withColumn("total_mwh", col("estimated_mwh"))
    ).select(
        *SITE_DAY_KEY,
        "country",
        *estimates.drop(*SITE_DAY_KEY).columns,
        "location_tco2e",
        "market_tco2e",
    )


def build_footprint_from_energy(
    estate: Estate, host_days: DataFrame, application_energy: DataFrame
) -> DataFrame:
    """Add overheads (metered energy not covered by `host_days`) and emissions to applications."""
    data_gap = with_site_factors(
        estate, meters.compute_data_gap(estate["meters"], host_days)
    )
    return applications.application_footprint(application_energy, data_gap)


def application_footprint(estate: Estate) -> DataFrame:
    """Compute energy, overheads and emissions per site, day and application."""
    host_days, application_energy = build_host_and_application_energy(estate)
    return build_footprint_from_energy(
        estate, host_days, materialise(application_energy)
    )


def _build_placements(estate: Estate) -> DataFrame:
    return allocation.compute_placement_weights(build_vms_with_load(estate))


def _with_energy_estimate(estate: Estate, host_days: DataFrame) -> DataFrame:
    return energy.with_rated_energy(
        _with_load(estate, host_days, "servers", "servername")
    )


def _with_load(
    estate: Estate, df: DataFrame, inventory_table: str, name: str
) -> DataFrame:
    # Impute from the whole month's machines, so a run over a partial date range matches a full run.
    full_month_estate = estate.during(estate.days.whole_months())
    return utilisation.impute_utilisation(
        df, name, full_month_estate[inventory_table], full_month_estate["utilisation"]
    )
