"""Attribute workload energy and site overheads to applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from wattledger.operators.emissions import with_emissions
from wattledger.operators.keys import MACHINE_DAY_KEY, SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.operators.relational import lookup_join, anti_join

APPLICATION_DAY_KEY = [*SITE_DAY_KEY, "application"]


def drop_infrastructure_services(app_instances: DataFrame) -> DataFrame:
    """Deduplicate instances and drop infrastructure services, unless a machine runs nothing else."""
    instances = _filter_named_instances(app_instances)
    non_infra = instances.filter(~col("is_infrastructure"))
    infra_only = anti_join(
        instances.filter("is_infrastructure"), non_infra, MACHINE_DAY_KEY
    )
    return non_infra.unionByName(infra_only).distinct()


def count_tenants_per_machine(app_instances: DataFrame) -> DataFrame:
    """Count the `tenants` (applications sharing a machine's energy) per machine and day.

    Infrastructure services count as tenants only on machines flagged `only_infrastructure`.
    """
    non_infra_count = count_if("ordinary")
    return (
        _filter_named_instances(app_instances)
        .groupBy(*MACHINE_DAY_KEY, "application")
        .agg(bool_or(~col("is_infrastructure")).alias("ordinary"))
        .groupBy(*MACHINE_DAY_KEY)
        .agg(
            (non_infra_count == 0).alias("only_infrastructure"),
            when(non_infra_count > 0, non_infra_count)
            .otherwise(count("*"))
            .alias("tenants"),
        )
    )


def compute_energy_per_tenant(
    workloads: DataFrame, tenant_counts: DataFrame
) -> DataFrame:
    """Return each workload with its machine name (`host`) and energy per tenant (`portion_mwh`)."""
    machine_name = coalesce("vm_name", "servername").alias("host")
    machines = workloads.select(
        *SERVER_DAY_KEY, "vm_name", "datacenter", "energy_mwh", machine_name
    )
    energy_per_tenant = col("energy_mwh") / coalesce("tenants", lit(1))
    return lookup_join(machines, tenant_counts, MACHINE_DAY_KEY).withColumn(
        "portion_mwh", energy_per_tenant
    )


def allocate_to_applications(
    tenant_energy: DataFrame, app_instances: DataFrame
) -> DataFrame:
    """Allocate each workload's energy to its tenants and aggregate by site, day and application.

    Energy from machines without tenants is assigned to a null application to preserve the total.
    """
    allocations = (
        _filter_named_instances(app_instances)
        .join(tenant_energy, MACHINE_DAY_KEY)
        .filter(col("only_infrastructure") | ~col("is_infrastructure"))
        .unionByName(
            tenant_energy.filter(col("tenants").isNull()), allowMissingColumns=True
        )
    )
    # Count a tenant's energy once per workload, and an instance once even if several machines list
    # it. Two grouping sets deduplicate both in one shuffle; each is null in the other's columns.
    workload_keys = [*APPLICATION_DAY_KEY, "servername", "vm_name", "portion_mwh"]
    instance_keys = [*APPLICATION_DAY_KEY, "instance_id"]
    return (
        allocations.groupingSets(
            [workload_keys, instance_keys], *workload_keys, "instance_id"
        )
        .count()
        .groupBy(*APPLICATION_DAY_KEY)
        .agg(
            count("servername").alias("workloads"),
            count("instance_id").alias("instances"),
            F.sum("portion_mwh").alias("energy_mwh"),
        )
    )


def application_overheads(application_energy: DataFrame, gap: DataFrame) -> DataFrame:
    """Allocate each site's IT gap and building energy to applications by instances and by energy."""
    return _allocate_overheads(application_energy, gap).select(
        *APPLICATION_DAY_KEY,
        "instances",
        "energy_mwh",
        "it_by_instances",
        "building_by_instances",
        "it_by_energy",
        "building_by_energy",
    )


def allocate_category_overheads(
    application_energy: DataFrame, type_gaps: DataFrame
) -> DataFrame:
    """Allocate each site's gap per equipment type to its applications by instance count."""
    mapped_energy = application_energy.filter(col("application").isNotNull())
    site_totals = mapped_energy.groupBy(*SITE_DAY_KEY).agg(
        F.sum("instances").alias("site_instances")
    )
    share = try_divide("instances", "site_instances")
    return lookup_join(
        mapped_energy, site_totals.join(type_gaps, SITE_DAY_KEY), SITE_DAY_KEY, "inner"
    ).select(
        *APPLICATION_DAY_KEY,
        "type",
        share.alias("instance_share"),
        (share * col("type_gap_mwh")).alias("overhead_mwh"),
    )


def application_footprint(
    application_energy: DataFrame, gap_and_factors: DataFrame
) -> DataFrame:
    """Compute each application's energy, overheads by instance count, and combined emissions."""
    it_overhead = col("it_by_instances")
    building_overhead = col("building_by_instances")
    return with_emissions(
        _allocate_overheads(application_energy, gap_and_factors).select(
            *APPLICATION_DAY_KEY,
            "instances",
            "energy_mwh",
            it_overhead.alias("it_overhead_mwh"),
            building_overhead.alias("building_overhead_mwh"),
            (col("energy_mwh") + it_overhead + building_overhead).alias("total_mwh"),
            "loc_m",
            "mar_m",
        )
    )


def _filter_named_instances(app_instances: DataFrame) -> DataFrame:
    valid_instances = app_instances.filter(
        col("host").isNotNull() & col("application").isNotNull()
    )
    return valid_instances.fillna({"is_infrastructure": False})


def _allocate_overheads(application_energy: DataFrame, gap: DataFrame) -> DataFrame:
    # Energy that is not mapped to an application is allocated no overhead.
    is_mapped = col("application").isNotNull()
    weights_by_basis = {
        "instances": when(is_mapped, col("instances")).otherwise(0),
        "energy": when(is_mapped, col("energy_mwh")).otherwise(0.0),
    }
    site_totals = application_energy.groupBy(*SITE_DAY_KEY).agg(
        *(
            F.sum(weight).alias(f"site_{basis}")
            for basis, weight in weights_by_basis.items()
        )
    )
    overhead_cols = {}
    for basis, weight in weights_by_basis.items():
        share = try_divide(weight, f"site_{basis}")
        overhead_cols[f"it_by_{basis}"] = share * col("gap_mwh")
        overhead_cols[f"building_by_{basis}"] = share * col("building_energy")
    site_metrics = site_totals.join(gap, SITE_DAY_KEY)
    return lookup_join(application_energy, site_metrics, SITE_DAY_KEY).withColumns(
        overhead_cols
    )
