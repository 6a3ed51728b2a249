"""Audits for energy that the daily calculation silently drops, double-counts or estimates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
)

from wattledger.functions.arithmetic import coalesce_zero, sum_where, snap_to_zero
from wattledger.functions.power import daily_mwh
from wattledger.operators.allocation import (
    allocate_cluster_energy,
    aggregate_cluster_weight,
    join_cluster_metrics,
)
from wattledger.operators.energy import is_actual
from wattledger.operators.keys import MACHINE_DAY_KEY, SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.operators.meters import aggregate_daily_meters
from wattledger.operators.relational import lookup_join, anti_join


def find_orphan_readings(daily_readings: DataFrame, servers: DataFrame) -> DataFrame:
    """Return measured server-days missing from the inventory, with lost energy and likely cause.

    A name is 'misspelt' if it matches the inventory after trimming, lowercasing and domain removal.
    """
    inventory_keys = servers.select(*SERVER_DAY_KEY).distinct()
    known_servers = servers.select(
        "servername", lit(True).alias("ever_listed")
    ).distinct()
    suggestions = inventory_keys.toDF("period", "tidy").withColumn(
        "suggested_name", col("tidy")
    )
    lowercase_name = translate(trim("servername"), ascii_uppercase, ascii_lowercase)
    orphans = (
        daily_readings.filter(
            col("servername").isNotNull() & col("avg_watts").isNotNull()
        )
        .join(inventory_keys, SERVER_DAY_KEY, "left_anti")
        .withColumn("tidy", substring_index(lowercase_name, ".", 1))
    )
    reason = (
        when(col("suggested_name").isNotNull(), "misspelt")
        .when(col("ever_listed"), "other_days")
        .otherwise("unknown")
    )
    return (
        lookup_join(orphans, suggestions, ["period", "tidy"])
        .join(known_servers, "servername", "left")
        .select(
            *SERVER_DAY_KEY,
            "reading_count",
            daily_mwh(col("avg_watts")).alias("lost_mwh"),
            reason.alias("reason"),
            "suggested_name",
        )
    )


def orphan_workloads(
    servers: DataFrame, vms: DataFrame, app_instances: DataFrame
) -> DataFrame:
    """Return VMs and applications allocated no energy because their `host` is unknown that day.

    A VM's host must be an inventory server. An application's host can also be a VM on such a server.
    """
    server_keys = servers.select(*SERVER_DAY_KEY).toDF(*MACHINE_DAY_KEY)
    vm_workloads = vms.select(*SERVER_DAY_KEY, "vm_name").toDF(*MACHINE_DAY_KEY, "name")
    matched_vms = lookup_join(
        vm_workloads, server_keys.distinct(), MACHINE_DAY_KEY, "left_semi"
    )
    machine_keys = server_keys.union(matched_vms.select("period", "name"))
    app_workloads = app_instances.select(
        *MACHINE_DAY_KEY, col("application").alias("name")
    )

    def find_unmatched(
        kind: str, workloads: DataFrame, host_keys: DataFrame
    ) -> DataFrame:
        unmatched = anti_join(
            workloads.filter(col("name").isNotNull()), host_keys, MACHINE_DAY_KEY
        )
        return unmatched.select(
            "period", lit(kind).alias("kind"), "name", "host"
        ).distinct()

    return find_unmatched("vm", vm_workloads, server_keys).union(
        find_unmatched("application", app_workloads, machine_keys)
    )


def measurement_coverage(
    server_energy: DataFrame, min_minutes: float = 720
) -> DataFrame:
    """Compute the share of energy that is measured, per site and day.

    `thin_servers` counts servers measured for less than `min_minutes`. `blind_servers` counts
    unmeasured servers with no positive rated energy.
    """
    is_measured = col("measured")
    return (
        server_energy.groupBy(*SITE_DAY_KEY, "servername")
        .agg(
            bool_or(is_actual()).alias("measured"),
            bool_or(coalesce_zero("measured_minutes") < min_minutes).alias("brief"),
            bool_or(coalesce_zero("energy_mwh") > 0).alias("uses_energy"),
            F.sum("energy_mwh").alias("energy_mwh"),
        )
        .groupBy(*SITE_DAY_KEY)
        .agg(
            count("*").alias("server_count"),
            count_if(is_measured).alias("measured_servers"),
            count_if(is_measured & col("brief")).alias("thin_servers"),
            count_if(~is_measured & ~col("uses_energy")).alias("blind_servers"),
            coalesce_zero(F.sum("energy_mwh")).alias("energy_mwh"),
            sum_where(is_measured, "energy_mwh").alias("measured_mwh"),
        )
        .withColumn("measured_share", try_divide("measured_mwh", "energy_mwh"))
    )


def reconcile_site_energy(
    meters: DataFrame, workload_emissions: DataFrame, tolerance_mwh: float = 1e-8
) -> DataFrame:
    """Reconcile allocated workload energy with metered energy for each metered site-day."""
    allocations = workload_emissions.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("workload_rows"),
        count_if(col("total_mwh").isNull()).alias("unallocated_rows"),
        F.sum("total_mwh").alias("allocated_mwh"),
    )
    diff_mwh = col("allocated_mwh") - col("metered_mwh")
    status = (
        when(diff_mwh.isNull(), "unknown")
        .when(F.abs(diff_mwh) <= tolerance_mwh, "balanced")
        .when(diff_mwh > 0, "over")
        .otherwise("under")
    )
    return (
        aggregate_daily_meters(meters)
        .join(allocations, SITE_DAY_KEY, "left")
        .select(
            *SITE_DAY_KEY,
            (col("it_energy") + col("building_energy")).alias("metered_mwh"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("workload_rows", "unallocated_rows", "allocated_mwh")
            ),
        )
        .withColumn("status", status)
    )


def compute_allocation_leakage(
    server_energy: DataFrame, weights: DataFrame
) -> DataFrame:
    """Break down the difference between workload energy and host energy, per site and day.

    `repeated_mwh` is double-counted for each additional VM on a standalone host. `lost_mwh` belongs
    to clusters with no VM weight. `shifted_mwh` is the net residual: energy that a cluster moves
    between sites, or that duplicate rows inflate.
    """
    energy = col("energy_mwh")
    is_standalone = col("clustername").isNull()
    hosts = join_cluster_metrics(
        server_energy, aggregate_cluster_weight(weights)
    ).select(
        *SITE_DAY_KEY,
        energy.alias("host_mwh"),
        when(is_standalone, -energy).alias("repeated_mwh"),
        when(~is_standalone & (coalesce_zero("cluster_weight") == 0), energy).alias(
            "lost_mwh"
        ),
    )
    workloads = allocate_cluster_energy(server_energy, weights).select(
        *SITE_DAY_KEY,
        energy.alias("workload_mwh"),
        when(is_standalone, energy).alias("repeated_mwh"),
    )
    metric_columns = ("host_mwh", "workload_mwh", "repeated_mwh", "lost_mwh")
    host_mwh, workload_mwh, repeated_mwh, lost_mwh = map(col, metric_columns)
    return (
        hosts.unionByName(workloads, allowMissingColumns=True)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            *(
                snap_to_zero(coalesce_zero(F.sum(name))).alias(name)
                for name in metric_columns
            )
        )
        .withColumn(
            "shifted_mwh",
            snap_to_zero(workload_mwh - host_mwh - repeated_mwh + lost_mwh),
        )
    )
