"""Allocate host energy to VMs.

A workload is a VM or a host without VMs. `allocate_cluster_energy` implements the rule used by the
daily calculation, which can drop or double-count energy; `allocate_pool_energy` always conserves
the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from wattledger.functions.arithmetic import coalesce_zero
from wattledger.operators.energy import SERVER_COLUMNS
from wattledger.operators.keys import CLUSTER_DAY_KEY, SERVER_DAY_KEY
from wattledger.operators.relational import join_with_duplicates, anti_join
from wattledger.operators.utilisation import (
    attach_utilisation,
    recalibrate_power_factor,
    with_power_factor,
)
from wattledger.operators.variants import get_variant_prefixes

ALLOCATION_COLUMNS = (
    "host_mwh",
    "cluster_mwh",
    "cpu_cores",
    "cpu_util",
    "pf",
    "weight",
    "cluster_weight",
)


def attach_cluster(vms: DataFrame, servers: DataFrame) -> DataFrame:
    """Add `clustername` and `type` from every inventory row matching the VM's host and day."""
    return join_with_duplicates(
        vms, servers.select(*SERVER_DAY_KEY, "clustername", "type"), SERVER_DAY_KEY
    )


def compute_vm_weights(
    vms: DataFrame,
    utilisation: DataFrame,
    curve: DataFrame | None = None,
    keep_standard: bool = False,
) -> DataFrame:
    """Add each VM's `cpu_util`, power factor (`pf`) and `weight` (cores times power factor).

    If a stored `curve` is given, `vms` must include the host's `type`. `keep_standard` also adds
    `standard_weight`, computed without that curve.
    """
    vms_with_util = attach_utilisation(vms, utilisation, "vm_name")
    vms_with_pf = recalibrate_power_factor(
        with_power_factor(vms_with_util), curve, keep_standard
    )
    return vms_with_pf.withColumns(
        {
            f"{prefix}weight": col("cpu_cores") * col(f"{prefix}pf")
            for prefix in get_variant_prefixes(vms_with_pf, "pf")
        }
    )


def aggregate_cluster_energy(server_energy: DataFrame) -> DataFrame:
    """Return the host row count and total energy per cluster and day."""
    prefixes = get_variant_prefixes(server_energy, "energy_mwh")
    sum_exprs = (
        F.sum(f"{prefix}energy_mwh").alias(f"{prefix}cluster_mwh")
        for prefix in prefixes
    )
    return (
        server_energy.filter(col("clustername").isNotNull())
        .groupBy(*CLUSTER_DAY_KEY)
        .agg(count("*").alias("host_rows"), *sum_exprs)
    )


def aggregate_cluster_weight(weights: DataFrame) -> DataFrame:
    """Return the VM row count and total weight per cluster and day."""
    sum_exprs = (
        F.sum(f"{prefix}weight").alias(f"{prefix}cluster_weight")
        for prefix in get_variant_prefixes(weights, "weight")
    )
    return weights.groupBy(*CLUSTER_DAY_KEY).agg(
        count("*").alias("vm_rows"), *sum_exprs
    )


def compute_cluster_totals(server_energy: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the total energy and total VM weight per cluster and day."""
    return (
        aggregate_cluster_energy(server_energy)
        .join(aggregate_cluster_weight(weights), CLUSTER_DAY_KEY, "left")
        .withColumn("vm_rows", coalesce_zero("vm_rows"))
    )


def join_cluster_metrics(hosts: DataFrame, cluster_metrics: DataFrame) -> DataFrame:
    """Left join daily `cluster_metrics` to each host; standalone hosts get nulls.

    Standalone hosts use their server name as the join key to avoid skew on a null key.
    """
    cluster_key = concat(lit("cluster "), "clustername")
    host_key = concat(lit("host "), "servername")
    keyed_metrics = cluster_metrics.withColumn("pool", cluster_key).drop("clustername")
    return (
        hosts.withColumn("pool", coalesce(cluster_key, host_key))
        .join(keyed_metrics, ["period", "pool"], "left")
        .drop("pool")
    )


def trace_cluster_energy(server_energy: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the rows of `allocate_cluster_energy` with the inputs used to compute their energy.

    A host without VMs is excluded from the allocation, so its only populated input is `host_mwh`.
    """

    def build_energy_column(prefix: str) -> Column:
        weighted_energy = col(f"{prefix}cluster_mwh") * col(f"{prefix}weight")
        clustered_energy = try_divide(weighted_energy, f"{prefix}cluster_weight")
        standalone_energy = when(col("clustername").isNull(), col(f"{prefix}host_mwh"))
        return standalone_energy.otherwise(clustered_energy).alias(
            f"{prefix}energy_mwh"
        )

    prefixes = get_variant_prefixes(server_energy, "energy_mwh")
    host_energy = server_energy.withColumnsRenamed(
        {f"{prefix}energy_mwh": f"{prefix}host_mwh" for prefix in prefixes}
    )
    hosts = join_cluster_metrics(
        host_energy, compute_cluster_totals(server_energy, weights)
    )
    # Unlike a single left join, an inner join plus an anti join lets Spark split the skewed
    # partition of a host with many VMs.
    hosted_vms = weights.drop("clustername").join(hosts, SERVER_DAY_KEY)
    hosts_without_vms = anti_join(host_energy, weights, SERVER_DAY_KEY)
    return hosted_vms.unionByName(hosts_without_vms, allowMissingColumns=True).select(
        "period",
        *SERVER_COLUMNS,
        "vm_name",
        *ALLOCATION_COLUMNS,
        *map(build_energy_column, prefixes),
    )


def allocate_cluster_energy(server_energy: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per host row and VM, or one with a null `vm_name` for a host without VMs.

    In a cluster, each VM gets a weighted share of the cluster's energy and a host without VMs gets
    null. On a standalone host, every row gets the host's full energy.
    """
    return trace_cluster_energy(server_energy, weights).drop(*ALLOCATION_COLUMNS)


def filter_placed_vms(vms: DataFrame) -> DataFrame:
    """Keep VM rows with a non-null `servername` and `vm_name`."""
    return vms.filter(col("servername").isNotNull() & col("vm_name").isNotNull())


def deduplicate_vm_placements(vms: DataFrame) -> DataFrame:
    """Deduplicate to one row per day, host and VM, taking the maximum `cpu_cores` floored at 0.

    Other columns are kept and must be functionally dependent on those three keys.
    """
    return (
        filter_placed_vms(vms)
        .groupBy(*(column for column in vms.columns if column != "cpu_cores"))
        .agg(greatest(F.max("cpu_cores"), lit(0.0)).alias("cpu_cores"))
    )


def compute_placement_weights(vms_with_load: DataFrame) -> DataFrame:
    """Compute each placement's `weight` as its cores times the VM's monthly `pf`."""
    # Including the month in the grouping keys reuses the shuffle from the utilisation join.
    placements = vms_with_load.select(
        *SERVER_DAY_KEY, "vm_name", "month_start", "pf", "cpu_cores"
    )
    weight = col("cpu_cores") * col("pf")
    return deduplicate_vm_placements(placements).select(
        *SERVER_DAY_KEY, "vm_name", weight.alias("weight")
    )


def allocate_pool_energy(host_energy: DataFrame, placements: DataFrame) -> DataFrame:
    """Allocate the energy of each pool (a cluster or a standalone host) to its VMs by weight.

    Hosts without VMs get 0. If a pool has no weight at all, its hosts keep their own energy.
    """
    host_weights = placements.groupBy(*SERVER_DAY_KEY).agg(
        F.sum("weight").alias("carried")
    )
    hosts = host_energy.join(host_weights, SERVER_DAY_KEY, "left")
    is_clustered = col("clustername").isNotNull()
    cluster_rates = (
        hosts.filter(is_clustered)
        .groupBy(*CLUSTER_DAY_KEY)
        .agg(try_divide(F.sum("energy_mwh"), F.sum("carried")).alias("cluster_rate"))
    )
    rate = when(is_clustered, col("cluster_rate")).otherwise(
        try_divide("energy_mwh", "carried")
    )
    # Add every host as a candidate workload alongside its VMs. This allows an inner join, where
    # Spark can split the skewed partition of a host with many VMs.
    candidates = placements.unionByName(
        host_energy.select(*SERVER_DAY_KEY), allowMissingColumns=True
    )
    is_allocated_to_vms = rate.isNotNull() & col("carried").isNotNull()
    energy = coalesce(rate * coalesce_zero("weight"), "energy_mwh").alias("energy_mwh")
    return (
        candidates.join(join_cluster_metrics(hosts, cluster_rates), SERVER_DAY_KEY)
        .filter(
            when(is_allocated_to_vms, col("vm_name").isNotNull()).otherwise(
                col("vm_name").isNull()
            )
        )
        .select(*SERVER_DAY_KEY, "vm_name", "datacenter", "type", "clustername", energy)
    )
