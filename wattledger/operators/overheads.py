"""Allocation of overhead (metered energy minus server energy) to equipment types and workloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from wattledger.functions.arithmetic import coalesce_zero, snap_to_zero
from wattledger.operators.keys import SITE_DAY_KEY, SITE_TYPE_DAY_KEY
from wattledger.operators.relational import join_with_duplicates, null_safe_lookup_join
from wattledger.operators.variants import get_variant_prefixes


def rated_power_split(servers: DataFrame) -> DataFrame:
    """Compute each equipment type's daily nameplate `watts` and its share of the site total."""
    return _with_type_share(
        servers.groupBy(*SITE_TYPE_DAY_KEY).agg(F.sum("watts").alias("watts"))
    )


def aggregate_energy_by_type(server_energy: DataFrame) -> DataFrame:
    """Sum host energy, before allocation to VMs, per day, site, equipment type and country."""
    prefixes = get_variant_prefixes(server_energy, "energy_mwh")
    return server_energy.groupBy(*SITE_TYPE_DAY_KEY, "locationname").agg(
        *(
            F.sum(f"{prefix}energy_mwh").alias(f"{prefix}group_mwh")
            for prefix in prefixes
        )
    )


def overhead_pools(
    meters: DataFrame, server_energy: DataFrame, type_shares: DataFrame
) -> DataFrame:
    """Compute the IT and building energy left to allocate, per meter row and equipment type.

    The IT pool is negative when estimated server energy exceeds the type's share of the meter
    reading. It is not clamped to zero, because that would break reconciliation with the meter.
    """
    groups = aggregate_energy_by_type(server_energy).join(
        type_shares, SITE_TYPE_DAY_KEY, "left"
    )
    share = F.col("type_share")
    prefixes = get_variant_prefixes(groups, "group_mwh")

    def build_it_pool_column(prefix: str) -> Column:
        residual = F.col("it_energy") * share - F.col(f"{prefix}group_mwh")
        return snap_to_zero(residual).alias(f"{prefix}it_pool_mwh")

    return meters.join(groups, SITE_DAY_KEY, "left").select(
        *SITE_DAY_KEY,
        "locationname",
        "type",
        "it_energy",
        (F.col("building_energy") * share).alias("building_pool_mwh"),
        *(f"{prefix}group_mwh" for prefix in prefixes),
        "type_share",
        *map(build_it_pool_column, prefixes),
    )


def allocate_overheads(workloads: DataFrame, pools: DataFrame) -> DataFrame:
    """Add each workload's share of the IT and building pools, its `total_mwh` and the pool's `country`."""

    def build_allocation_columns(prefix: str) -> list[Column]:
        energy = F.col(f"{prefix}energy_mwh")
        share = try_divide(energy, f"{prefix}group_mwh")
        it_overhead = share * F.col(f"{prefix}it_pool_mwh")
        building_overhead = share * F.col("building_pool_mwh")
        return [
            share.alias(f"{prefix}workload_share"),
            it_overhead.alias(f"{prefix}it_overhead_mwh"),
            building_overhead.alias(f"{prefix}building_overhead_mwh"),
            (energy + it_overhead + building_overhead).alias(f"{prefix}total_mwh"),
        ]

    pools_with_country = pools.withColumnRenamed("locationname", "country")
    return join_with_duplicates(
        workloads, pools_with_country, SITE_TYPE_DAY_KEY
    ).select(
        *workloads.columns,
        *(
            col
            for prefix in get_variant_prefixes(workloads, "energy_mwh")
            for col in build_allocation_columns(prefix)
        ),
        "country",
    )


def allocate_metered_energy(
    workloads: DataFrame, host_energy: DataFrame, site_days: DataFrame
) -> DataFrame:
    """Allocate all of a site's metered energy: across types by rated power, then within a type by energy.

    Adds `workload_share`, `total_mwh` and the columns of the matching `site_days` row to each workload.
    """
    # Union the inputs and compute both sums in one aggregation to avoid a join on nullable keys.
    combined = host_energy.select(
        *SITE_TYPE_DAY_KEY, coalesce_zero("rated_watts").alias("watts")
    ).unionByName(
        workloads.select(*SITE_TYPE_DAY_KEY, "energy_mwh"), allowMissingColumns=True
    )
    type_totals = combined.groupBy(*SITE_TYPE_DAY_KEY).agg(
        F.sum("watts").alias("watts"), F.sum("energy_mwh").alias("group_mwh")
    )
    groups = _with_type_share(type_totals).join(site_days, SITE_DAY_KEY, "left")
    metered = F.col("it_energy") + F.col("building_energy")
    return (
        null_safe_lookup_join(workloads, groups, SITE_TYPE_DAY_KEY)
        .withColumn("workload_share", try_divide("energy_mwh", "group_mwh"))
        .withColumn(
            "total_mwh", F.col("workload_share") * F.col("type_share") * metered
        )
    )


def _with_type_share(type_totals: DataFrame) -> DataFrame:
    # Window partitions stay small: one row per equipment type rather than per server.
    site_watts = F.sum("watts").over(Window.partitionBy(*SITE_DAY_KEY))
    capacities = type_totals.withColumn(
        "site_watts", when(F.col("datacenter").isNotNull(), site_watts)
    )
    return capacities.withColumn("type_share", try_divide("watts", "site_watts"))
