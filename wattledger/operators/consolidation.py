"""Compute host headroom, plan VM consolidation within each cluster and estimate the savings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    when,
)

from wattledger.functions.arithmetic import exceeds_limit, coalesce_zero
from wattledger.functions.power import POWER_CURVE
from wattledger.operators.emissions import get_min_factors_by_country
from wattledger.operators.keys import SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.operators.meters import get_valid_meter_days
from wattledger.operators.relational import first_per_key, lookup_join, anti_join
from wattledger.operators.repacking import POOL_KEY, DEMAND_TO_LIMIT_COLUMNS, repack
from wattledger.session import materialise, materialised

SAVINGS_COLUMNS = (
    "saved_mwh",
    "saved_total_mwh",
    "saved_location_tco2e",
    "saved_market_tco2e",
)

# The lowest step of the power curve defines an idle machine.
IDLE_CPU, IDLE_POWER_FACTOR = POWER_CURVE[0]


def compute_vm_demands(vms_with_load: DataFrame, vm_specs: DataFrame) -> DataFrame:
    """Return each VM's daily busy-core and memory demand, deduplicated to its first host by name.

    Missing or negative demands are treated as unknown and returned as null.
    """

    def null_if_negative(demand: Column) -> Column:
        return when(demand >= 0, demand)

    order_by = ["servername", desc_nulls_last("cpu_cores")]
    placements = first_per_key(vms_with_load, ["period", "vm_name"], order_by)
    return placements.join(vm_specs, "vm_name", "left").select(
        *SERVER_DAY_KEY,
        "vm_name",
        null_if_negative(col("cpu_cores") * col("cpu_util") / 100).alias("core_demand"),
        null_if_negative(col("memory_gb")).alias("memory_demand"),
    )


def with_headroom(
    hosts: DataFrame,
    demands: DataFrame,
    hardware_specs: DataFrame,
    app_instances: DataFrame,
    usable_fraction: float = 0.8,
) -> DataFrame:
    """Add the VM count, total demands, capacity limits and `locked` flag to each host-day.

    Limits are `usable_fraction` of capacity. A host is locked (excluded from consolidation) if a
    limit or demand is unknown, it exceeds a limit, it runs an application directly, or it has no
    VMs and is not known to be idle.
    """
    host_demands = demands.groupBy(*SERVER_DAY_KEY).agg(
        count("*").alias("vm_count"),
        *(F.sum(demand).alias(demand) for demand in DEMAND_TO_LIMIT_COLUMNS),
        bool_or(sum(map(col, DEMAND_TO_LIMIT_COLUMNS)).isNull()).alias("unknown"),
    )
    app_hosts = (
        app_instances.filter(
            "application IS NOT NULL AND is_infrastructure IS NOT TRUE"
        )
        .select("period", col("host").alias("servername"), lit(True).alias("working"))
        .distinct()
    )
    limits = hardware_specs.select(
        "hardware_key",
        (usable_fraction * col("physical_cores")).alias("core_limit"),
        (usable_fraction * col("memory_gb")).alias("memory_limit"),
    )
    # A comparison with an unknown value returns null, which also locks the host.
    limit_violations = [
        coalesce(exceeds_limit(*map(col, pair)), lit(True))
        for pair in DEMAND_TO_LIMIT_COLUMNS.items()
    ]
    is_busy_without_vms = (col("vm_count") == 0) & coalesce(
        col("cpu_util") > IDLE_CPU, lit(True)
    )
    return (
        hosts.join(host_demands, SERVER_DAY_KEY, "left")
        .join(app_hosts, SERVER_DAY_KEY, "left")
        .join(limits, "hardware_key", "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("vm_count", *DEMAND_TO_LIMIT_COLUMNS)
            }
        )
        .withColumn(
            "locked",
            greatest(*limit_violations, is_busy_without_vms, "unknown", "working"),
        )
        .drop("unknown", "working")
    )


def with_idle_energy_savings(
    hosts: DataFrame, meters: DataFrame, factors: DataFrame
) -> DataFrame:
    """Add `SAVINGS_COLUMNS` with the savings from switching off each host for the day.

    Load migrates with the VMs, so a host saves only its idle energy. If the site is metered, the
    total includes building overhead at the site's ratio for that day. Emissions are computed from
    the total using the factors of the host's country.
    """
    site_ratios = get_valid_meter_days(meters).select(
        *SITE_DAY_KEY, (col("metered_mwh") / col("it_energy")).alias("site_ratio")
    )
    national_factors = get_min_factors_by_country(factors).withColumnRenamed(
        "country", "locationname"
    )
    idle_share = IDLE_POWER_FACTOR / greatest("pf", lit(IDLE_POWER_FACTOR))
    idle_mwh = greatest("energy_mwh", lit(0.0)) * idle_share
    total_mwh = idle_mwh * greatest("site_ratio", lit(1.0))
    savings = (idle_mwh, total_mwh, total_mwh * col("loc_m"), total_mwh * col("mar_m"))
    return lookup_join(
        lookup_join(hosts, site_ratios, SITE_DAY_KEY),
        national_factors,
        ["locationname"],
    ).select(
        *hosts.columns,
        *(saving.alias(name) for name, saving in zip(SAVINGS_COLUMNS, savings)),
    )


@materialised
def consolidation_plan(hosts: DataFrame, demands: DataFrame) -> DataFrame:
    """Return one row per day for each clustered host and each of its VMs, with the planned `action`.

    A host is kept or switched off. A VM stays or moves to a `target_host` in the same cluster and
    site, without exceeding that host's limits. Locked hosts and hosts with an unknown site are left
    unchanged, and every cluster keeps at least one host running per site. `SAVINGS_COLUMNS` are
    zero except on the rows of switched-off hosts.
    """
    hosts = materialise(hosts.filter(col("clustername").isNotNull()))
    is_eligible = (~col("locked") & col("datacenter").isNotNull()).eqNullSafe(True)
    eligible_hosts = hosts.filter(is_eligible)
    excluded_hosts = hosts.filter(~is_eligible)
    placements = repack(eligible_hosts, demands)
    occupied_hosts = placements.select("period", col("target_host").alias("servername"))
    empty_hosts = materialise(
        anti_join(
            eligible_hosts.select(*POOL_KEY, "servername"),
            occupied_hosts,
            SERVER_DAY_KEY,
        )
    )
    active_pools = excluded_hosts.select(*POOL_KEY).union(placements.select(*POOL_KEY))
    standby_hosts = first_per_key(
        anti_join(empty_hosts, active_pools, POOL_KEY), POOL_KEY, ["servername"]
    )
    shutdown_hosts = anti_join(empty_hosts, standby_hosts, SERVER_DAY_KEY).select(
        *SERVER_DAY_KEY, lit(True).alias("off")
    )

    current_host = col("servername")
    vm_actions = (
        demands.join(
            excluded_hosts.select(*POOL_KEY, "servername", "locked"), SERVER_DAY_KEY
        )
        .withColumn("target_host", current_host)
        .unionByName(
            placements.withColumn("locked", lit(False)), allowMissingColumns=True
        )
        .withColumn(
            "action", when(col("target_host") == current_host, "stay").otherwise("move")
        )
    )
    return (
        hosts.join(shutdown_hosts, SERVER_DAY_KEY, "left")
        .withColumn("action", when(col("off"), "switch_off").otherwise("keep"))
        .unionByName(vm_actions, allowMissingColumns=True)
        .select(
            *POOL_KEY,
            "servername",
            "vm_name",
            "action",
            "target_host",
            "locked",
            *(column for pair in DEMAND_TO_LIMIT_COLUMNS.items() for column in pair),
            "energy_mwh",
            *(
                when(col("off"), col(name)).otherwise(0.0).alias(name)
                for name in SAVINGS_COLUMNS
            ),
        )
    )


def consolidation_savings(plan: DataFrame) -> DataFrame:
    """Aggregate a consolidation plan by day, site and cluster."""
    action = col("action")
    return plan.groupBy(*POOL_KEY).agg(
        count_if(col("vm_name").isNull()).alias("hosts_before"),
        count_if(action == "keep").alias("hosts_after"),
        count("vm_name").alias("vm_count"),
        count_if(action == "move").alias("moved_vms"),
        *(F.sum(name).alias(name) for name in ("energy_mwh", *SAVINGS_COLUMNS)),
    )
