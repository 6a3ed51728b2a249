"""Estate inventory: hardware, hosts, VMs and their daily change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    desc,
    desc_nulls_last,
    row_number,
)

from wattledger.operators.keys import MACHINE_DAY_KEY, SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.operators.relational import join_one_to_many, first_per_key

# Deduplication keeps the inventory row with the highest watts per server-day. Ties are broken by
# these columns in ascending order.
TIE_BREAKERS = ("hardware_key", "datacenter", "locationname", "type", "clustername")

# A change in any of these columns starts a new validity range in a server's history.
TRACKED_COLUMNS = ("datacenter", "clustername", "type", "rated_watts")


def deduplicate_hosts(servers: DataFrame) -> DataFrame:
    """Deduplicate the inventory to one row per server-day, dropping rows with no server name."""
    sort_order = [desc_nulls_last("watts"), *map(asc_nulls_last, TIE_BREAKERS)]
    return first_per_key(
        servers.filter(col("servername").isNotNull()), SERVER_DAY_KEY, sort_order
    )


def join_rated_power(servers: DataFrame, hardware: DataFrame) -> DataFrame:
    """Add `model` and `rated_watts` from the hardware register, falling back to nameplate watts."""
    return servers.join(hardware, "hardware_key", "left").select(
        *servers.columns, "model", coalesce("max_watts", "watts").alias("rated_watts")
    )


def build_rated_hosts(servers: DataFrame, hardware: DataFrame) -> DataFrame:
    """Return one row per host-day, with its model and rated power.

    Deduplication runs last so that a downstream join on day and server can reuse its partitioning
    and avoid another shuffle.
    """
    return deduplicate_hosts(join_rated_power(servers, hardware)).select(
        *SERVER_DAY_KEY,
        "datacenter",
        "locationname",
        "type",
        "clustername",
        "hardware_key",
        "model",
        "rated_watts",
    )


def resolve_site_countries(hosts: DataFrame) -> DataFrame:
    """Return the most frequent host `country` per site-day, breaking ties alphabetically."""
    host_countries = hosts.select(
        *SITE_DAY_KEY, col("locationname").alias("country")
    ).dropna()
    country_counts = host_countries.groupBy(*host_countries.columns).count()
    return first_per_key(country_counts, SITE_DAY_KEY, [desc("count"), "country"]).drop(
        "count"
    )


def estate_map(
    hosts: DataFrame, hardware: DataFrame, vms: DataFrame, app_instances: DataFrame
) -> DataFrame:
    """Build the daily mapping of hardware to hosts, hosts to VMs and machines to application instances.

    A machine is a host or a VM. Machines with no instances and unused hardware keep one row each.
    """
    physical_hosts = hosts.select("period", "hardware_key", "model", "servername")
    vm_placements = vms.select(*SERVER_DAY_KEY, "vm_name").dropna().distinct()
    machines = (
        vm_placements.join(physical_hosts, SERVER_DAY_KEY)
        .unionByName(physical_hosts, allowMissingColumns=True)
        .withColumn("host", coalesce("vm_name", "servername"))
    )
    instances = app_instances.select(
        "period", "host", "application", "instance_id"
    ).distinct()
    machine_instances = join_one_to_many(machines, instances, MACHINE_DAY_KEY).select(
        *physical_hosts.columns, "vm_name", "application", "instance_id"
    )
    unused_hardware = hardware.join(
        physical_hosts.select("hardware_key").distinct(), "hardware_key", "left_anti"
    )
    return machine_instances.unionByName(
        unused_hardware.select("hardware_key", "model"), allowMissingColumns=True
    )


def build_inventory_history(hosts: DataFrame, servers: DataFrame) -> DataFrame:
    """Collapse consecutive host-days with unchanged tracked columns into SCD Type 2 validity ranges.

    A range is current if it ends on the latest snapshot date in `servers`.
    """
    version_window = Window.partitionBy("servername", *TRACKED_COLUMNS).orderBy(
        "period"
    )
    latest_snapshot = servers.agg(F.max("period")).scalar()
    return (
        # Gaps and islands: date minus row number is constant within a run of consecutive days.
        hosts.withColumn("run", date_sub("period", row_number().over(version_window)))
        .groupBy("servername", *TRACKED_COLUMNS, "run")
        .agg(F.min("period").alias("valid_from"), F.max("period").alias("valid_to"))
        .select("servername", "valid_from", "valid_to", *TRACKED_COLUMNS)
        .withColumn("is_current", col("valid_to") == latest_snapshot)
    )
