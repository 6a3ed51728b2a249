"""Detection of VM migrations and of the groups of hosts they connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag

from wattledger.operators.graph import connected_components
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join


def detect_vm_migrations(vms: DataFrame, servers: DataFrame) -> DataFrame:
    """Return one row per VM and day on which its host differs from the VM's previous snapshot."""
    vm_window = Window.partitionBy("vm_name").orderBy("period")
    migrations = (
        vms.dropna(subset=["vm_name", "servername"])
        .groupBy("vm_name", "period")
        .agg(F.min("servername").alias("to_host"))
        .withColumns(
            {
                "previous_period": lag("period").over(vm_window),
                "from_host": lag("to_host").over(vm_window),
            }
        )
        .filter(col("from_host") != col("to_host"))
    )
    host_locations = servers.groupBy(*SERVER_DAY_KEY).agg(
        F.min("clustername"), F.min("datacenter")
    )
    for date_column, side in (("previous_period", "from"), ("period", "to")):
        location_lookup = host_locations.toDF(
            date_column, f"{side}_host", f"{side}_cluster", f"{side}_site"
        )
        migrations = lookup_join(
            migrations, location_lookup, [date_column, f"{side}_host"]
        )
    return migrations.select(
        "vm_name",
        "period",
        "previous_period",
        *(
            f"{side}_{level}"
            for level in ("host", "cluster", "site")
            for side in ("from", "to")
        ),
    )


def find_migration_domains(vms: DataFrame, servers: DataFrame) -> DataFrame:
    """Assign each host to a migration domain: the hosts it shares VMs with, directly or transitively."""
    placements = vms.select("vm_name", "servername").dropna().distinct()
    # Linking all of a VM's hosts to one anchor host connects them without generating every pair.
    anchor_hosts = placements.groupBy("vm_name").agg(
        F.min("servername").alias("anchor")
    )
    edges = lookup_join(placements, anchor_hosts, ["vm_name"]).select(
        "servername", "anchor"
    )
    host_components = (
        vms.select("servername")
        .dropna()
        .distinct()
        .join(
            connected_components(edges).toDF("servername", "component"),
            "servername",
            "left",
        )
        .select("servername", coalesce("component", "servername").alias("component"))
    )
    cluster_memberships = (
        servers.select("servername", "clustername").dropna().distinct()
    )
    cluster_counts = (
        host_components.join(cluster_memberships, "servername", "left")
        .groupBy("component")
        .agg(count_distinct("clustername").alias("cluster_count"))
    )
    domains = host_components.groupBy("component").agg(
        F.min("servername").alias("domain_name"), count("*").alias("host_count")
    )
    domain_stats = domains.join(cluster_counts, "component")
    return lookup_join(host_components, domain_stats, ["component"]).drop("component")
