"""Queries for workload placement, inventory history and VM consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import consolidation, hosts, migrations
from wattledger.plans import attribution
from wattledger.plans import consolidation as plan
from wattledger.session import materialise
from wattledger.sources.estate import Estate


def estate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mapping between hardware, hosts, VMs and application instances."""
    estate = Estate(spark, data_dir)
    rated_hosts_df = materialise(attribution.rated_hosts(estate))
    return hosts.estate_map(
        rated_hosts_df, estate["hardware"], estate["vms"], estate["app_instances"]
    )


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's site, cluster, type and rating with validity ranges (SCD Type 2)."""
    estate = Estate(spark, data_dir)
    return hosts.build_inventory_history(
        attribution.rated_hosts(estate), estate["servers"]
    )


def vm_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VM migrations between hosts, with the source and destination cluster and site."""
    estate = Estate(spark, data_dir)
    return migrations.detect_vm_migrations(estate["vms"], estate["servers"])


def migration_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of hosts connected by VM migrations, with their declared cluster counts."""
    estate = Estate(spark, data_dir)
    return migrations.find_migration_domains(estate["vms"], estate["servers"])


def host_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's daily core and memory demand, its limits and its `locked` flag."""
    return plan.build_host_headroom(Estate(spark, data_dir)).select(
        "period",
        "servername",
        "clustername",
        "vm_count",
        "core_demand",
        "core_limit",
        "memory_demand",
        "memory_limit",
        "locked",
    )


def vm_consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan daily VM migrations and host shutdowns, with their energy and emissions savings."""
    return plan.build_consolidation_plan(Estate(spark, data_dir))


def consolidation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the consolidation plan's hosts, migrations and savings by day, site and cluster."""
    return consolidation.consolidation_savings(vm_consolidation_plan(spark, data_dir))
