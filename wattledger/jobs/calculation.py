"""Jobs that run the daily emissions calculation and write its dashboard report tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.days import ALL_DAYS, Days
from wattledger.jobs.power_files import IMPORTED_READINGS_TABLE, read_imported_readings
from wattledger.operators import allocation, discovery, overheads, reports
from wattledger.plans import calculation, collection
from wattledger.session import materialise, scratch_scope, run_concurrently
from wattledger.sources.estate import Estate
from wattledger.sources.store import (
    read_day_partitions,
    replace_days,
    list_partition_days,
)

SERVER_ENERGY_TABLE = "server_energy"
SERVER_ENERGY_SCHEMA = """
    period date, origin string, datacenter string, type string, clustername string,
    servername string, locationname string, avg_watts double, measured_minutes double,
    energy_mwh double"""

WORKLOAD_EMISSIONS_TABLE = "workload_emissions"
WORKLOAD_EMISSIONS_SCHEMA = """
    period date, datacenter string, type string, clustername string, servername string,
    locationname string, vm_name string, energy_mwh double, workload_share double,
    it_overhead_mwh double, building_overhead_mwh double, total_mwh double,
    location_tco2e double, market_tco2e double"""


def calculate_emissions(
    estate: Estate, output: str, days: Days = ALL_DAYS, power_curve: str | None = None
) -> DataFrame:
    """Recompute `days` in the five derived tables and return the workload emissions written.

    Other partitions are unchanged. The job is idempotent: each table depends only on the inputs,
    so a rerun after a failure between two writes gives the same result as one successful run.
    Readings imported into `output` are included along with the estate's own. `power_curve` is the
    path of a saved power curve that overrides the standard one.
    """
    spark, estate = estate.spark, _with_imported_readings(estate, output, days)
    curve = _read_curve(spark, power_curve) if power_curve else None

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return replace_days(df, f"{output}/{name}", days)

    def write_overhead_pools() -> DataFrame:
        return write_table(
            "overhead_pools",
            overheads.overhead_pools(estate["meters"], server_energy, power_shares),
        )

    with scratch_scope(spark):
        server_energy, power_shares, vm_weights = run_concurrently(
            spark,
            lambda: write_table(
                SERVER_ENERGY_TABLE, calculation.server_energy(estate, curve)
            ),
            lambda: write_table(
                "rated_power_split", overheads.rated_power_split(estate["servers"])
            ),
            lambda: materialise(calculation.vm_weights(estate, curve)),
        )
        workload_energy, overhead_pools = run_concurrently(
            spark,
            lambda: write_table(
                "workload_energy",
                allocation.allocate_cluster_energy(server_energy, vm_weights),
            ),
            write_overhead_pools,
        )
    return write_table(
        WORKLOAD_EMISSIONS_TABLE,
        calculation.compute_emissions(estate, workload_energy, overhead_pools),
    )


def calculate_day(
    estate: Estate, output: str, day: date, power_curve: str | None = None
) -> DataFrame:
    """Recompute one day in the five derived tables. This is the scheduled daily job."""
    return calculate_emissions(estate, output, Days.of([day]), power_curve)


def recalibrate_emissions(
    estate: Estate, output: str, power_curve: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Recompute `days` in a table comparing workload results for a saved and the standard curve.

    The five tables of the standard calculation are unchanged.
    """
    spark = estate.spark
    estate = _with_imported_readings(estate, output, days)
    with scratch_scope(spark):
        curve = _read_curve(spark, power_curve)
        emissions = calculation.workload_emissions(estate, curve, keep_standard=True)
        comparison = reports.compare_workloads(emissions)
        return replace_days(comparison, f"{output}/recalibrated_emissions", days)


def read_server_energy(
    spark: SparkSession, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the server energy written by previous runs."""
    return read_day_partitions(
        spark, f"{output}/{SERVER_ENERGY_TABLE}", SERVER_ENERGY_SCHEMA, days
    )


def read_workload_emissions(
    spark: SparkSession, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the workload emissions written by previous runs."""
    return read_day_partitions(
        spark, f"{output}/{WORKLOAD_EMISSIONS_TABLE}", WORKLOAD_EMISSIONS_SCHEMA, days
    )


def publish_footprint_report(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Rebuild the dashboard table for the months that overlap `days`.

    Days already calculated are read from storage, including any restatements. The table is
    partitioned by month and level, so site-level queries never scan server-level rows.
    """
    months = days.whole_months()
    with scratch_scope(estate.spark):
        report = reports.build_footprint_report(
            _read_or_calculate_emissions(estate, output, months)
        )
        return replace_days(
            report, f"{output}/footprint_report", months, "month_start", ["level"]
        )


def publish_service_report(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Rebuild the per-service dashboard table for the months that overlap `days`.

    Like the footprint report, it reuses stored results and is partitioned by month and level.
    """
    months = days.whole_months()
    table_path = f"{output}/service_footprint_report"
    with scratch_scope(estate.spark):
        pages = collection.load_server_pages(estate.during(months))
        emissions, memberships = run_concurrently(
            estate.spark,
            lambda: _read_or_calculate_emissions(estate, output, months),
            lambda: materialise(discovery.extract_service_memberships(pages)),
        )
        report = reports.build_service_footprint_report(emissions, memberships)
        return replace_days(report, table_path, months, "month_start", ["level"])


def _with_imported_readings(estate: Estate, output: str, days: Days) -> Estate:
    estate = estate.during(days)
    if not list_partition_days(estate.spark, f"{output}/{IMPORTED_READINGS_TABLE}"):
        return estate
    imported_readings = read_imported_readings(estate.spark, output, days)
    return estate.with_tables(readings=estate["readings"].union(imported_readings))


def _read_curve(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("type", "upper_bound", "learned_pf")


def _read_or_calculate_emissions(estate: Estate, output: str, days: Days) -> DataFrame:
    missing_days = days.without(
        list_partition_days(estate.spark, f"{output}/{WORKLOAD_EMISSIONS_TABLE}")
    )
    new_emissions = calculation.workload_emissions(
        _with_imported_readings(estate, output, missing_days)
    )
    return new_emissions.unionByName(
        read_workload_emissions(estate.spark, output, days)
    )
