"""Roll-ups and rankings of the calculated energy and emissions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    grouping_id,
    lag,
    least,
    lit,
    map_from_arrays,
    struct,
    trunc,
    try_divide,
    when,
)

from wattledger.functions.arithmetic import sum_where, snap_to_zero
from wattledger.functions.power import POWER_CURVE
from wattledger.functions.times import month_start, utc_day, week_start
from wattledger.operators.energy import is_actual
from wattledger.operators.relational import lookup_join, top_n_per_key
from wattledger.operators.utilisation import filter_valid_samples
from wattledger.operators.variants import STANDARD_PREFIX

FOOTPRINT_COLUMNS = ("total_mwh", "location_tco2e", "market_tco2e")

# Maps each dashboard roll-up level below the estate to the grouping column it adds.
LOCATION_LEVELS = {
    "site": "datacenter",
    "cluster": "clustername",
    "server": "servername",
}

# A machine counts as idle when its CPU load is within the lowest step of the power curve.
IDLE_CPU_THRESHOLD = POWER_CURVE[0][0]


def build_footprint_report(
    emissions: DataFrame, levels: Mapping[str, str] = LOCATION_LEVELS
) -> DataFrame:
    """Compute monthly totals for the estate and for each of the `levels` below it.

    `level` distinguishes a subtotal from a row whose site or cluster is null in the data.
    """
    level_columns = list(levels.values())
    measures = ["workload_rows", "energy_mwh", *FOOTPRINT_COLUMNS]
    # Pre-aggregate at the finest grain to avoid replicating every workload-day per grouping set.
    pre_aggregated = emissions.groupBy(
        month_start("period").alias("month_start"), *level_columns
    ).agg(
        F.count("*").alias("workload_rows"),
        *_sum_columns("energy_mwh", *FOOTPRINT_COLUMNS),
    )
    report = _roll_up_levels(
        pre_aggregated, "estate", ["month_start"], levels, _sum_columns(*measures)
    )
    return report.select("month_start", "level", *level_columns, *measures)


def build_service_footprint_report(
    emissions: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute monthly totals per service, with breakdowns by site, cluster and server.

    A VM's footprint is split equally among its services on that day. Everything else is assigned
    to the null service, so each level sums to the estate total.
    """
    vm_day_key = ["period", "vm_name"]
    service_month_key = ["month_start", "service"]
    location_columns = list(LOCATION_LEVELS.values())
    measures = ["energy_mwh", *FOOTPRINT_COLUMNS]
    service_counts = memberships.groupBy(*vm_day_key).agg(F.count("*").alias("sharers"))
    vm_services = lookup_join(memberships, service_counts, vm_day_key)
    vm_emissions = emissions.filter(col("vm_name").isNotNull()).join(
        vm_services, vm_day_key, "left"
    )
    # Hosts without VMs bypass the join to avoid skew on the null join key.
    all_emissions = vm_emissions.unionByName(
        emissions.filter("vm_name IS NULL"), allowMissingColumns=True
    )
    # A day-of-month bitmask lets every level count distinct days without keeping a row per day.
    day_bit = expr("shiftleft(1L, dayofmonth(period))")
    pre_aggregated = (
        all_emissions.withColumn("month_start", month_start("period"))
        .groupBy(*service_month_key, *location_columns, "vm_name")
        .agg(
            bit_or(day_bit).alias("days"),
            *(F.sum(col(m) / coalesce("sharers", lit(1))).alias(m) for m in measures),
        )
    )
    aggregations = [
        bit_count(bit_or("days")).cast("long").alias("day_count"),
        count_distinct("vm_name").alias("vm_count"),
        *(snap_to_zero(F.sum(name)).alias(name) for name in measures),
    ]
    return _roll_up_levels(
        pre_aggregated, "service", service_month_key, LOCATION_LEVELS, aggregations
    ).select(
        "month_start",
        "level",
        "service",
        *location_columns,
        "day_count",
        "vm_count",
        *measures,
    )


def compare_workloads(emissions: DataFrame) -> DataFrame:
    """Sum each workload's daily measures alongside their `standard_` counterparts."""
    key = ["period", "datacenter", "servername", "vm_name"]
    measures = ["energy_mwh", *FOOTPRINT_COLUMNS]
    all_measures = [*measures, *(STANDARD_PREFIX + name for name in measures)]
    return emissions.groupBy(*key).agg(
        *(snap_to_zero(F.sum(name)).alias(name) for name in all_measures)
    )


def roll_up_energy(host_energy: DataFrame) -> DataFrame:
    """Roll up energy by day, week and year, per server and for the estate (null `servername`)."""
    period_starts = {
        "day": col("period"),
        "week": week_start("period"),
        "year": trunc("period", "year"),
    }
    grains = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    period_key = ["grain", "period_start"]
    return (
        host_energy.select("*", explode(grains).alias(*period_key))
        .groupingSets(
            [period_key, [*period_key, "servername"]], *period_key, "servername"
        )
        .agg(
            F.count("*").alias("host_days"),
            *_sum_columns("energy_mwh"),
            sum_where(is_actual(), "energy_mwh").alias("measured_mwh"),
        )
    )


def find_idle_servers(
    cpu_samples: DataFrame,
    host_energy: DataFrame,
    min_samples: int = 100,
    min_idle_percent: int = 95,
) -> DataFrame:
    """Return host-months with at least `min_idle_percent` percent idle samples, and their energy."""
    idle_hosts = (
        filter_valid_samples(cpu_samples)
        .groupBy(month_start(utc_day("ts")).alias("month_start"), "servername")
        .agg(
            F.count("*").alias("sample_count"),
            avg("cpu_util").alias("mean_cpu"),
            count_if(col("cpu_util") <= IDLE_CPU_THRESHOLD).alias("idle_count"),
        )
        .filter(col("sample_count") >= min_samples)
        .filter(col("idle_count") * 100 >= col("sample_count") * min_idle_percent)
        .drop("idle_count")
    )
    monthly_energy = host_energy.groupBy(
        month_start("period").alias("month_start"), "servername"
    ).agg(
        F.count("*").alias("host_days"),
        count_if(is_actual()).alias("measured_days"),
        *_sum_columns("energy_mwh"),
    )
    return idle_hosts.join(monthly_energy, ["month_start", "servername"])


def service_emissions(
    workload_emissions: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Split each VM's footprint equally among its services and sum it per service and day."""
    vm_day_key = ["period", "vm_name"]
    footprints = workload_emissions.groupBy(*vm_day_key).agg(
        *_sum_columns(*FOOTPRINT_COLUMNS)
    )
    service_counts = memberships.groupBy(*vm_day_key).agg(F.count("*").alias("sharers"))
    return (
        lookup_join(
            memberships,
            footprints.join(service_counts, vm_day_key),
            vm_day_key,
            "inner",
        )
        .groupBy("period", "service")
        .agg(
            F.count("*").alias("vm_count"),
            *(
                F.sum(col(name) / col("sharers")).alias(name)
                for name in FOOTPRINT_COLUMNS
            ),
        )
    )


def rank_applications_by_emissions(
    application_footprint: DataFrame, count: int = 20
) -> DataFrame:
    """Return each month's top `count` applications by location-based emissions, with their share."""
    key = ["month_start", "application"]
    measures = ["site_count", "total_mwh", "location_tco2e"]
    monthly = (
        _filter_attributed_emissions(application_footprint)
        .groupBy(month_start("period").alias("month_start"), "application")
        .agg(
            count_distinct("datacenter").alias("site_count"),
            *_sum_columns("total_mwh", "location_tco2e"),
        )
    )
    # Add the monthly total as a null-application row that ranks first, so one pass is enough.
    with_totals = monthly.groupingSets([key, ["month_start"]], *key).agg(
        *_sum_columns(*measures)
    )
    is_total = col("application").isNull()
    # Round so that floating-point summation order cannot break ties between equal emissions.
    order_by = [is_total.desc(), F.round("location_tco2e", 9).desc(), "application"]
    month_total = F.max(when(is_total, col("location_tco2e"))).over(
        Window.partitionBy("month_start")
    )
    return (
        top_n_per_key(with_totals, ["month_start"], order_by, count + 1)
        .select(
            "month_start",
            (col("position") - 1).alias("position"),
            "application",
            *measures,
            try_divide("location_tco2e", month_total).alias("month_share"),
        )
        .filter(~is_total)
    )


def compute_emission_changes(application_footprint: DataFrame) -> DataFrame:
    """Decompose each application's week-on-week emission ratio into energy and carbon intensity.

    Weeks are compared by their daily means, so that partial weeks remain comparable.
    """
    day_count = count_distinct("period")
    weekly = (
        _filter_attributed_emissions(application_footprint)
        .groupBy(week_start("period").alias("week_start"), "application")
        .agg(
            day_count.alias("day_count"),
            (F.sum("total_mwh") / day_count).alias("daily_mwh"),
            (F.sum("location_tco2e") / day_count).alias("daily_tco2e"),
        )
    )
    window = Window.partitionBy("application").orderBy("week_start")
    is_comparable = (datediff("week_start", "before.week_start") == 7) & (
        least("daily_mwh", "daily_tco2e", "before.daily_mwh", "before.daily_tco2e") > 0
    )

    def ratio(name: str) -> Column:
        return when(is_comparable, col(name) / col("before")[name])

    return (
        weekly.withColumn(
            "before", lag(struct("week_start", "daily_mwh", "daily_tco2e")).over(window)
        )
        .withColumns(
            {"energy_ratio": ratio("daily_mwh"), "emission_ratio": ratio("daily_tco2e")}
        )
        .withColumn("intensity_ratio", try_divide("emission_ratio", "energy_ratio"))
        .drop("before")
    )


def _roll_up_levels(
    df: DataFrame,
    top_level: str,
    keys: list[str],
    levels: Mapping[str, str],
    aggregations: list[Column],
) -> DataFrame:
    """Aggregate by `keys`, then by one additional grouping column for each of the `levels`.

    The `level` column names each grouping set, using `top_level` for `keys` alone.
    """
    level_columns = list(levels.values())
    grouping_sets = [
        [*keys, *level_columns[:depth]] for depth in range(len(level_columns) + 1)
    ]
    level = lit([top_level, *levels])[len(level_columns) - bit_count(grouping_id())]
    return df.groupingSets(grouping_sets, *keys, *level_columns).agg(
        level.alias("level"), *aggregations
    )


def _filter_attributed_emissions(application_footprint: DataFrame) -> DataFrame:
    return application_footprint.filter(
        col("application").isNotNull() & col("location_tco2e").isNotNull()
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
