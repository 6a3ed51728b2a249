"""Adjust bottom-up energy estimates to match metered totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    create_map,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    transform,
    transform_values,
    zip_with,
)

from wattledger.functions.arithmetic import array_sum, coalesce_zero
from wattledger.functions.power import daily_mwh
from wattledger.functions.times import month_start
from wattledger.operators.energy import is_actual
from wattledger.operators.keys import SERVER_DAY_KEY, SITE_DAY_KEY, SITE_TYPE_DAY_KEY
from wattledger.operators.meters import (
    extract_declared_fractions,
    aggregate_daily_meters,
)
from wattledger.operators.relational import lookup_join


def balance_energy_by_type(
    host_energy: DataFrame,
    meters: DataFrame,
    sites: DataFrame,
    num_iterations: int = 20,
) -> DataFrame:
    """Fit energy per site, day and type to both the daily meters and the declared fractions.

    Uses iterative proportional fitting (IPF). Each site-month is a matrix of at most 31 days by the
    site's declared types, so all iterations run within one row, with no shuffle between them.
    """
    energy_by_type = (
        host_energy.groupBy(*SITE_TYPE_DAY_KEY)
        .agg(F.sum("energy_mwh").alias("mwh"))
        .join(aggregate_daily_meters(meters), SITE_DAY_KEY)
        .join(extract_declared_fractions(sites), ["datacenter", "type"])
        .filter((col("mwh") > 0) & (col("it_energy") > 0) & (col("fraction") > 0))
    )
    monthly_matrices = (
        energy_by_type.groupBy(*SITE_DAY_KEY, "it_energy")
        .agg(
            map_from_entries(collect_list(struct("type", "mwh"))).alias("cells"),
            collect_list(struct("type", "fraction")).alias("fractions"),
        )
        .groupBy("datacenter", month_start("period"))
        .agg(
            collect_list(struct("period", "it_energy", "cells")).alias("day"),
            map_from_entries(array_distinct(flatten(collect_list("fractions")))).alias(
                "fractions"
            ),
        )
    )
    fitted = aggregate(
        array_repeat(lit(0), num_iterations),
        col("day.cells"),
        lambda matrix, _: _run_ipf_iteration(matrix),
    )
    return (
        monthly_matrices.select(
            "datacenter", inline(arrays_zip("day", fitted.alias("fitted")))
        )
        .select("*", explode("day.cells").alias("type", "bottom_up_mwh"))
        .select(
            "day.period",
            "datacenter",
            "type",
            "bottom_up_mwh",
            element_at("fitted", col("type")).alias("balanced_mwh"),
        )
    )


def _run_ipf_iteration(matrix: Column) -> Column:
    """Scale each type to its declared fraction, then each day to its metered total.

    The second step cancels any factor common to all types, so the first can target the fractions
    directly instead of the corresponding share of the month's energy.
    """

    def add_to_totals(totals: Column, cells: Column) -> Column:
        return map_zip_with(
            totals,
            cells,
            lambda _, left, right: coalesce_zero(left) + coalesce_zero(right),
        )

    def scale_to_fractions(totals: Column) -> Column:
        def scale_cell(type_name: Column, mwh: Column) -> Column:
            return (
                mwh * element_at("fractions", type_name) / element_at(totals, type_name)
            )

        return transform(matrix, lambda cells: transform_values(cells, scale_cell))

    def scale_to_meter(cells: Column, metered_mwh: Column) -> Column:
        total = array_sum(map_values(cells))
        return transform_values(cells, lambda _, mwh: mwh * metered_mwh / total)

    empty_totals = create_map().cast("map<string,double>")
    return zip_with(
        aggregate(matrix, empty_totals, add_to_totals, scale_to_fractions),
        "day.it_energy",
        scale_to_meter,
    )


def allocate_capped_gap(host_energy: DataFrame, gaps: DataFrame) -> DataFrame:
    """Allocate each positive data gap to the site's rated hosts, capped at their rated power.

    All hosts in a site-day are scaled by a common factor until they reach their cap. Energy in
    excess of the caps is reported as `unplaced_mwh`.
    """
    hosts = host_energy.filter(~is_actual() & (col("energy_mwh") > 0)).select(
        *SERVER_DAY_KEY,
        "datacenter",
        "energy_mwh",
        daily_mwh(col("rated_watts")).alias("cap_mwh"),
    )
    # Hosts reach their cap in tiers, one per power curve step, so window partitions stay small.
    tiers = hosts.groupBy(
        *SITE_DAY_KEY, (col("cap_mwh") / col("energy_mwh")).alias("limit")
    ).agg(
        F.sum("energy_mwh").alias("mwh"),
        F.sum(col("cap_mwh") - col("energy_mwh")).alias("room"),
    )
    tier_window = Window.partitionBy(*SITE_DAY_KEY).orderBy("limit")
    lower_tier_headroom = coalesce_zero(
        F.sum("room").over(tier_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_mwh = F.sum("mwh").over(
        tier_window.rowsBetween(0, Window.unboundedFollowing)
    )
    # Assuming that only the lower tiers are capped gives a lower bound on the required growth.
    # The bound is exact for one tier, so the maximum over all tiers is the solution.
    growth = (col("gap_mwh") - col("filled_below")) / col("still_growing")
    scale_factors = (
        tiers.withColumns(
            {"filled_below": lower_tier_headroom, "still_growing": uncapped_mwh}
        )
        .join(gaps.filter(col("gap_mwh") > 0), SITE_DAY_KEY)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            (1 + F.max(growth)).alias("factor"),
            greatest(F.max("gap_mwh") - F.sum("room"), lit(0.0)).alias("unplaced_mwh"),
        )
    )
    adjusted_mwh = least("cap_mwh", col("factor") * col("energy_mwh"))
    return lookup_join(hosts, scale_factors, SITE_DAY_KEY, "inner").select(
        *hosts.columns, adjusted_mwh.alias("adjusted_mwh"), "unplaced_mwh"
    )
