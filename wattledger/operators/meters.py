"""Top-down metered site energy and its reconciliation with bottom-up estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    inline,
    try_divide,
    unix_date,
    when,
)

from wattledger.functions.arithmetic import coalesce_zero, snap_to_zero
from wattledger.functions.times import month_start
from wattledger.operators.keys import SITE_DAY_KEY
from wattledger.operators.relational import lookup_join
from wattledger.session import materialise


def aggregate_daily_meters(meters: DataFrame) -> DataFrame:
    """Average the IT and building meter readings per site-day, dropping rows with no site."""
    return (
        meters.filter(col("datacenter").isNotNull())
        .groupBy(*SITE_DAY_KEY)
        .agg(
            avg("it_energy").alias("it_energy"),
            avg("building_energy").alias("building_energy"),
        )
    )


def get_valid_meter_days(meters: DataFrame) -> DataFrame:
    """Return site-days with positive IT energy and a building reading, adding `metered_mwh`."""
    return (
        aggregate_daily_meters(meters)
        .filter((col("it_energy") > 0) & col("building_energy").isNotNull())
        .withColumn("metered_mwh", col("it_energy") + col("building_energy"))
    )


def compute_data_gap(meters: DataFrame, host_energy: DataFrame) -> DataFrame:
    """Compute IT energy minus total host energy per metered site-day. The gap may be negative."""
    site_totals = host_energy.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("host_count"), F.sum("energy_mwh").alias("bottom_up_mwh")
    )
    return (
        aggregate_daily_meters(meters)
        .join(site_totals, SITE_DAY_KEY, "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("host_count", "bottom_up_mwh")}
        )
        .withColumn("gap_mwh", snap_to_zero(col("it_energy") - col("bottom_up_mwh")))
        .withColumn("gap_share", try_divide("gap_mwh", "it_energy"))
    )


def estimate_unmetered_energy(meters: DataFrame, host_energy: DataFrame) -> DataFrame:
    """Impute the energy of site-days that have hosts but no meter reading.

    Host energy is scaled by `uplift`, that month's ratio of metered to host energy. The ratio comes
    from the same site if it has a valid day (`basis` 'site'), otherwise from all sites ('estate').
    """
    bottom_up = col("bottom_up_mwh")
    metered = col("it_energy") + col("building_energy")
    site_days = materialise(
        host_energy.filter(col("datacenter").isNotNull())
        .groupBy(*SITE_DAY_KEY)
        .agg(F.sum("energy_mwh").alias("bottom_up_mwh"))
        .join(aggregate_daily_meters(meters), SITE_DAY_KEY, "left")
        .withColumn("month_start", month_start("period"))
    )
    valid_days = site_days.filter(
        metered.isNotNull() & (col("it_energy") > 0) & (bottom_up > 0)
    )
    keys_by_basis = {"site": ["month_start", "datacenter"], "estate": ["month_start"]}
    unmetered = site_days.filter(coalesce("it_energy", "building_energy").isNull())
    for basis, keys in keys_by_basis.items():
        uplifts = valid_days.groupBy(*keys).agg(
            (F.sum(metered) / F.sum(bottom_up)).alias(basis)
        )
        unmetered = lookup_join(unmetered, uplifts, keys)
    return unmetered.select(
        *SITE_DAY_KEY,
        bottom_up,
        coalesce(
            *(when(col(basis).isNotNull(), basis) for basis in keys_by_basis)
        ).alias("basis"),
        coalesce(*keys_by_basis).alias("uplift"),
        (bottom_up * coalesce(*keys_by_basis)).alias("estimated_mwh"),
    )


def extract_declared_fractions(sites: DataFrame) -> DataFrame:
    """Return the declared `fraction` of IT energy per site and equipment type."""
    return (
        sites.select("datacenter", inline("fractions"))
        .filter(col("type").isNotNull())
        .groupBy("datacenter", "type")
        .agg(F.sum("fraction").alias("fraction"))
    )


def split_gap_by_fractions(data_gap: DataFrame, sites: DataFrame) -> DataFrame:
    """Allocate each data gap to equipment types by the site's declared fractions, without normalising."""
    return data_gap.join(extract_declared_fractions(sites), "datacenter").select(
        *SITE_DAY_KEY,
        "type",
        "fraction",
        (col("gap_mwh") * col("fraction")).alias("type_gap_mwh"),
    )


def compute_efficiency_trend(meters: DataFrame) -> DataFrame:
    """Compute each site's ratio of total to IT energy (PUE), daily and over a rolling seven calendar days."""
    week_window = (
        Window.partitionBy("datacenter").orderBy("day_number").rangeBetween(-6, 0)
    )
    return (
        get_valid_meter_days(meters)
        .withColumn("day_number", unix_date("period"))
        .select(
            *SITE_DAY_KEY,
            (col("metered_mwh") / col("it_energy")).alias("daily_ratio"),
            count("*").over(week_window).alias("days_in_week"),
            (
                F.sum("metered_mwh").over(week_window)
                / F.sum("it_energy").over(week_window)
            ).alias("week_ratio"),
        )
    )
