"""Top-down site queries for meters, data gaps and emission factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import balancing, emissions, meters, telemetry
from wattledger.plans import attribution
from wattledger.session import materialise
from wattledger.sources.estate import Estate


def site_data_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metered IT energy not accounted for by hosts, per site and day."""
    estate = Estate(spark, data_dir)
    return meters.compute_data_gap(estate["meters"], attribution.host_energy(estate))


def gap_by_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each data gap to equipment types using the site's declared fractions."""
    sites_df = Estate(spark, data_dir)["sites"]
    return meters.split_gap_by_fractions(site_data_gap(spark, data_dir), sites_df)


def balanced_type_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit energy by equipment type to both the daily meter totals and the declared fractions."""
    estate = Estate(spark, data_dir)
    host_energy_df = attribution.host_energy(estate)
    return balancing.balance_energy_by_type(
        host_energy_df, estate["meters"], estate["sites"]
    )


def capped_gap_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each data gap to unmeasured hosts, capped at their rated power."""
    estate = Estate(spark, data_dir)
    host_energy_df = materialise(attribution.host_energy(estate))
    return balancing.allocate_capped_gap(
        host_energy_df, meters.compute_data_gap(estate["meters"], host_energy_df)
    )


def location_factor_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the location-based emission factor and its source for each metered site-day."""
    estate = Estate(spark, data_dir)
    site_days_df = meters.aggregate_daily_meters(estate["meters"])
    return emissions.resolve_location_factor(
        site_days_df, estate["sites"], estate["factors"]
    )


def market_factor_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the market-based emission factor and its instrument for each metered site-day."""
    estate = Estate(spark, data_dir)
    return emissions.resolve_market_factor(
        meters.aggregate_daily_meters(estate["meters"]), estate["sites"]
    )


def scope2_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly Scope 2 statement by country, including energy with no emission factor."""
    estate = Estate(spark, data_dir)
    site_days_df = meters.aggregate_daily_meters(estate["meters"])
    return emissions.build_scope2_statement(
        attribution.with_site_factors(estate, site_days_df)
    )


def unmetered_site_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate energy and emissions for unmetered site-days, which the Scope 2 statement omits."""
    return attribution.unmetered_site_emissions(Estate(spark, data_dir))


def site_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ratio of total to IT energy (PUE), daily and over the trailing week."""
    return meters.compute_efficiency_trend(Estate(spark, data_dir)["meters"])


def site_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily peak measured power and the rating of the contributing servers."""
    estate = Estate(spark, data_dir)
    return telemetry.compute_site_peak_demand(
        estate["readings"], attribution.rated_hosts(estate)
    )
