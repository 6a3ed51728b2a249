"""Resolve Scope 2 emission factors using the GHG Protocol hierarchies and apply them to energy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
    when,
)

from wattledger.functions.arithmetic import coalesce_zero, sum_where
from wattledger.functions.times import month_start
from wattledger.operators.relational import lookup_join
from wattledger.operators.variants import get_variant_prefixes

# Sources of site-specific factors, from highest to lowest priority.
LOCATION_SOURCES = ("regional",)
MARKET_SOURCES = (
    "certificate",
    "contract",
    "supplier",
    "residual_mix",
    "grid_average",
    "international",
)


def with_emissions(df: DataFrame) -> DataFrame:
    """Compute emissions from `total_mwh` and the `loc_m` and `mar_m` factors, then drop the factors."""
    return df.withColumns(
        {
            prefix + name: col(factor_col) * col(f"{prefix}total_mwh")
            for prefix in get_variant_prefixes(df, "total_mwh")
            for name, factor_col in (
                ("location_tco2e", "loc_m"),
                ("market_tco2e", "mar_m"),
            )
        }
    ).drop("loc_m", "mar_m")


def compute_national_emissions(
    allocated_energy: DataFrame, factors: DataFrame
) -> DataFrame:
    """Replace `country` with emissions computed from its factors, or null if it has none."""
    output_columns = [
        column for column in allocated_energy.columns if column != "country"
    ]
    energy_with_factors = allocated_energy.join(factors, "country", "left")
    return with_emissions(energy_with_factors.select(*output_columns, "loc_m", "mar_m"))


def get_min_factors_by_country(factors: DataFrame) -> DataFrame:
    """Return the minimum `loc_m` and minimum `mar_m` for each `country`."""
    return factors.groupBy("country").agg(
        *(F.min(name).alias(name) for name in ("loc_m", "mar_m"))
    )


def resolve_emission_factors(
    site_days: DataFrame, sites: DataFrame, factors: DataFrame
) -> DataFrame:
    """Add the site's `country` and the applicable `loc_m` and `mar_m` factors to each site-day."""
    return site_days.join(
        _with_national_factor(sites, factors), "datacenter", "left"
    ).select(
        *site_days.columns,
        "country",
        _choose_location_factor()["factor"].alias("loc_m"),
        _choose_best_candidate(MARKET_SOURCES)["factor"].alias("mar_m"),
    )


def resolve_location_factor(
    site_days: DataFrame, sites: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return each site-day's location-based factor and source, preferring regional to national."""
    return _select_factor_with_source(
        site_days, _with_national_factor(sites, factors), _choose_location_factor()
    )


def resolve_market_factor(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each site-day's market-based factor and source, from the top-ranked valid instrument."""
    return _select_factor_with_source(
        site_days, sites, _choose_best_candidate(MARKET_SOURCES)
    )


def build_scope2_statement(site_days: DataFrame) -> DataFrame:
    """Aggregate metered energy, emissions and energy without a factor by month and country."""
    energy = coalesce_zero("it_energy") + coalesce_zero("building_energy")
    location_factor = col("loc_m")
    market_factor = col("mar_m")
    return site_days.groupBy(month_start("period").alias("month_start"), "country").agg(
        count("*").alias("site_days"),
        F.sum(energy).alias("metered_mwh"),
        coalesce_zero(F.sum(energy * location_factor)).alias("location_tco2e"),
        coalesce_zero(F.sum(energy * market_factor)).alias("market_tco2e"),
        sum_where(location_factor.isNull(), energy).alias("location_uncovered_mwh"),
        sum_where(market_factor.isNull(), energy).alias("market_uncovered_mwh"),
    )


def _with_national_factor(sites: DataFrame, factors: DataFrame) -> DataFrame:
    national_factors = factors.groupBy("country").agg(
        F.min("loc_m").alias("national_factor")
    )
    return lookup_join(sites, national_factors, ["country"])


def _select_factor_with_source(
    site_days: DataFrame, sites: DataFrame, selected_factor: Column
) -> DataFrame:
    return (
        site_days.join(sites, "datacenter", "left")
        .select("period", "datacenter", selected_factor.alias("choice"))
        .select("period", "datacenter", "choice.*")
    )


def _choose_location_factor() -> Column:
    national_fallback = struct(
        lit("national").alias("source"),
        lit(None).cast("bigint").alias("factor_id"),
        col("national_factor").alias("factor"),
    )
    return coalesce(
        _choose_best_candidate(LOCATION_SOURCES),
        when(col("national_factor").isNotNull(), national_fallback),
    )


def _choose_best_candidate(sources: Sequence[str]) -> Column:
    """Select a valid candidate by source priority, breaking ties by lowest id, then lowest factor."""
    day = col("period")

    def is_applicable(candidate: Column) -> Column:
        is_in_date_range = day.between(
            coalesce(candidate.valid_from, day), coalesce(candidate.valid_to, day)
        )
        return (
            candidate.source.isin(*sources)
            & candidate.factor.isNotNull()
            & is_in_date_range
        )

    def build_sort_key(candidate: Column) -> Column:
        fields = [
            candidate[name].alias(name) for name in ("source", "factor_id", "factor")
        ]
        return struct(
            array_position(lit(list(sources)), candidate.source).alias("preference"),
            candidate.factor_id.isNull().alias("lacks_id"),
            struct(*fields).alias("offer"),
        )

    return array_min(transform(F.filter("candidates", is_applicable), build_sort_key))[
        "offer"
    ]
