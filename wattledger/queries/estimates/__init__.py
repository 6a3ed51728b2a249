"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import estimates
from wattledger.plans import attribution
from wattledger.session import materialise
from wattledger.sources.estate import Estate


def approx_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of measured power per hardware model and month."""
    estate = Estate(spark, data_dir)
    return estimates.estimate_power_percentiles(
        estate["readings"], attribution.rated_hosts(estate)
    )


def approx_application_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct machine and instance counts per application, weekly and overall."""
    return estimates.estimate_application_distinct_counts(
        Estate(spark, data_dir)["app_instances"]
    )


def approx_overpolled_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers with a disproportionate share of a day's readings (heavy hitters)."""
    return estimates.find_overpolled_servers(Estate(spark, data_dir)["readings"])


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, energy-weighted sample of about 1,000 host-days per month."""
    return estimates.audit_sample(
        materialise(attribution.host_energy(Estate(spark, data_dir)))
    )
