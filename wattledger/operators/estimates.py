"""Sketch-based aggregation and sampling, trading a known error for far less memory and shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    weekday,
    when,
    xxhash64,
)

from wattledger.functions.sketches import (
    frequency_sketch,
    get_frequent_items,
    task_group,
)
from wattledger.functions.times import month_start, utc_day, week_start
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join
from wattledger.operators.telemetry import filter_positive_readings

PERCENTILES = {"p50_watts": 0.5, "p95_watts": 0.95, "p99_watts": 0.99}


def estimate_power_percentiles(
    readings: DataFrame, hosts: DataFrame, sketch_size: int = 8192
) -> DataFrame:
    """Estimate the p50, p95 and p99 of measured power per month and hardware model.

    Uses KLL sketches, so each percentile is an actual reading. At the default sketch size, the
    normalised rank error is within 0.04% with 99% confidence.
    """
    watts = col("averageconsumedwatts")
    month = month_start("period").alias("month_start")
    dated_readings = filter_positive_readings(readings).withColumn(
        "period", utc_day("ts")
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    return (
        lookup_join(dated_readings, hosts, SERVER_DAY_KEY, "inner")
        .groupBy(month, "model", task_group())
        .agg(
            count("*").alias("readings"),
            F.max(watts).alias("highest"),
            kll_sketch_agg_double(watts, sketch_size).alias("sketch"),
        )
        .groupBy("month_start", "model")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.max("highest").alias("highest_watts"),
            *(
                kll_sketch_get_quantile_double(merged_sketch, lit(rank)).alias(name)
                for name, rank in PERCENTILES.items()
            ),
        )
    )


def estimate_application_distinct_counts(
    app_instances: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct machines and instances per application, weekly and all-time (null week).

    Uses theta sketches, which retain the smallest hashes and are therefore independent of row
    order. With 13 bits, counts are exact up to 8,192 and have a standard error of about 1.1%
    above that. The all-time row merges the weekly sketches, so the input is scanned only once.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first, because sketches ignore empty strings.
        hashed_value = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_agg(hashed_value, precision_bits).alias(column)

    def merge_sketches(column: str) -> Column:
        return theta_union_agg(column, precision_bits)

    # A weekday bitmask gives an exact count of distinct days per week in the same aggregation.
    weekday_bit = call_function("shiftleft", lit(1), weekday("period"))
    return (
        app_instances.filter(col("application").isNotNull())
        .groupBy("application", week_start("period").alias("week_start"), task_group())
        .agg(
            bit_or(weekday_bit).alias("weekdays"),
            build_sketch("host"),
            build_sketch("instance_id"),
        )
        .groupBy("application", "week_start")
        .agg(
            bit_count(bit_or("weekdays")).alias("days"),
            merge_sketches("host").alias("host"),
            merge_sketches("instance_id").alias("instance_id"),
        )
        .groupingSets(
            [["application", "week_start"], ["application"]],
            "application",
            "week_start",
        )
        .agg(
            F.sum("days").alias("active_days"),
            theta_sketch_estimate(merge_sketches("host")).alias("machine_count"),
            theta_sketch_estimate(merge_sketches("instance_id")).alias(
                "instance_count"
            ),
        )
    )


def find_overpolled_servers(readings: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find servers estimated to send at least `min_share` of a day's readings from named servers.

    Each task emits one frequent-items sketch per day, regardless of the number of servers. The
    sketch has 50 counters per server that could qualify, keeping the error below `min_share` / 10.
    """
    max_candidates = int(1 / min_share) + 1
    sketch = frequency_sketch(col("servername"), 50 * max_candidates)
    frequent_items = get_frequent_items("sketch", 2 * max_candidates)
    return (
        readings.filter(col("servername").isNotNull())
        .groupBy(utc_day("ts").alias("period"), task_group())
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
        .groupBy("period")
        .agg(F.sum("readings").alias("day_readings"), frequent_items.alias("frequent"))
        .select("*", inline("frequent").alias("servername", "estimated_readings"))
        .filter(col("estimated_readings") >= min_share * col("day_readings"))
        .select(*SERVER_DAY_KEY, "day_readings", "estimated_readings")
    )


def audit_sample(
    host_energy: DataFrame, monthly_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample about `monthly_size` host-days per month, with probability proportional to energy.

    `represented_mwh` is the Horvitz-Thompson weighted energy: its sum estimates the monthly total.
    Sampling uses a hash of the key, so it is deterministic across row orders and retries.
    """
    energy = col("energy_mwh")
    probability = col("inclusion_chance")
    population = host_energy.filter(energy > 0).withColumn(
        "month_start", month_start("period")
    )
    # Safe to broadcast: one row per calendar month, regardless of estate size.
    monthly_totals = broadcast(
        population.groupBy("month_start").agg(F.sum(energy).alias("month_mwh"))
    )
    expected_draws = monthly_size * energy / col("month_mwh")
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *SERVER_DAY_KEY), 11) / 2.0**53
    )
    return (
        population.join(monthly_totals, "month_start")
        .withColumn("inclusion_chance", least(expected_draws, lit(1)))
        .filter(uniform_hash < probability)
        .select(
            *SERVER_DAY_KEY,
            "origin",
            energy,
            probability,
            (energy / probability).alias("represented_mwh"),
        )
    )
