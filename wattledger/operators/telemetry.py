"""Aggregate power readings by day and time slot.

Every operator here pre-aggregates before the shuffle, so skew from an over-polled server only adds
scan cost. Window functions see at most one row per server and slot or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    median,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from wattledger.functions.power import interval_mwh
from wattledger.functions.times import (
    HOUR,
    MINUTE,
    POLL_INTERVAL,
    is_weekend,
    time_bucket_index,
    utc_day,
)
from wattledger.operators.keys import SERVER_DAY_KEY, SITE_DAY_KEY
from wattledger.operators.relational import first_per_key

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_STDDEV = 1.4826

# A polling slot usually holds a single reading, so slots are packed into blocks to reduce the row
# count in shuffles and joins. A day must be a whole number of blocks.
SLOTS_PER_BLOCK = 6


def aggregate_daily_power(readings: DataFrame) -> DataFrame:
    """Compute the unweighted mean power, measured minutes and reading count per day and server."""
    return readings.groupBy(utc_day("ts").alias("period"), "servername").agg(
        avg("averageconsumedwatts").alias("avg_watts"),
        F.sum("intervalinmin").alias("measured_minutes"),
        count("*").alias("reading_count"),
    )


def measured_servers(readings: DataFrame) -> DataFrame:
    """Return the distinct (day, server) pairs that have a non-null power reading."""
    return (
        readings.filter(
            col("servername").isNotNull() & col("averageconsumedwatts").isNotNull()
        )
        .select(utc_day("ts").alias("period"), "servername")
        .distinct()
    )


def interval_energy(readings: DataFrame) -> DataFrame:
    """Sum the energy of the reading intervals per day and server, without filling gaps."""
    watts = col("averageconsumedwatts")
    minutes = col("intervalinmin")
    return (
        readings.filter(
            col("servername").isNotNull() & watts.isNotNull() & minutes.isNotNull()
        )
        .groupBy(utc_day("ts").alias("period"), "servername")
        .agg(
            F.sum(interval_mwh(watts, minutes)).alias("energy_mwh"),
            F.sum(minutes).alias("covered_minutes"),
            count("*").alias("reading_count"),
        )
    )


def aggregate_power_and_energy(readings: DataFrame) -> DataFrame:
    """Compute `avg_watts` and `interval_mwh` per day and server in a single scan of the readings."""
    watts = col("averageconsumedwatts")
    return readings.groupBy(utc_day("ts").alias("period"), "servername").agg(
        avg(watts).alias("avg_watts"),
        F.sum(interval_mwh(watts, col("intervalinmin"))).alias("interval_mwh"),
    )


def filter_positive_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null server name and positive power."""
    return readings.filter(
        col("servername").isNotNull() & (col("averageconsumedwatts") > 0)
    )


def aggregate_power_by_block(readings: DataFrame) -> DataFrame:
    """Aggregate mean power per polling slot into one `slot_watts` array per server and block.

    The array starts at `first_slot`. Slots without a positive reading are null.
    """
    slot = col("slot")
    watts = col("averageconsumedwatts")
    slot_offset = pmod(slot, lit(SLOTS_PER_BLOCK))
    slot_means = (
        avg(when(slot_offset == index, watts)) for index in range(SLOTS_PER_BLOCK)
    )
    return (
        filter_positive_readings(readings)
        .withColumn("slot", time_bucket_index("ts", POLL_INTERVAL))
        .groupBy("servername", (slot - slot_offset).alias("first_slot"))
        .agg(array(*slot_means).alias("slot_watts"))
    )


def compute_gap_filled_energy(readings: DataFrame, max_gap_slots: int = 6) -> DataFrame:
    """Compute daily energy on the polling grid, interpolating gaps of up to `max_gap_slots`."""
    server_window = Window.partitionBy("servername").orderBy("slot")
    slots_to_next = col("stride")
    fill_offset = col("ahead")
    # Explode each observed slot into its own row plus one per slot of any short gap after it.
    max_fill_offset = when(
        slots_to_next <= max_gap_slots + 1, slots_to_next - 1
    ).otherwise(0)
    grid = (
        aggregate_power_by_block(readings)
        .repartition("servername")
        .select("*", posexplode("slot_watts").alias("place", "watts"))
        .filter(col("watts").isNotNull())
        .withColumn("slot", col("first_slot") + col("place"))
        .withColumns(
            {
                "stride": lead("slot").over(server_window) - col("slot"),
                "rise": lead("watts").over(server_window) - col("watts"),
            }
        )
        .withColumn("ahead", explode(sequence(lit(0), max_fill_offset)))
    )
    watts = col("watts") + when(
        fill_offset > 0, col("rise") * fill_offset / slots_to_next
    ).otherwise(0.0)
    day = utc_day(_slot_to_timestamp(col("slot") + fill_offset))
    return grid.groupBy(day.alias("period"), "servername").agg(
        count_if(fill_offset == 0).alias("observed_slots"),
        count_if(fill_offset > 0).alias("filled_slots"),
        interval_mwh(F.sum(watts), POLL_INTERVAL / MINUTE).alias("energy_mwh"),
    )


def compute_site_peak_demand(readings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the polling slot with the highest total measured power for each site and day."""

    def aggregate_slot_demand(slot_offset: int) -> Column:
        watts = col("slot_watts")[slot_offset]
        return struct(
            _slot_to_timestamp(col("first_slot") + slot_offset).alias("peak_start"),
            F.sum(watts).alias("peak_watts"),
            count(watts).alias("server_count"),
            F.sum(when(watts.isNotNull(), col("rated_watts"))).alias("rated_watts"),
        )

    demand = (
        aggregate_power_by_block(readings)
        .withColumn("period", utc_day(_slot_to_timestamp(col("first_slot"))))
        .join(hosts.filter(col("datacenter").isNotNull()), SERVER_DAY_KEY)
        .groupBy(*SITE_DAY_KEY, "first_slot")
        .agg(array(*map(aggregate_slot_demand, range(SLOTS_PER_BLOCK))).alias("slots"))
        .select(*SITE_DAY_KEY, inline("slots"))
        .filter(col("server_count") > 0)
    )
    # Round to six decimals so floating-point summation order cannot break ties between peaks.
    return first_per_key(
        demand, SITE_DAY_KEY, [F.round("peak_watts", 6).desc(), "peak_start"]
    )


def stuck_sensors(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` clock hours in which a server reported constant power.

    Real power draw fluctuates, so such a run indicates a stuck sensor whose readings still count
    as measurements.
    """
    watts = col("averageconsumedwatts")
    server_watts_window = Window.partitionBy("servername", "watts").orderBy("hour")
    return (
        readings.filter(col("servername").isNotNull() & watts.isNotNull())
        .groupBy("servername", time_bucket_index("ts", HOUR).alias("hour"))
        .agg(
            when(F.min(watts) == F.max(watts), F.min(watts)).alias("watts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("reading_count"),
        )
        .filter(col("watts").isNotNull())
        # Gaps and islands: hour minus row number is constant across consecutive hours.
        .withColumn("run", col("hour") - row_number().over(server_watts_window))
        .groupBy("servername", "watts", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            count("*").alias("hour_count"),
            F.sum("reading_count").alias("reading_count"),
        )
        .filter(col("hour_count") >= min_hours)
        .drop("run")
    )


def detect_power_anomalies(
    daily_power: DataFrame,
    threshold: float = 4.0,
    min_spread_ratio: float = 0.05,
    min_days: int = 5,
) -> DataFrame:
    """Return server-days whose mean power has an absolute robust z-score above `threshold`.

    Each server has separate weekday and weekend baselines. The score is the deviation from the
    median divided by the spread (scaled median absolute deviation). The spread is floored at
    `min_spread_ratio` of the median, so stable servers are not flagged for negligible changes.
    """
    baseline_window = Window.partitionBy("servername", "weekend")
    watts = col("avg_watts")
    median_watts = col("typical_watts")
    scaled_mad = MAD_TO_STDDEV * median(F.abs(watts - median_watts)).over(
        baseline_window
    )
    return (
        daily_power.filter(col("servername").isNotNull() & (watts > 0))
        .withColumn("weekend", is_weekend("period"))
        .withColumns(
            {
                "days": count("*").over(baseline_window),
                "typical_watts": median(watts).over(baseline_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn(
            "spread_watts", greatest(min_spread_ratio * median_watts, scaled_mad)
        )
        .withColumn("score", try_divide(watts - median_watts, "spread_watts"))
        .filter(F.abs(F.round("score", 6)) > threshold)
        .select(*SERVER_DAY_KEY, "avg_watts", "typical_watts", "spread_watts", "score")
    )


def _slot_to_timestamp(slot: Column) -> Column:
    return timestamp_seconds(slot * POLL_INTERVAL)
