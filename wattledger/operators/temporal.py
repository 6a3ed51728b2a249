"""Temporal joins between power readings and CPU samples.

Both sides are bucketed by time, so a reading is only compared with nearby samples and a heavily
polled server is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    greatest,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from wattledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    POLL_INTERVAL,
    time_bucket_index,
)
from wattledger.operators.relational import compute_shard_count
from wattledger.operators.utilisation import filter_valid_samples

PAIR_COLUMNS = ("ts", "servername", "watts", "sample_ts", "cpu_util")

# Samples near the end of a block are replicated into the next; longer blocks reduce replication.
TOLERANCES_PER_BLOCK = 6


def select_power_points(readings: DataFrame) -> DataFrame:
    """Select `ts`, `servername` and `watts`, dropping readings with a null server or power."""
    return readings.select(
        "ts", "servername", col("averageconsumedwatts").alias("watts")
    ).filter(col("servername").isNotNull() & col("watts").isNotNull())


def select_load_points(cpu_samples: DataFrame) -> DataFrame:
    """Return the valid CPU samples with `ts` renamed to `sample_ts`."""
    return filter_valid_samples(cpu_samples).withColumnRenamed("ts", "sample_ts")


def interval_join(
    power_points: DataFrame,
    load_points: DataFrame,
    lookback_seconds: int = POLL_INTERVAL,
) -> DataFrame:
    """Join each power reading to all its server's CPU samples in the last `lookback_seconds`."""
    sample_slot = time_bucket_index("sample_ts", lookback_seconds)
    bucketed_samples = load_points.withColumn(
        "slot", explode(array(sample_slot, sample_slot + 1))
    )
    age_micros = unix_micros("ts") - unix_micros("sample_ts")
    return (
        power_points.withColumn("slot", time_bucket_index("ts", lookback_seconds))
        .join(bucketed_samples, ["servername", "slot"])
        .filter((age_micros >= 0) & (age_micros < lookback_seconds * MICROS_PER_SECOND))
        .select(*PAIR_COLUMNS)
    )


def as_of_join(
    power_points: DataFrame, load_points: DataFrame, tolerance_seconds: int = HOUR
) -> DataFrame:
    """Join each power reading to its server's latest CPU sample within `tolerance_seconds`.

    Both inputs are unioned and partitioned by server and time block, then the last sample is
    forward-filled, so the readings are shuffled only once. Skewed blocks are salted into shards,
    with the block's samples replicated to each shard.

    If several samples share a timestamp, the highest load is used, so duplicates never cause
    fan-out. The window ordering guarantees this; only skewed blocks are deduplicated beforehand.
    """
    block_seconds = TOLERANCES_PER_BLOCK * tolerance_seconds
    block_hash = xxhash64("servername", "block")
    readings = power_points.withColumn("block", time_bucket_index("ts", block_seconds))
    shard_count = compute_shard_count(readings, block_hash)
    # Salting with the input partition ID spreads even exact duplicates and is stable on retry.
    readings = readings.withColumn(
        "shard", pmod(F.hash("ts", spark_partition_id()), shard_count)
    )

    expiry = timestamp_seconds(unix_seconds("ts") + tolerance_seconds)
    blocks = sequence(
        time_bucket_index("ts", block_seconds), time_bucket_index(expiry, block_seconds)
    )
    bucketed_samples = load_points.select(
        "servername", col("sample_ts").alias("ts"), "cpu_util"
    )
    bucketed_samples = bucketed_samples.withColumn("block", explode(blocks))
    is_skewed = (
        greatest(shard_count, compute_shard_count(bucketed_samples, block_hash)) > 1
    )
    samples = (
        bucketed_samples.filter(is_skewed)
        .groupBy("servername", "block", "ts")
        .agg(F.max("cpu_util").alias("cpu_util"))
        .unionByName(bucketed_samples.filter(~is_skewed))
        .withColumn("shard", explode(sequence(lit(0), shard_count - 1)))
    )
    partition_cols = ["shard", "block", "servername"]
    # Samples have null watts, so they sort before readings with the same timestamp.
    fill_window = (
        Window.partitionBy("lane", *partition_cols)
        .orderBy("ts", asc_nulls_first("watts"), "cpu_util")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled_cols = {
        name: last(name, True).over(fill_window) for name in ("sample_ts", "cpu_util")
    }
    age_micros = unix_micros("ts") - unix_micros("sample_ts")

    def to_union_schema(df: DataFrame, value_col: str) -> DataFrame:
        load_flag = lit(value_col == "cpu_util").alias("is_load")
        return df.select(
            col(value_col).alias("value"), "ts", load_flag, *partition_cols
        )

    # Shuffle a single value column to keep rows narrow; derive the other columns afterwards.
    is_load, value = col("is_load"), col("value")
    derived_cols = {
        "lane": block_hash,
        "watts": when(~is_load, value),
        "sample_ts": when(is_load, col("ts")),
        "cpu_util": when(is_load, value),
    }
    return (
        to_union_schema(readings, "watts")
        .unionByName(to_union_schema(samples, "cpu_util"))
        .repartition(*partition_cols)
        .withColumns(derived_cols)
        .withColumns(forward_filled_cols)
        .filter(
            col("watts").isNotNull()
            & (age_micros <= tolerance_seconds * MICROS_PER_SECOND)
        )
        .select(*PAIR_COLUMNS)
    )
