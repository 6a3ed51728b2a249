"""Disaggregate a host's measured power across its VMs based on their observed load.

Hourly values are stored as one array per machine and day, with null for missing hours, so keys are
shuffled and stored once per day rather than once per hour.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    count_distinct,
    date_add,
    dayofmonth,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regr_slope,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wattledger.functions.arithmetic import array_sum, coalesce_zero, sum_where
from wattledger.functions.power import daily_mwh
from wattledger.functions.solvers import HOURS_IN_MONTH, condense, compute_dual_weights
from wattledger.functions.times import (
    DAY,
    HOUR,
    month_start,
    time_bucket_index,
    utc_day,
)
from wattledger.operators.allocation import deduplicate_vm_placements
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join, anti_join
from wattledger.operators.telemetry import filter_positive_readings
from wattledger.operators.utilisation import filter_valid_samples
from wattledger.session import materialise, materialised

HOST_MONTH_KEY = ["month_start", "servername"]
TENANT_KEY = [*HOST_MONTH_KEY, "vm_name"]
PLACEMENT_KEY = [*SERVER_DAY_KEY, "vm_name"]

HOURS_PER_DAY = DAY // HOUR

# Approximate VMs per hash bucket when compressing a host's series. Does not affect the result.
VMS_PER_PART = 2000


@materialised
def disaggregate_power(
    readings: DataFrame,
    vms: DataFrame,
    cpu_samples: DataFrame,
    guest_samples: DataFrame,
) -> DataFrame:
    """Estimate each VM's mean watts per measured host-day. The estimates sum to the host's watts.

    A host's hourly power is regressed on the busy cores of its sampled VMs for each month, with one
    slope per VM regardless of the VM count. Hypervisor `guest_samples` are used on days that have
    any, including for VMs missing from `vms`. Other days fall back to agent `cpu_samples`.

    A sampled VM's `load_watts` is its slope times its busy cores. Of the residual power, the part
    drawn even in the lowest-power hour is `base_watts`, allocated to all VMs by core count. The
    remainder is allocated to unsampled VMs as load, also by core count. A sampled VM also absorbs
    the load of unsampled VMs correlated with it, so its estimate is less reliable when the host's
    `sampled_core_share` is low.
    """
    # Default to one core for VMs without a valid core count.
    cores = greatest("cpu_cores", lit(1.0))
    power = materialise(_aggregate_hourly_power(readings))
    measured_vms = vms.join(power, SERVER_DAY_KEY, "left_semi")
    placements = materialise(
        deduplicate_vm_placements(measured_vms).withColumn("cpu_cores", cores)
    )
    watts = array_compact("watts")
    busy_cores = array_compact("busy_cores")
    host_days = power.select(
        *SERVER_DAY_KEY,
        (array_sum(watts) / size(watts)).alias("host_watts"),
        array_min(watts).alias("quietest_watts"),
        size(watts).alias("measured_hours"),
    )

    def compute_busy_cores(cpu_util: Column, measured_watts: Column) -> Column:
        return when(measured_watts.isNotNull(), cores * cpu_util / 100)

    loads = (
        lookup_join(
            _aggregate_hourly_loads(placements, cpu_samples, guest_samples),
            power,
            SERVER_DAY_KEY,
            "inner",
        )
        .withColumn("busy_cores", zip_with("cpu_util", "watts", compute_busy_cores))
        .withColumn("sampled_hours", size(busy_cores).cast("long"))
        .withColumn("busy_core_hours", array_sum(busy_cores))
        .filter(col("sampled_hours") > 0)
    )
    deviations = materialise(_compute_load_deviations(loads))
    fitted_vms = deviations.drop("swing", "length").join(
        _fit_slopes(deviations, power), TENANT_KEY
    )
    averaging_hours = when(_is_listed(), col("sampled_hours")).otherwise(
        col("measured_hours")
    )
    modelled_watts = (
        col("watts_per_busy_core") * col("busy_core_hours") / averaging_hours
    )
    vm_days = lookup_join(
        placements.join(fitted_vms, PLACEMENT_KEY, "full"),
        host_days,
        SERVER_DAY_KEY,
        "inner",
    )
    vm_days = vm_days.withColumns(
        {"modelled_watts": modelled_watts, "cpu_cores": cores}
    )
    return _allocate_power_to_vms(materialise(vm_days))


def _is_listed() -> Column:
    """Check whether the VM is in the inventory, so assumed to run all day, not only when sampled."""
    return col("cpu_cores").isNotNull()


def _build_hourly_array(value_for_hour: Callable[[int], Column]) -> Column:
    """Build an array by calling `value_for_hour` for each hour of the day."""
    return array(*map(value_for_hour, range(HOURS_PER_DAY)))


def _collect_hourly_means(name: str) -> Column:
    """Aggregate the column `name` into an array of means indexed by `hour_of_day`."""
    hour_of_day = col("hour_of_day")
    return _build_hourly_array(
        lambda hour: avg(when(hour_of_day == hour, col(name)))
    ).alias(name)


def _aggregate_hourly_by_day(
    samples: DataFrame, name: str, *keys: Column | str
) -> DataFrame:
    """Compute the hourly means of the column `name`, grouped by day and `keys`."""
    samples_with_hour = samples.withColumn(
        "hour_of_day", pmod(time_bucket_index("ts", HOUR), lit(HOURS_PER_DAY))
    )
    return samples_with_hour.groupBy(utc_day("ts").alias("period"), *keys).agg(
        _collect_hourly_means(name)
    )


def _aggregate_hourly_power(readings: DataFrame) -> DataFrame:
    watts = col("watts")
    positive_readings = filter_positive_readings(readings).withColumnRenamed(
        "averageconsumedwatts", "watts"
    )
    valid_readings = positive_readings.filter(
        watts <= coalesce("maxconsumedwatts", watts)
    )
    return _aggregate_hourly_by_day(valid_readings, "watts", "servername")


def _aggregate_hourly_loads(
    placements: DataFrame, cpu_samples: DataFrame, guest_samples: DataFrame
) -> DataFrame:
    """Return hourly `cpu_util` and the inventory core count per VM, host and sampled day."""
    hypervisor_samples = filter_valid_samples(guest_samples.dropna(subset="vm_name"))
    agent_samples = filter_valid_samples(cpu_samples)
    hypervisor_loads = _aggregate_hourly_by_day(
        hypervisor_samples, "cpu_util", "servername", "vm_name"
    )
    agent_loads = _aggregate_hourly_by_day(
        agent_samples, "cpu_util", col("servername").alias("vm_name")
    )
    fallback_loads = anti_join(placements, hypervisor_loads, SERVER_DAY_KEY).join(
        agent_loads, ["period", "vm_name"]
    )
    return hypervisor_loads.join(placements, PLACEMENT_KEY, "left").unionByName(
        fallback_loads
    )


def _compute_load_deviations(loads: DataFrame) -> DataFrame:
    """Compute each placement's hourly busy-core deviation (`swing`) and monthly L2 norm (`length`)."""
    daily_mean = col("busy_core_hours") / col("sampled_hours")

    def center_if_listed(busy_cores: Column) -> Column:
        return when(_is_listed(), F.round(busy_cores - daily_mean, 9)).otherwise(
            busy_cores
        )

    sum_of_squares = array_sum(
        transform("swing", lambda value: coalesce_zero(F.pow(value, 2)))
    )
    return (
        loads.withColumn("month_start", month_start("period"))
        .withColumn("swing", transform("busy_cores", center_if_listed))
        .withColumn("squares", sum_of_squares)
        .withColumn(
            "length", sqrt(F.sum("squares").over(Window.partitionBy(*TENANT_KEY)))
        )
        .select(
            *TENANT_KEY, "period", "sampled_hours", "busy_core_hours", "swing", "length"
        )
    )


def _fit_slopes(deviations: DataFrame, power: DataFrame) -> DataFrame:
    """Fit each VM's `watts_per_busy_core` as the host's common slope plus a per-VM offset."""
    day = date_add("month_start", floor(col("hour") / HOURS_PER_DAY).cast("int"))
    weights = (
        _compute_hour_weights(
            _compress_deviation_series(deviations),
            _aggregate_host_hours(deviations, power),
        )
        .withColumn("hour_of_day", col("hour") % HOURS_PER_DAY)
        .groupBy(day.alias("period"), "servername")
        .agg(F.max("common").alias("common"), _collect_hourly_means("weight"))
    )
    weighted_deviations = zip_with(
        "swing", "weight", lambda deviation, weight: coalesce_zero(deviation * weight)
    )
    slope_offset = F.sum(try_divide(array_sum(weighted_deviations), F.pow("length", 2)))
    slope = greatest(F.max("common") + coalesce_zero(slope_offset), lit(0.0))
    return (
        lookup_join(deviations, weights, SERVER_DAY_KEY, "inner")
        .groupBy(*TENANT_KEY)
        .agg(slope.alias("watts_per_busy_core"))
    )


def _aggregate_host_hours(deviations: DataFrame, power: DataFrame) -> DataFrame:
    """Return `watts`, `total` deviation and `common` slope per sampled `hour` of a host-month."""
    hourly_totals = _build_hourly_array(lambda hour: F.sum(col("swing")[hour]))
    hour_of_day = col("hour_of_day")
    # These window partitions hold at most one row per hour of the month.
    daily_mean = avg("total").over(Window.partitionBy(*HOST_MONTH_KEY, "period"))
    common_slope = regr_slope("watts", "total_swing").over(
        Window.partitionBy(*HOST_MONTH_KEY)
    )
    return (
        deviations.groupBy(*SERVER_DAY_KEY)
        .agg(hourly_totals.alias("totals"))
        .join(power, SERVER_DAY_KEY)
        .withColumn("month_start", month_start("period"))
        .repartition(*HOST_MONTH_KEY)
        .select("*", posexplode("totals").alias("hour_of_day", "total"))
        .filter(col("total").isNotNull())
        .withColumn("watts", col("watts")[hour_of_day])
        .withColumn(
            "hour",
            ((dayofmonth("period") - 1) * HOURS_PER_DAY + hour_of_day).cast("long"),
        )
        .withColumn("total_swing", F.round(col("total") - daily_mean, 9))
        .withColumn("common", greatest(common_slope, lit(0.0)))
    )


def _compress_deviation_series(deviations: DataFrame) -> DataFrame:
    """Compress the deviations of each hash bucket of a host's VMs into a few hourly `series`."""

    def compress_bucket(key: tuple, table: pa.Table) -> pa.Table:
        vm_names, vm_indices = np.unique(
            table["vm_name"].to_numpy(), return_inverse=True
        )
        values = table["values"].combine_chunks().flatten().to_numpy()
        series = np.zeros(
            (len(vm_names), HOURS_IN_MONTH // HOURS_PER_DAY, HOURS_PER_DAY)
        )
        series[vm_indices, table["day"].to_numpy() - 1] = values.reshape(
            -1, HOURS_PER_DAY
        )
        compressed = list(condense(series.reshape(-1, HOURS_IN_MONTH)))
        key_columns = [
            pa.repeat(value, len(compressed)) for value in key[: len(HOST_MONTH_KEY)]
        ]
        return pa.table([*key_columns, compressed], [*HOST_MONTH_KEY, "series"])

    num_buckets = ceil(count_distinct("vm_name") / VMS_PER_PART).alias("parts")
    bucket_id = pmod(xxhash64("vm_name"), col("parts")).alias("part")
    normalised = transform(
        "swing", lambda deviation: coalesce_zero(try_divide(deviation, "length"))
    )
    return (
        lookup_join(
            deviations,
            deviations.groupBy(*HOST_MONTH_KEY).agg(num_buckets),
            HOST_MONTH_KEY,
        )
        .select(
            *TENANT_KEY,
            bucket_id,
            dayofmonth("period").alias("day"),
            normalised.alias("values"),
        )
        .groupBy(*HOST_MONTH_KEY, "part")
        .applyInArrow(
            compress_bucket, "month_start date, servername string, series array<double>"
        )
    )


def _compute_hour_weights(series: DataFrame, host_hours: DataFrame) -> DataFrame:
    """Compute each host-hour's dual `weight` in the regression of the `common` slope's residuals."""

    def solve_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regressors = np.empty((0, HOURS_IN_MONTH))
        hour_batches = []
        for batch in batches:
            batch_regressors = (
                batch["series"].flatten().to_numpy().reshape(-1, HOURS_IN_MONTH)
            )
            regressors = condense(np.vstack([regressors, batch_regressors]))
            hour_batches.append(batch.filter(batch["series"].is_null()))
        hours = pa.concat_batches(hour_batches).sort_by("hour")
        weights = compute_dual_weights(
            regressors, hours["hour"].to_numpy(), hours["rest"].to_numpy()
        )
        yield hours.select([*HOST_MONTH_KEY, "hour", "common"]).append_column(
            "weight", weights
        )

    residual = col("watts") - col("common") * col("total")
    return (
        host_hours.select(*HOST_MONTH_KEY, "hour", "common", residual.alias("rest"))
        .unionByName(series, allowMissingColumns=True)
        .groupBy(*HOST_MONTH_KEY)
        .applyInArrow(
            solve_weights,
            "month_start date, servername string, hour long, common double, weight double",
        )
    )


def _allocate_power_to_vms(vm_days: DataFrame) -> DataFrame:
    host_watts = col("host_watts")
    cores = col("cpu_cores")
    modelled_watts = col("modelled_watts")
    host_totals = vm_days.groupBy(*SERVER_DAY_KEY).agg(
        F.sum(cores).alias("all_cores"),
        sum_where(modelled_watts.isNull(), cores).alias("unsampled_cores"),
        coalesce_zero(F.sum(modelled_watts)).alias("all_modelled"),
    )
    explained_watts = least("all_modelled", host_watts)
    residual_watts = host_watts - explained_watts
    host_base_watts = least(
        residual_watts, when(col("unsampled_cores") > 0, col("quietest_watts"))
    )

    def prorate(amount: Column, weight: Column, total_weight_col: str) -> Column:
        return coalesce_zero(amount * try_divide(weight, total_weight_col))

    base_watts = prorate(host_base_watts, cores, "all_cores")
    load_watts = when(
        modelled_watts.isNotNull(),
        prorate(explained_watts, modelled_watts, "all_modelled"),
    ).otherwise(prorate(residual_watts - host_base_watts, cores, "unsampled_cores"))
    return lookup_join(vm_days, host_totals, SERVER_DAY_KEY).select(
        *PLACEMENT_KEY,
        cores,
        when(modelled_watts.isNotNull(), "learned")
        .otherwise("by_cores")
        .alias("method"),
        coalesce_zero("sampled_hours").alias("sampled_hours"),
        (1 - col("unsampled_cores") / col("all_cores")).alias("sampled_core_share"),
        "watts_per_busy_core",
        host_watts,
        base_watts.alias("base_watts"),
        load_watts.alias("load_watts"),
        ((base_watts + load_watts) / host_watts).alias("host_share"),
        daily_mwh(base_watts + load_watts).alias("energy_mwh"),
    )
