"""Per-site forecast of metered energy, backtested on the most recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    median,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from wattledger.functions.times import is_weekend
from wattledger.operators.keys import SITE_DAY_KEY
from wattledger.operators.meters import get_valid_meter_days


def site_energy_forecast(
    meters: DataFrame,
    horizon_days: int = 7,
    min_history_days: int = 14,
    smoothing: float = 0.5,
) -> DataFrame:
    """Forecast the last `horizon_days` of meter data from earlier days, alongside the actuals.

    Site energy shows level shifts as equipment is added or removed, and drops at weekends. The
    model is therefore an exponentially smoothed weekday level times a per-site weekend factor. The
    factor is the median ratio of a weekend day to the surrounding weekdays, which is robust to
    level shifts. `baseline_mwh`, the historical mean, is the naive benchmark.
    """
    actuals = get_valid_meter_days(meters).select(
        *SITE_DAY_KEY, col("metered_mwh").alias("actual_mwh")
    )
    energy = col("actual_mwh")
    weekend = is_weekend("period")
    weekend_factor = col("weekend_factor")
    site_window = Window.partitionBy("datacenter")
    centred_window = site_window.orderBy("day_number").rangeBetween(-3, 3)
    ratio_to_weekdays = try_divide(
        energy, avg(when(~weekend, energy)).over(centred_window)
    )
    median_ratio = median(when(weekend & (col("dip") > 0), col("dip"))).over(
        site_window
    )
    weight = F.pow(
        1 - smoothing, row_number().over(site_window.orderBy(desc("period"))) - 1
    )
    seasonal_factor = when(weekend, weekend_factor).otherwise(1.0)
    models = (
        actuals.withColumn("last_day", meters.agg(F.max("period")).scalar())
        .filter(datediff("last_day", "period") >= horizon_days)
        .withColumn("day_number", unix_date("period"))
        .withColumn("dip", ratio_to_weekdays)
        .withColumns(
            {"weekend_factor": coalesce(median_ratio, lit(1.0)), "weight": weight}
        )
        .groupBy("datacenter", "last_day", "weekend_factor")
        .agg(
            count("*").alias("history_days"),
            avg(energy).alias("baseline_mwh"),
            (F.sum(col("weight") * energy / seasonal_factor) / F.sum("weight")).alias(
                "level"
            ),
        )
        .filter(col("history_days") >= min_history_days)
    )
    forecast_dates = sequence(date_sub("last_day", horizon_days - 1), "last_day")
    forecast = greatest(col("level") * seasonal_factor, lit(0.0))
    return (
        models.withColumn("period", explode(forecast_dates))
        .join(actuals, SITE_DAY_KEY, "left")
        .select(
            *SITE_DAY_KEY, "actual_mwh", "baseline_mwh", forecast.alias("forecast_mwh")
        )
    )
