"""Bottom-up energy of physical servers: measured where available, otherwise estimated from rated power."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, try_divide, when

from wattledger.functions.arithmetic import coalesce_zero
from wattledger.functions.power import daily_mwh
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join
from wattledger.operators.utilisation import (
    attach_utilisation,
    recalibrate_power_factor,
    with_power_factor,
)
from wattledger.operators.variants import get_variant_prefixes

# Values of the `origin` column.
ACTUAL = "actual"
RATED = "rated"

SERVER_COLUMNS = ("datacenter", "type", "clustername", "servername", "locationname")


def is_actual() -> Column:
    """Return a predicate that is true for rows with measured energy."""
    return col("origin") == ACTUAL


def actual_energy(servers: DataFrame, daily_power: DataFrame) -> DataFrame:
    """Compute the 24-hour energy of each inventory row that has a measurement for that day."""
    return lookup_join(
        servers, _select_measurements(daily_power), SERVER_DAY_KEY, "inner"
    ).select(
        "period",
        *SERVER_COLUMNS,
        "avg_watts",
        "measured_minutes",
        daily_mwh(col("avg_watts")).alias("energy_mwh"),
    )


def rated_energy(
    servers: DataFrame, daily_power: DataFrame, utilisation: DataFrame
) -> DataFrame:
    """Estimate energy for named inventory rows with no measurement, keeping the input columns."""
    unmeasured = lookup_join(
        _filter_named_servers(servers),
        _select_measurements(daily_power),
        SERVER_DAY_KEY,
        "left_anti",
    )
    return with_power_factor(
        attach_utilisation(unmeasured, utilisation, "servername")
    ).select(
        "period",
        *SERVER_COLUMNS,
        "watts",
        "cpu_util",
        "pf",
        daily_mwh(col("pf") * col("watts")).alias("energy_mwh"),
    )


def server_energy(
    servers: DataFrame,
    daily_power: DataFrame,
    utilisation: DataFrame,
    power_curve: DataFrame | None = None,
    include_standard: bool = False,
) -> DataFrame:
    """Compute the energy of each named inventory row using the daily calculation method.

    A measured server's mean power is extrapolated to 24 hours, regardless of its reading count.
    Other servers use the rated estimate: nameplate power times the power factor for that month's
    utilisation. This yields the rows of `actual_energy` and `rated_energy` in a
    single pass over the inventory. A stored `power_curve` overrides the standard steps it has
    values for; `include_standard` adds `standard_energy_mwh`, computed without that override.
    """

    def build_energy_column(prefix: str) -> Column:
        rated_watts = col(f"{prefix}pf") * col("watts")
        return daily_mwh(coalesce("avg_watts", rated_watts)).alias(
            f"{prefix}energy_mwh"
        )

    is_measured = col("avg_watts").isNotNull()
    server_days = lookup_join(
        _filter_named_servers(servers),
        _select_measurements(daily_power),
        SERVER_DAY_KEY,
    )
    server_days = attach_utilisation(
        server_days, utilisation, "servername", only_if=~is_measured
    )
    server_days = recalibrate_power_factor(
        with_power_factor(server_days), power_curve, include_standard
    )
    return server_days.select(
        "period",
        when(is_measured, ACTUAL).otherwise(RATED).alias("origin"),
        *SERVER_COLUMNS,
        coalesce("avg_watts", "watts").alias("avg_watts"),
        when(is_measured, col("measured_minutes"))
        .otherwise(0.0)
        .alias("measured_minutes"),
        *map(build_energy_column, get_variant_prefixes(server_days, "pf")),
    )


def with_rated_energy(hosts: DataFrame) -> DataFrame:
    """Add `energy_mwh`, estimated from each host-day's `rated_watts` and `pf`, and its `origin`."""
    rated_mwh = coalesce_zero(daily_mwh(col("pf") * col("rated_watts")))
    return hosts.withColumns({"origin": lit(RATED), "energy_mwh": rated_mwh})


def compute_host_energy(hosts: DataFrame) -> DataFrame:
    """Return energy per host-day: `interval_mwh` if measured, otherwise the rated estimate."""
    return hosts.select(
        *SERVER_DAY_KEY,
        "datacenter",
        "type",
        "clustername",
        "rated_watts",
        when(col("interval_mwh").isNotNull(), ACTUAL).otherwise(RATED).alias("origin"),
        coalesce("interval_mwh", "energy_mwh").alias("energy_mwh"),
    )


def get_plausible_watts() -> Column:
    """Return a host-day's `avg_watts` if it is positive and at most `rated_watts`, otherwise null."""
    watts = col("avg_watts")
    return when((watts > 0) & (watts <= col("rated_watts")), watts)


def unmeasured_servers(servers: DataFrame, measured_days: DataFrame) -> DataFrame:
    """Return inventory server-days with no measurement, with each server's last measurement date."""
    inventory_days = _filter_named_servers(servers).select(*SERVER_DAY_KEY).distinct()
    server_window = Window.partitionBy("servername").orderBy("period")
    return (
        inventory_days.join(
            measured_days.withColumn("measured_on", col("period")),
            SERVER_DAY_KEY,
            "full",
        )
        .withColumn("last_measured", F.max("measured_on").over(server_window))
        .filter(col("measured_on").isNull())
        .select(
            *SERVER_DAY_KEY,
            "last_measured",
            datediff("period", "last_measured").alias("days_since"),
        )
    )


def compare_rated_to_measured(hosts: DataFrame) -> DataFrame:
    """Compute the error of the rated estimate against measured energy, per hardware model."""
    extrapolated = daily_mwh(col("avg_watts"))
    estimate = col("energy_mwh")
    return (
        hosts.filter((col("rated_watts") > 0) & col("interval_mwh").isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("host_days"),
            F.sum("interval_mwh").alias("interval_mwh"),
            F.sum(extrapolated).alias("extrapolated_mwh"),
            F.sum(estimate).alias("rated_mwh"),
            try_divide(F.sum(estimate), F.sum(extrapolated)).alias("rated_ratio"),
            try_divide(
                F.sum(F.abs(estimate - extrapolated)), F.sum(extrapolated)
            ).alias("rated_error"),
        )
    )


def _filter_named_servers(servers: DataFrame) -> DataFrame:
    return servers.filter(col("servername").isNotNull())


def _select_measurements(daily_power: DataFrame) -> DataFrame:
    measured = daily_power.filter(col("avg_watts").isNotNull())
    return measured.select(*SERVER_DAY_KEY, "avg_watts", "measured_minutes")
