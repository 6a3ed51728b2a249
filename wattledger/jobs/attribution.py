"""Attribution jobs that write the application footprint, utilisation and power curve tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattledger.days import ALL_DAYS, Days
from wattledger.operators import power_models, utilisation
from wattledger.plans import attribution, learning
from wattledger.session import cached, materialise, scratch_scope
from wattledger.sources.estate import Estate
from wattledger.sources.store import (
    MergedTable,
    get_distinct_days,
    replace_days,
    replace_table,
)

POWER_CURVE_TABLE = "power_curve"
UTILISATION_SCHEMA = """
    period date, servername string, cpu_util double, previous_cpu_util double, action string"""


class ConservationError(RuntimeError):
    """Raised when the energy attributed to applications does not match total host energy."""


def attribute_to_applications(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Overwrite the application footprint partitions for `days` and return the stored rows.

    Nothing is written unless application energy sums to host energy for every day.
    """
    estate = estate.during(days)
    with scratch_scope(estate.spark):
        hosts_df, applications_df = attribution.build_host_and_application_energy(
            estate
        )
        applications_df = materialise(applications_df)
        check_conservation(hosts_df, applications_df)
        footprint_df = attribution.build_footprint_from_energy(
            estate, hosts_df, applications_df
        )
        return replace_days(footprint_df, f"{output}/application_footprint", days)


def check_conservation(
    source_df: DataFrame, allocated_df: DataFrame, tolerance: float = 1e-9
) -> None:
    """Raise `ConservationError` if daily `energy_mwh` totals differ beyond a relative tolerance."""
    energy = col("energy_mwh")
    unbalanced_df = (
        source_df.select("period", energy)
        .union(allocated_df.select("period", -energy))
        .groupBy("period")
        .agg(
            (F.abs(F.sum(energy)) > tolerance * F.sum(F.abs(energy))).alias(
                "unbalanced"
            )
        )
        .filter("unbalanced")
    )
    if days := get_distinct_days(unbalanced_df):
        raise ConservationError(
            f"energy is not conserved on {', '.join(map(str, days))}"
        )


def upsert_utilisation(estate: Estate, output: str) -> DataFrame:
    """Upsert monthly averages of the CPU samples into the utilisation table and return the table.

    Months that are not yet stored are initialised from the monthly reports. Months without samples
    are not rewritten.
    """
    table = MergedTable(estate.spark, f"{output}/utilisation", UTILISATION_SCHEMA)
    table.recover()
    reported_df = utilisation.aggregate_monthly_reports(estate["utilisation"])
    table.add_days(
        reported_df.withColumns(
            {"previous_cpu_util": col("cpu_util"), "action": lit("kept")}
        )
    )
    with cached(
        utilisation.aggregate_monthly_cpu(estate["cpu_samples"])
    ) as averages_df:
        table.merge(
            uuid.uuid4().hex,
            Days.of(get_distinct_days(averages_df)),
            lambda stored_df: utilisation.upsert_monthly_averages(
                stored_df, averages_df
            ),
        )
    return table.read()


def calibrate_power_curve(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Fit a power curve per equipment type on `days` and store it for the energy calculation."""
    curve_df = power_models.learn_power_curve(
        learning.build_training_pairs(estate.during(days))
    )
    return replace_table(curve_df, f"{output}/{POWER_CURVE_TABLE}")
