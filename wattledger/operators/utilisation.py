"""Monthly CPU utilisation of hosts and VMs, and the power factors derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit, when

from wattledger.functions.power import (
    POWER_CURVE,
    Curve,
    curve_step,
    is_valid_percentage,
    power_factor,
)
from wattledger.functions.times import month_start, utc_day
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import join_with_duplicates, lookup_join
from wattledger.operators.variants import STANDARD_PREFIX


def with_power_factor(rows: DataFrame, curve: Curve = POWER_CURVE) -> DataFrame:
    """Add `pf`, the share of nameplate power drawn at the row's `cpu_util`."""
    return rows.withColumn("pf", power_factor(col("cpu_util"), curve))


def recalibrate_power_factor(
    rows: DataFrame, curve: DataFrame | None, keep_standard: bool = False
) -> DataFrame:
    """Replace `pf` where a stored `curve` has a `learned_pf` for the row's `type` and step.

    With `keep_standard`, the original value is retained as `standard_pf`.
    """
    if keep_standard:
        rows = rows.withColumn(f"{STANDARD_PREFIX}pf", col("pf"))
    if curve is None:
        return rows
    join_keys = ["type", "upper_bound"]
    learned_factors = curve.groupBy(*join_keys).agg(
        avg("learned_pf").alias("learned_pf")
    )
    return (
        lookup_join(
            rows.withColumn("upper_bound", curve_step(col("cpu_util"))),
            learned_factors,
            join_keys,
        )
        .withColumn("pf", coalesce("learned_pf", "pf"))
        .select(*rows.columns)
    )


def attach_utilisation(
    rows: DataFrame, utilisation: DataFrame, name: str, only_if: Column | None = None
) -> DataFrame:
    """Add the `cpu_util` reported for the machine in column `name` in the month of `period`.

    Multiple reports fan out into multiple rows. Unmatched rows get null, with no fallback to
    another month. Rows that fail `only_if` are treated as unmatched.
    """
    reports = utilisation.select(
        month_start("period").alias("_month"),
        col("servername").alias("_machine"),
        "cpu_util",
    )
    join_condition = (col(name) == col("_machine")) & (
        month_start("period") == col("_month")
    )
    if only_if is not None:
        join_condition &= only_if
    return join_with_duplicates(rows, reports, join_condition).drop(
        "_month", "_machine"
    )


def filter_valid_samples(cpu_samples: DataFrame) -> DataFrame:
    """Keep CPU samples with a non-null machine name and a valid utilisation percentage."""
    return cpu_samples.filter(col("servername").isNotNull() & is_valid_percentage())


def aggregate_monthly_cpu(cpu_samples: DataFrame) -> DataFrame:
    """Compute the mean and count of valid samples per month (`period`) and machine."""
    return (
        filter_valid_samples(cpu_samples)
        .groupBy(month_start(utc_day("ts")).alias("period"), "servername")
        .agg(avg("cpu_util").alias("cpu_util"), count("*").alias("sample_count"))
    )


def aggregate_monthly_reports(utilisation: DataFrame) -> DataFrame:
    """Average the reports per month (`period`) and machine, dropping null machine names."""
    return (
        utilisation.filter(col("servername").isNotNull())
        .groupBy(month_start("period").alias("period"), "servername")
        .agg(avg("cpu_util").alias("cpu_util"))
    )


def upsert_monthly_averages(existing: DataFrame, averages: DataFrame) -> DataFrame:
    """Upsert monthly averages into the existing monthly records.

    `previous_cpu_util` and `action` are relative to the table's initial state, so the upsert is
    idempotent.
    """
    action = col("action")
    new_action = (
        when(col("average").isNull(), action)
        .when(action.isin("kept", "updated"), "updated")
        .otherwise("inserted")
    )
    updates = averages.withColumnRenamed("cpu_util", "average")
    return existing.join(updates, SERVER_DAY_KEY, "full").select(
        *SERVER_DAY_KEY,
        coalesce("average", "cpu_util").alias("cpu_util"),
        "previous_cpu_util",
        new_action.alias("action"),
    )


def get_machine_months(inventory: DataFrame, name: str) -> DataFrame:
    """Return an inventory's distinct pairs of month (`period`) and machine (column `name`)."""
    return (
        inventory.select(month_start("period").alias("period"), name)
        .dropna()
        .distinct()
    )


def impute_utilisation(
    rows: DataFrame, name: str, inventory: DataFrame, utilisation: DataFrame
) -> DataFrame:
    """Add the `month_start`, `cpu_util` and `pf` of the machine in column `name`.

    Utilisation is the mean of the machine's valid reports in the month of `period`. If there are
    none, it falls back to that month's mean over the other machines in `inventory`, and the row is
    flagged as `imputed`.
    """
    join_keys = ["month_start", name]
    reports = aggregate_monthly_reports(utilisation.filter(is_valid_percentage())).toDF(
        *join_keys, "own"
    )
    inventory_reports = reports.join(
        get_machine_months(inventory, name).toDF(*join_keys), join_keys
    )
    # Safe to broadcast: one row per calendar month, regardless of estate size.
    monthly_means = broadcast(
        inventory_reports.groupBy("month_start").agg(avg("own").alias("typical"))
    )
    utilisation_cols = {
        "cpu_util": coalesce("own", "typical"),
        "imputed": col("own").isNull(),
    }
    return with_power_factor(
        lookup_join(
            rows.withColumn("month_start", month_start("period")), reports, join_keys
        )
        .join(monthly_means, "month_start", "left")
        .withColumns(utilisation_cols)
        .drop("own", "typical")
    )


def compute_machine_utilisation(
    servers: DataFrame, vms: DataFrame, utilisation: DataFrame
) -> DataFrame:
    """Return the reported or imputed monthly utilisation of each host and VM, labelled by `kind`."""

    def compute_for_kind(kind: str, inventory: DataFrame, name_col: str) -> DataFrame:
        machines = impute_utilisation(
            get_machine_months(inventory, name_col), name_col, inventory, utilisation
        )
        id_cols = [lit(kind).alias("kind"), col(name_col).alias("name")]
        return machines.select("month_start", *id_cols, "cpu_util", "imputed", "pf")

    return compute_for_kind("host", servers, "servername").union(
        compute_for_kind("vm", vms, "vm_name")
    )
