"""Server power models trained on hosts with measured power.

Each model is fitted from Spark aggregates, so training rows are never collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattledger.functions.arithmetic import array_sum, coalesce_zero
from wattledger.functions.power import curve_step, daily_mwh
from wattledger.functions.times import is_weekend, utc_day
from wattledger.operators.energy import get_plausible_watts
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join

# Hold out every fifth device so that the model is evaluated on unseen machines.
TEST_DEVICE_MODULUS = 5

# Typical variance of CPU load (on a 0-1 scale) across hosts. Used to scale the ridge penalty.
LOAD_VARIANCE = 0.04


def filter_training_pairs(pairs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join load/power pairs to host attributes and keep those with watts in (0, rated_watts]."""
    watts = col("watts")
    enriched = lookup_join(
        pairs.withColumn("period", utc_day("ts")), hosts, SERVER_DAY_KEY, "inner"
    )
    return enriched.filter((watts > 0) & (watts <= col("rated_watts")))


def fit_power_regression(training: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit a linear regression of watts on CPU load for each hardware model with enough pairs."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return (
        training.filter(col("model").isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("pair_count"),
            count_distinct("servername").alias("server_count"),
            regr_intercept("watts", "cpu_util").alias("idle_watts"),
            regr_slope("watts", "cpu_util").alias("watts_per_point"),
            when(has_variance("watts"), regr_r2("watts", "cpu_util")).alias(
                "r_squared"
            ),
            has_variance("cpu_util").alias("load_varies"),
        )
        .filter((col("pair_count") >= min_pairs) & col("load_varies"))
        .drop("load_varies")
    )


def learn_power_curve(training: DataFrame) -> DataFrame:
    """Fit a non-decreasing step curve per equipment type by least squares.

    Uses the closed-form (max-min) solution of isotonic regression: the value at step i is the
    maximum over j <= i of the minimum over k >= i of the pooled mean of steps j to k. A type has
    no more steps than the standard curve, so the formula is evaluated on an array within one row.
    """
    steps = (
        training.filter(col("type").isNotNull())
        .groupBy("type", curve_step(col("cpu_util")).alias("upper_bound"))
        .agg(
            count("*").alias("pair_count"),
            F.sum(col("watts") / col("rated_watts")).alias("label_sum"),
        )
        .groupBy("type")
        .agg(
            sort_array(
                collect_list(struct("upper_bound", "pair_count", "label_sum"))
            ).alias("steps")
        )
    )
    position = col("index") + 1

    def pooled_mean(start: Column, end: Column) -> Column:
        segment = F.slice("steps", start, end - start + 1)
        return array_sum(segment["label_sum"]) / array_sum(segment["pair_count"])

    def min_mean_from(start: Column) -> Column:
        ends = sequence(position, size("steps"))
        return array_min(transform(ends, lambda end: pooled_mean(start, end)))

    return steps.select("*", posexplode("steps").alias("index", "step")).select(
        "type",
        "step.upper_bound",
        "step.pair_count",
        pooled_mean(position, position).alias("observed_pf"),
        array_max(transform(sequence(lit(1), position), min_mean_from)).alias(
            "learned_pf"
        ),
    )


def apply_power_curve(host_energy: DataFrame, curve: DataFrame) -> DataFrame:
    """Return each host-day's power factor and energy under the standard and learned curves.

    Steps missing from the learned curve fall back to the standard power factor.
    """
    learned_pf = coalesce("learned_pf", "pf")
    return (
        host_energy.withColumn("upper_bound", curve_step(col("cpu_util")))
        .join(curve, ["type", "upper_bound"], "left")
        .select(
            *SERVER_DAY_KEY,
            "type",
            "cpu_util",
            col("pf").alias("standard_pf"),
            learned_pf.alias("learned_pf"),
            col("energy_mwh").alias("standard_mwh"),
            coalesce_zero(daily_mwh(learned_pf * col("rated_watts"))).alias(
                "learned_mwh"
            ),
        )
    )


def label_host_days(hosts: DataFrame) -> DataFrame:
    """Label host-days that have a power rating with `measured_watts`, where plausible.

    `role` assigns each row to the 'train', 'test' or 'unmeasured' split.
    """
    measured_watts = get_plausible_watts()
    rated_watts = col("rated_watts")
    role = (
        when(measured_watts.isNull(), "unmeasured")
        .when(col("hardware_key") % TEST_DEVICE_MODULUS == 0, "test")
        .otherwise("train")
    )
    return hosts.filter(rated_watts > 0).select(
        *SERVER_DAY_KEY,
        role.alias("role"),
        measured_watts.alias("measured_watts"),
        (rated_watts * col("pf")).alias("baseline_watts"),
        "model",
        "rated_watts",
        "cpu_util",
        "pf",
    )


def predict_power(labelled: DataFrame, prior_hosts: float = 1.0) -> DataFrame:
    """Predict mean watts for every host-day with a model fitted on the 'train' rows only.

    The model adds two corrections to the standard power factor: a linear term in monthly CPU load
    with a weekend interaction, shared by all hardware, and an offset per hardware model. Each is
    shrunk by about half when estimated from `prior_hosts` hosts, so predictions stay close to the
    baseline when training data is sparse.
    """
    load = coalesce_zero("cpu_util") / 100
    features = [load, load * is_weekend("period").cast("double"), col("pf")]
    residual = col("measured_watts") / col("rated_watts") - col("pf")
    training = labelled.filter(col("role") == "train")
    linear_term = _fit_pooled_ridge(training, features, residual, prior_hosts)

    host_count = count_distinct("servername")
    offset = avg(residual - linear_term) * host_count / (host_count + prior_hosts)
    model_offsets = training.groupBy("model").agg(offset.alias("level"))
    predicted_pf = greatest(
        least(col("pf") + linear_term + coalesce_zero("level"), lit(1)), lit(0)
    )
    return lookup_join(labelled, model_offsets, ["model"]).select(
        *SERVER_DAY_KEY,
        "role",
        "measured_watts",
        "baseline_watts",
        (col("rated_watts") * predicted_pf).alias("predicted_watts"),
    )


def _fit_pooled_ridge(
    training: DataFrame, features: list[Column], label: Column, prior_hosts: float
) -> Column:
    """Fit a ridge regression of `label` on `features` and return the prediction expression.

    The fit is solved from a single row of aggregated moments. Covariances are computed within each
    hardware model, so that differences between models do not confound the effect of load.
    """
    terms = [*features, label]
    moments = [*map(avg, terms), *(covar_pop(x, y) for x in features for y in terms)]
    model_stats = training.groupBy("model").agg(
        count_distinct("servername").alias("hosts"), array(*moments).alias("moments")
    )
    weighted_sums = (
        F.sum(col("hosts") * col("moments")[index]) for index in range(len(moments))
    )
    host_count, *moment_sums = model_stats.agg(F.sum("hosts"), *weighted_sums).first()
    if not host_count:
        return lit(0.0)

    means, covariances = np.split(np.array(moment_sums) / host_count, [len(terms)])
    normal_equations = covariances.reshape(len(features), len(terms))
    penalty = LOAD_VARIANCE * prior_hosts / host_count * np.eye(len(features))
    slopes = np.linalg.solve(
        normal_equations[:, :-1] + penalty, normal_equations[:, -1]
    )
    intercept = (
        means[-1] * host_count / (host_count + prior_hosts) - slopes @ means[:-1]
    )
    return sum(
        (slope * x for slope, x in zip(slopes.tolist(), features)),
        lit(float(intercept)),
    )
