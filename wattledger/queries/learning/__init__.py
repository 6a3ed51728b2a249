"""Models trained on the measurements to validate or replace the fixed assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.attribution import calibrate_power_curve
from wattledger.operators import forecast, load_shapes, power_models
from wattledger.plans import attribution
from wattledger.plans import learning as plan
from wattledger.session import materialise, create_scratch_folder
from wattledger.sources.estate import Estate


def power_cpu_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each power reading to its server's latest CPU sample within the past hour."""
    return plan.aligned_pairs(Estate(spark, data_dir))


def learned_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing step curve of power factors to each equipment type's measurements."""
    return calibrate_power_curve(
        Estate(spark, data_dir), create_scratch_folder(spark, "curve")
    )


def recalibrated_host_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host-day's rated energy under both the standard and the learned power curve."""
    rated_energy_df = attribution.build_rated_host_energy(Estate(spark, data_dir))
    return power_models.apply_power_curve(
        rated_energy_df, learned_power_curve(spark, data_dir)
    )


def model_power_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each hardware model's idle power and watts per percentage point of CPU load."""
    return power_models.fit_power_regression(
        plan.build_training_pairs(Estate(spark, data_dir))
    )


def learned_unmeasured_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean power of every host-day, alongside its rated and measured power."""
    labelled_df = power_models.label_host_days(
        attribution.build_hosts_with_readings(Estate(spark, data_dir))
    )
    return power_models.predict_power(materialise(labelled_df))


def site_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's metered energy for the latest week, alongside the actual values."""
    return forecast.site_energy_forecast(Estate(spark, data_dir)["meters"])


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster measured servers into four groups by their daily load profile."""
    profiles_df = load_shapes.compute_load_profiles(Estate(spark, data_dir)["readings"])
    return load_shapes.cluster_profiles(profiles_df)


def vm_power_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each VM's share of its host's measured power, using CPU samples where available."""
    return plan.build_vm_power(Estate(spark, data_dir))
