"""Tests that learned models recover known parameters, beat baselines and avoid data leakage."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.history import recorded
from tests.rough_estate import generate_dirty_tables
from tests.samples import (
    DAY,
    timestamp_at,
    offset_day,
    create_df,
    make_reading,
    make_server,
)
from wattledger import Estate
from wattledger.functions import solvers
from wattledger.operators import disaggregation, forecast, load_shapes, power_models
from wattledger.plans import attribution, learning
from wattledger.session import materialise

TRAINING_SCHEMA = """
    servername string, type string, model string, rated_watts double, cpu_util double,
    watts double"""


@pytest.fixture(scope="module")
def large_estate(spark, data_root):
    return Estate(spark, str(data_root / "sf0.1"))


def test_power_curve_pools_decreasing_bins_weighted_by_sample_count(spark):
    pairs = [
        (5, 200),
        (5.1, 600),
        (20, 400),
        (25, 400),
        (25, 400),
        (30, 200),
        (100, 900),
    ]
    training_df = create_df(
        spark, TRAINING_SCHEMA, [("a", "compute", None, 1000, *pair) for pair in pairs]
    )
    assert_rows_equal(
        power_models.learn_power_curve(training_df).select(
            "upper_bound", "observed_pf", "learned_pf"
        ),
        [
            (5, 0.2, 0.2),
            (15, 0.6, 0.4),
            (25, 0.4, 0.4),
            (35, 0.2, 0.4),
            (100, 0.9, 0.9),
        ],
    )


def test_regression_requires_min_samples_and_two_distinct_loads(spark):
    pairs_by_model = {
        "line": [(load, 120 + 2.5 * load) for load in range(30)],
        "flat": [(load, 0.1) for load in range(30)],
        "one-load": [(0.1, watts) for watts in range(30)],
        "few": [(load, load) for load in range(29)],
    }
    rows = [
        ("a", None, model, 1000, *pair)
        for model, pairs in pairs_by_model.items()
        for pair in pairs
    ]
    assert_rows_equal(
        power_models.fit_power_regression(create_df(spark, TRAINING_SCHEMA, rows)),
        [("line", 30, 1, 120, 2.5, 1), ("flat", 30, 1, 0.1, 0, None)],
    )


def test_predicted_power_beats_rated_baseline_on_held_out_devices(large_estate):
    labelled_df = materialise(
        power_models.label_host_days(
            attribution.build_hosts_with_readings(large_estate)
        )
    )
    predictions_df = power_models.predict_power(labelled_df)
    test_pdf = predictions_df.where("role = 'test'").toPandas()
    errors = (
        test_pdf[["predicted_watts", "baseline_watts"]]
        .sub(test_pdf.measured_watts, axis=0)
        .abs()
    )
    assert len(test_pdf) >= 1000
    assert errors.predicted_watts.mean() <= 0.6 * errors.baseline_watts.mean()

    masked_watts = when(col("role") == "test", 1.0).otherwise(col("measured_watts"))
    masked_predictions_df = power_models.predict_power(
        labelled_df.withColumn("measured_watts", masked_watts)
    )
    assert_tables_equal(
        masked_predictions_df.drop("measured_watts"),
        predictions_df.drop("measured_watts"),
    )


def test_predictions_stay_within_rated_power_on_dirty_data(estate_of):
    hosts_df = attribution.build_hosts_with_readings(
        estate_of(**generate_dirty_tables(7))
    )
    labelled_df = materialise(power_models.label_host_days(hosts_df))
    rows = (
        power_models.predict_power(labelled_df)
        .join(labelled_df, ["period", "servername"])
        .collect()
    )
    assert len(rows) == labelled_df.count()
    assert all(0 <= row.predicted_watts <= row.rated_watts for row in rows)


def test_prediction_falls_back_to_baseline_without_training_rows(estate_of):
    estate = estate_of(
        servers=[
            make_server("held-out", key=5),
            make_server("spiky", key=6),
            make_server("unrated", 0),
        ],
        readings=[make_reading(0, "held-out", 400), make_reading(0, "spiky", 65535)],
        utilisation=[(DAY, "spiky", 50)],
    )
    labelled_df = power_models.label_host_days(
        attribution.build_hosts_with_readings(estate)
    )
    assert_rows_equal(
        power_models.predict_power(materialise(labelled_df)),
        [
            (DAY, "held-out", "test", 400, 610, 610),
            (DAY, "spiky", "unmeasured", None, 610, 610),
        ],
    )


def test_forecast_beats_mean_baseline_on_held_out_week(large_estate):
    forecast_pdf = forecast.site_energy_forecast(large_estate["meters"]).toPandas()
    errors = (
        forecast_pdf[["forecast_mwh", "baseline_mwh"]]
        .sub(forecast_pdf.actual_mwh, axis=0)
        .abs()
        .dropna()
    )
    assert len(errors) >= 500 and (forecast_pdf.forecast_mwh >= 0).all()
    assert errors.forecast_mwh.sum() <= 0.8 * errors.baseline_mwh.sum()


def test_forecast_tracks_level_shifts_and_weekly_seasonality_without_leakage(spark):
    def daily_energy(day: int) -> float:
        return (2 if day < 10 else 3) * (0.5 if offset_day(day).weekday() >= 5 else 1)

    history = [(offset_day(day), "a", 0, daily_energy(day)) for day in range(28)]
    edge_cases = [
        (offset_day(27), "a", None, None),
        (offset_day(27), None, 1, 1),
        (offset_day(34), "a", 1, 98),
    ]
    short_history = [(offset_day(day), "young", 1, 1) for day in range(15, 35)]
    rows = forecast.site_energy_forecast(
        create_df(spark, "meters", history + edge_cases + short_history)
    ).collect()
    assert sorted((*row[:3], row.forecast_mwh) for row in rows) == [
        (
            offset_day(day),
            "a",
            99 if day == 34 else None,
            pytest.approx(daily_energy(day), 1e-3),
        )
        for day in range(28, 35)
    ]


def test_clustering_recovers_synthetic_load_shapes(spark):
    rng = Random(4)

    def sample_watts(peak_start: int, hour: int) -> float:
        return (300 if peak_start <= hour < peak_start + 6 else 200) + rng.uniform(
            -5, 5
        )

    rows = [
        make_reading(
            60 * hour, f"{peak_start}-{scale}", scale * sample_watts(peak_start, hour)
        )
        for peak_start in (0, 6, 12, 18)
        for scale in range(1, 11)
        for hour in range(24)
    ]
    rows += [make_reading(60 * hour, "misses-an-hour", 100) for hour in range(23)]
    rows += [
        (timestamp_at(), "0-1", 1, 65535, 400, 20),
        make_reading(0, "0-1", None),
        make_reading(0, None, 1),
    ]
    profiles_df = load_shapes.compute_load_profiles(create_df(spark, "readings", rows))
    shapes_pdf = load_shapes.cluster_profiles(profiles_df).toPandas()

    assert len(shapes_pdf) == 40 and set(shapes_pdf.shape_id) == {0, 1, 2, 3}
    for _, members in shapes_pdf.groupby("shape_id"):
        assert len({name.split("-")[0] for name in members.servername}) == 1
        points = np.stack(members.profile)
        assert points.mean(axis=1) == pytest.approx(1)
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert members.distance.to_numpy() == pytest.approx(distances)


@pytest.mark.parametrize("slopes", [(0, 0), (0, 0, 1), (0, 1, 2)])
def test_each_profile_is_a_centroid_with_fewer_profiles_than_clusters(spark, slopes):
    rows = [
        make_reading(60 * hour, str(host_id), 100 + slope * hour)
        for host_id, slope in enumerate(slopes)
        for hour in range(24)
    ]
    shapes_df = load_shapes.cluster_profiles(
        load_shapes.compute_load_profiles(create_df(spark, "readings", rows))
    )
    assert_rows_equal(shapes_df.select("distance"), [(0,)] * len(slopes))


def test_disaggregation_recovers_watts_per_busy_core_for_each_vm(spark):
    rng = Random(5)
    slopes = {"hungry": 30, "frugal": 5}
    loads = [{name: rng.uniform(0, 100) for name in slopes} for _ in range(24 * 7)]
    host_watts = [
        150 + sum(slopes[vm] * 4 * cpu / 100 for vm, cpu in vm_loads.items())
        for vm_loads in loads
    ]
    samples = [
        (timestamp_at(60 * n), *sample)
        for n, vm_loads in enumerate(loads)
        for sample in vm_loads.items()
    ]
    vm_power_rows = disaggregation.disaggregate_power(
        create_df(
            spark,
            "readings",
            [make_reading(60 * n + 10, "h", w) for n, w in enumerate(host_watts)],
        ),
        create_df(
            spark,
            "vms",
            [(offset_day(n), "h", name, 4) for n in range(7) for name in slopes],
        ),
        create_df(spark, "cpu_samples", samples),
        create_df(spark, "guest_samples", []),
    ).collect()
    assert len(vm_power_rows) == 14
    for row in vm_power_rows:
        assert (row.method, row.sampled_core_share) == ("learned", 1)
        assert row.watts_per_busy_core == pytest.approx(slopes[row.vm_name], abs=1)
        assert row.base_watts == pytest.approx(75, abs=2)


def test_disaggregation_recovers_per_vm_slopes_on_hosts_with_many_vms(
    spark, monkeypatch
):
    monkeypatch.setattr(disaggregation, "VMS_PER_PART", 70)
    rng = Random(6)
    readings = []
    samples = []
    vms = []
    expected_slopes = {}
    # The last host runs virtual desktops, about twenty at a time, that are not in the inventory.
    for host, vm_count, running_count in (
        ("a", 129, 129),
        ("b", 300, 300),
        ("c", 200, 20),
    ):
        slopes = {f"{host}{i}": rng.choice([2, 30]) for i in range(vm_count)}
        expected_slopes |= slopes
        if running_count == vm_count:
            vms += [
                (offset_day(day - 16), host, name, 1)
                for day in range(30)
                for name in slopes
            ]
        for minute in range(-16 * 1440, 14 * 1440, 60):
            loads = {
                name: rng.uniform(0, 100)
                for name in rng.sample([*slopes], running_count)
            }
            samples += [(timestamp_at(minute), host, *load) for load in loads.items()]
            host_watts = 150 + sum(
                slopes[name] * load / 100 for name, load in loads.items()
            )
            readings.append(make_reading(minute, host, rng.gauss(host_watts, 0.5)))
    tables = {
        "readings": readings,
        "vms": vms,
        "cpu_samples": [],
        "guest_samples": samples,
    }
    vm_power_df = disaggregation.disaggregate_power(
        *(create_df(spark, *table) for table in tables.items())
    )
    learned_slopes = dict(
        vm_power_df.select("vm_name", "watts_per_busy_core").distinct().collect()
    )
    assert learned_slopes == pytest.approx(expected_slopes, abs=1)


def test_disaggregation_shuffles_daily_aggregates_and_counts_only_hours_with_power_and_load(
    spark,
):
    rng = Random(8)
    vm_names = [f"v{i}" for i in range(40)]
    sampled_hours = [hour for hour in range(72) if hour % 24 != 5]
    samples = [
        (timestamp_at(60 * hour), "h", vm, rng.uniform(0, 100))
        for vm in vm_names
        for hour in sampled_hours
    ]
    tables = {
        "readings": [
            make_reading(60 * hour, "h", 200) for hour in range(72) if hour % 24 != 9
        ],
        "vms": [
            (offset_day(day), "h", name, 2) for day in range(3) for name in vm_names
        ],
        "cpu_samples": [],
        "guest_samples": samples,
    }
    with recorded(spark) as history:
        vm_power_df = disaggregation.disaggregate_power(
            *(create_df(spark, *t) for t in tables.items())
        )
    assert_rows_equal(
        vm_power_df.select("sampled_hours", "host_watts", "base_watts"),
        [(22, 200, 5)] * 120,
    )
    assert max(history.shuffled_rows) < len(samples) / 10


def test_condensing_regressors_in_chunks_preserves_dual_weights():
    rng = np.random.default_rng(7)
    regressors = rng.normal(size=(2000, solvers.HOURS_IN_MONTH))
    hours = np.arange(5, 200)
    target = regressors[:50, hours].sum(axis=0)
    condensed = solvers.condense(
        np.vstack([*map(solvers.condense, np.split(regressors, 2))])
    )
    assert len(condensed) == solvers.HOURS_IN_MONTH
    expected = solvers.compute_dual_weights(regressors, hours, target)
    assert solvers.compute_dual_weights(condensed, hours, target) == pytest.approx(
        expected, abs=1e-6
    )


def test_vm_shares_sum_to_one_per_host_on_dirty_data(estate_of):
    vm_power_pdf = learning.build_vm_power(
        estate_of(**generate_dirty_tables(8))
    ).toPandas()
    assert set(vm_power_pdf.method) == {"learned", "by_cores"}
    assert not vm_power_pdf.duplicated(disaggregation.PLACEMENT_KEY).any()
    assert (vm_power_pdf[["base_watts", "load_watts"]] >= 0).all(axis=None)
    share_totals = vm_power_pdf.groupby(["period", "servername"]).host_share.sum()
    assert share_totals.to_numpy() == pytest.approx(1)
