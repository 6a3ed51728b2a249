"""Tests for temporal joins, gap filling and anomaly detection."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    NEXT_DAY,
    timestamp_at,
    offset_day,
    create_df,
    make_reading,
)
from wattledger.operators import telemetry, temporal

POWER_SCHEMA = "ts timestamp, servername string, watts double"
CPU_LOAD_SCHEMA = "sample_ts timestamp, servername string, cpu_util double"


@pytest.fixture(scope="module")
def points():
    """Return power and CPU rows with timestamps within a microsecond of a 20-minute grid.

    The data is skewed: a third of the power rows are duplicates of a single row.
    """
    rng = Random(7)

    def make_point() -> tuple:
        ts = timestamp_at(20 * rng.randrange(80)) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
        return ts, rng.choice("ab"), rng.randrange(100)

    power_rows = [make_point() for _ in range(600)]
    cpu_rows = [make_point() for _ in range(90)]
    return power_rows + [(*cpu_rows[0][:2], 1)] * 300, cpu_rows + cpu_rows[:10]


def test_as_of_join_matches_brute_force(spark, points):
    power_rows, cpu_rows = points
    expected = []
    for ts, server, watts in power_rows:
        earliest = ts - timedelta(hours=1)
        candidates = [
            (sample_ts, cpu)
            for sample_ts, sample_server, cpu in cpu_rows
            if sample_server == server and earliest <= sample_ts <= ts
        ]
        if candidates:
            expected.append((ts, server, watts, *max(candidates)))
    joined_df = temporal.as_of_join(
        create_df(spark, POWER_SCHEMA, power_rows),
        create_df(spark, CPU_LOAD_SCHEMA, cpu_rows),
    )
    assert_rows_equal(joined_df, expected)


def test_interval_join_matches_brute_force(spark, points):
    power_rows, cpu_rows = points
    expected = [
        (ts, server, watts, sample_ts, cpu)
        for ts, server, watts in power_rows
        for sample_ts, sample_server, cpu in cpu_rows
        if sample_server == server and ts - timedelta(minutes=20) < sample_ts <= ts
    ]
    joined_df = temporal.interval_join(
        create_df(spark, POWER_SCHEMA, power_rows),
        create_df(spark, CPU_LOAD_SCHEMA, cpu_rows),
    )
    assert_rows_equal(joined_df, expected)


def test_fills_gaps_of_at_most_six_slots_across_midnight(spark):
    polls = [(1400, 50), (1419, 150), (1540, 800), (1560, 0), (1700, 600)]
    readings_df = create_df(
        spark, "readings", [make_reading(minute, "a", watts) for minute, watts in polls]
    )
    assert_rows_equal(
        telemetry.compute_gap_filled_energy(readings_df),
        [(DAY, "a", 1, 1, 300 / 3e6), (NEXT_DAY, "a", 2, 5, (2500 + 800 + 600) / 3e6)],
    )


def test_anomaly_detection_requires_enough_baseline_days_of_same_day_type(spark):
    weekday_watts = {0: 100, 1: 100, 2: 100, 5: 100, 6: 120, 7: 121, 8: 40}
    weekend_watts = {3: 10, 4: 10, 10: 900}
    rows = [
        (offset_day(offset), "a", watts)
        for offset, watts in (weekday_watts | weekend_watts).items()
    ]
    daily_df = create_df(
        spark, "period date, servername string, avg_watts double", rows
    )
    assert_rows_equal(
        telemetry.detect_power_anomalies(daily_df),
        [(offset_day(7), "a", 121, 100, 5, 4.2), (offset_day(8), "a", 40, 100, 5, -12)],
    )
