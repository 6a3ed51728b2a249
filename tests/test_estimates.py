"""Tests that sketch and sampling estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.compare import assert_tables_equal
from tests.samples import DAY, offset_day, create_df, make_reading
from wattledger.functions import sketches
from wattledger.operators import estimates


@pytest.fixture(autouse=True)
def small_task_groups(monkeypatch):
    """Reduce the merge group size so that both merge stages combine multiple sketches."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)


def test_percentiles_are_observed_values_within_rank_error(spark):
    rng = Random(1)
    model_by_host = {"a": "R1", "b": "R1", "c": None, "d": "rare"}
    samples = [(rng.choice("abcx"), rng.lognormvariate(6, 1)) for _ in range(40_000)]
    samples += [("d", 7), ("d", 0), ("d", None), *[("a", 400)] * 5000]
    readings_df = create_df(
        spark, "readings", [make_reading(0, *sample) for sample in samples]
    ).repartition(8)
    host_rows = [(DAY, *host) for host in model_by_host.items()]
    hosts_df = create_df(
        spark, "period date, servername string, model string", host_rows
    )

    rows = estimates.estimate_power_percentiles(readings_df, hosts_df).collect()
    assert Counter(row.model for row in rows) == Counter(set(model_by_host.values()))
    for row in rows:
        watts = np.array(
            [w for name, w in samples if w and model_by_host.get(name, "") == row.model]
        )
        assert (row.reading_count, row.highest_watts) == (len(watts), watts.max())
        for column, quantile in estimates.PERCENTILES.items():
            assert row[column] in watts
            assert np.mean(watts < row[column]) <= quantile + 0.002
            assert np.mean(watts <= row[column]) >= quantile - 0.002


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    rng = Random(2)
    rows = [
        (
            offset_day(rng.randrange(12)),
            f"h{rng.randrange(size)}",
            str(size),
            instance_id,
            None,
        )
        for size in (3, 40, 900, 30_000)
        for instance_id in range(size)
    ]
    rows += [
        (DAY, None, "", None, True),
        (DAY, "", "blank", 0, True),
        (DAY, "h", None, 1, True),
    ]
    groups = defaultdict(list)
    for day, host, application, instance, _ in rows:
        for week in (None, day - timedelta(day.weekday())):
            if application is not None:
                groups[application, week].append((day, host, instance))

    counts_df = estimates.estimate_application_distinct_counts(
        create_df(spark, "app_instances", rows)
    )
    actual = {row[:2]: row[2:] for row in counts_df.collect()}
    assert actual.keys() == groups.keys()
    for key, group_rows in groups.items():
        day_count, *exact_counts = (
            len(set(values) - {None}) for values in zip(*group_rows)
        )
        assert actual[key][0] == day_count
        assert actual[key][1:] == pytest.approx(exact_counts, rel=0.05)
    duplicated_df = create_df(
        spark, "app_instances", rng.sample(rows * 2, 2 * len(rows))
    ).repartition(5)
    assert_tables_equal(
        estimates.estimate_application_distinct_counts(duplicated_df), counts_df
    )


@pytest.mark.parametrize("order", [1, -1])
def test_detects_overpolled_servers_among_many_low_frequency_servers(spark, order):
    reading_counts = {"third": 33_000, "two-percent": 2000, "under-one-percent": 999}
    names = [
        *Counter(reading_counts).elements(),
        *map(str, range(100_000 - sum(reading_counts.values()))),
    ]
    rows = [make_reading(0, name, 1) for name in [*names, *[None] * 5000]][::order]
    overpolled = estimates.find_overpolled_servers(
        create_df(spark, "readings", rows).repartition(6)
    ).collect()
    assert sorted(row.servername for row in overpolled) == ["third", "two-percent"]
    for row in overpolled:
        assert row.day_readings == 100_000
        assert row.estimated_readings == pytest.approx(
            reading_counts[row.servername], abs=500
        )


def test_audit_sample_is_deterministic_and_estimates_monthly_totals(spark):
    rng = Random(3)
    energies = [*(rng.lognormvariate(0, 1) for _ in range(8000)), 500, 0, -1]
    days = (DAY, offset_day(30))
    rows = [
        (day, str(n), "rated", mwh) for day in days for n, mwh in enumerate(energies)
    ]
    schema = "period date, servername string, origin string, energy_mwh double"
    total_mwh = sum(energies[:-2])
    inclusion_probs = [min(1, 1000 * mwh / total_mwh) for mwh in energies[:-2]]

    sample_df = estimates.audit_sample(create_df(spark, schema, rows))
    for day in days:
        sampled_rows = {
            int(row.servername): row for row in sample_df.collect() if row.period == day
        }
        assert {
            n for n, prob in enumerate(inclusion_probs) if prob == 1
        } <= sampled_rows.keys()
        assert all(
            row.inclusion_chance == pytest.approx(inclusion_probs[n])
            for n, row in sampled_rows.items()
        )
        assert len(sampled_rows) == pytest.approx(sum(inclusion_probs), abs=150)
        assert sum(
            row.represented_mwh for row in sampled_rows.values()
        ) == pytest.approx(total_mwh, rel=0.15)
    assert_tables_equal(
        estimates.audit_sample(create_df(spark, schema, rows[::-1]).repartition(3)),
        sample_df,
    )
