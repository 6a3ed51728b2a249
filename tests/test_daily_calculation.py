"""Tests for the daily calculation, using a two-site worked example and variations of it."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_date

from tests.compare import assert_rows_equal
from tests.samples import DAY, MONTH, NEXT_DAY, create_df, make_reading
from wattledger import Days, Estate
from wattledger.operators import (
    allocation,
    audits,
    overheads,
    reports,
    telemetry,
    utilisation,
)
from wattledger.plans import attribution, calculation

UK, HK = "United Kingdom", "Hong Kong"


def parse_utc_time(time: str) -> datetime:
    return datetime.fromisoformat(f"{DAY}T{time}+00:00")


# The worked example: nine servers, of which four are measured, and seven VMs in one cluster.
EXAMPLE_TABLES = {
    "readings": [
        (parse_utc_time("05:37:47"), "GB00001", 650, 700, 750, 20),
        (parse_utc_time("05:37:48"), "GB00002", 500, 550, 575, 20),
        (parse_utc_time("05:37:49"), "GB00005", 550, 600, 650, 20),
        (parse_utc_time("05:57:49"), "GB00001", 650, 680, 750, 20),
        (parse_utc_time("05:57:50"), "GB00002", 500, 510, 520, 20),
        (parse_utc_time("05:57:50"), "GB00005", 550, 610, 650, 20),
        (parse_utc_time("05:57:50"), "HK00001", 600, 700, 750, 20),
        (parse_utc_time("05:57:50"), "HK00001", 600, 700, 750, 20),
    ],
    "servers": [
        (DAY, "Cluster1", "GB00001", "compute", "dc1", UK, 800, None),
        (DAY, "Cluster1", "GB00002", "compute", "dc1", UK, 600, None),
        (DAY, "Cluster1", "GB00003", "compute", "dc1", UK, 700, None),
        (DAY, None, "GB00004", "compute", "dc1", UK, 610, None),
        (DAY, None, "GB00005", "storage", "dc1", UK, 700, None),
        (DAY, None, "GB00006", "storage", "dc1", UK, 750, None),
        (DAY, None, "GB00007", "network", "dc1", UK, 800, None),
        (DAY, None, "HK00001", "network", "dc2", HK, 800, None),
        (DAY, None, "HK00002", "compute", "dc2", HK, 750, None),
    ],
    "vms": [
        (DAY, f"GB0000{host}", f"GBVM00{number}", 2)
        for number, host in enumerate([1, 1, 1, 2, 2, 3, 3], 1)
    ],
    "utilisation": [
        (MONTH, "GB00001", 8),
        (date(2024, 3, 1), "GB00002", 8),
        *(
            (MONTH, f"GB0000{number}", cpu_util)
            for number, cpu_util in enumerate([7, 7, 9, 15, 8], 3)
        ),
        (MONTH, "HK00001", 8),
        (MONTH, "HK00002", 30),
        *(
            (MONTH, f"GBVM00{n}", cpu_util)
            for n, cpu_util in enumerate([13, 6, 46, 33, 12, 12, 15], 1)
        ),
    ],
    "meters": [(DAY, "dc1", 0.07, 0.15), (DAY, "dc2", 0.02, 0.04)],
    "factors": [(HK, 0.47, 0.461), (UK, 0.21059, 0.008)],
}

# Hand-calculated to nine decimal places: energy, share, both overheads, total and both emissions.
EXPECTED_TEXT = """
    GBVM001 0.004739478 0.111557034 0.004403250 0.004266607 0.013409335 0.002823872 0.000107275
    GBVM002 0.004739478 0.111557034 0.004403250 0.004266607 0.013409335 0.002823872 0.000107275
    GBVM003 0.006883528 0.162023311 0.006395197 0.006196738 0.019475463 0.004101338 0.000155804
    GBVM004 0.005755081 0.135462112 0.005346804 0.005180880 0.016282764 0.003428987 0.000130262
    GBVM005 0.004739478 0.111557034 0.004403250 0.004266607 0.013409335 0.002823872 0.000107275
    GBVM006 0.004739478 0.111557034 0.004403250 0.004266607 0.013409335 0.002823872 0.000107275
    GBVM007 0.004739478 0.111557034 0.004403250 0.004266607 0.013409335 0.002823872 0.000107275
    GB00004 0.006148800 0.144729409 0.005712592 0.005535316 0.017396708 0.003663573 0.000139174
    GB00005 0.014520000 0.657608696 0.014316672 0.013457113 0.042293785 0.008906648 0.000338350
    GB00006 0.007560000 0.342391304 0.007454135 0.007006596 0.022020731 0.004637346 0.000176166
    GB00007 0.008064000 1.000000000 0.016129548 0.011290323 0.035483871 0.007472548 0.000283871
    HK00001 0.016800000 1.000000000 0.003845161 0.010322581 0.030967742 0.014554839 0.014276129
    HK00002 0.009180000 1.000000000 0.010174839 0.009677419 0.029032258 0.013645161 0.013383871
"""
EXPECTED = {
    name: tuple(map(float, metrics))
    for name, *metrics in map(str.split, EXPECTED_TEXT.strip().splitlines())
}
CLUSTER_MWH = 0.036336


def without(table: str, *names: str) -> dict[str, list]:
    return {table: [row for row in EXAMPLE_TABLES[table] if not set(names) & set(row)]}


def extend_example_table(table: str, *rows: tuple) -> dict[str, list]:
    return {table: [*EXAMPLE_TABLES[table], *rows]}


@pytest.fixture
def example(estate_of):
    return lambda **overrides: estate_of(**(EXAMPLE_TABLES | overrides))


def index_by_workload(df) -> dict:
    rows = df.collect()
    rows_by_workload = {row.vm_name or row.servername: row for row in rows}
    assert len(rows_by_workload) == len(rows)
    return rows_by_workload


def assert_matches_example(df) -> None:
    workloads = index_by_workload(df)
    assert workloads.keys() == EXPECTED.keys()
    first_metric_index = df.columns.index("energy_mwh")
    for name, metrics in EXPECTED.items():
        assert workloads[name][first_metric_index:] == pytest.approx(metrics, abs=1e-9)
    totals = [
        sum(row[name] for row in workloads.values())
        for name in reports.FOOTPRINT_COLUMNS
    ]
    assert totals == pytest.approx([0.28, 0.0745298, 0.02942], abs=1e-12)


def test_workload_emissions_match_hand_calculated_values(example):
    assert_matches_example(calculation.workload_emissions(example()))


def test_intermediate_results_match_expected_values(example):
    estate = example()
    server_energy_df = calculation.server_energy(estate)
    assert_rows_equal(
        server_energy_df.select(
            "servername", "origin", "avg_watts", "measured_minutes", "energy_mwh"
        ),
        [
            ("GB00001", "actual", 690, 40, 0.01656),
            ("GB00002", "actual", 530, 40, 0.01272),
            ("GB00003", "rated", 700, 0, 0.007056),
            ("GB00004", "rated", 610, 0, 0.0061488),
            ("GB00005", "actual", 605, 40, 0.01452),
            ("GB00006", "rated", 750, 0, 0.00756),
            ("GB00007", "rated", 800, 0, 0.008064),
            ("HK00001", "actual", 700, 40, 0.0168),
            ("HK00002", "rated", 750, 0, 0.00918),
        ],
    )
    totals_df = allocation.compute_cluster_totals(
        server_energy_df, calculation.vm_weights(estate)
    )
    assert_rows_equal(totals_df, [(DAY, "Cluster1", 3, CLUSTER_MWH, 7, 6.44)])
    shares_df = overheads.rated_power_split(estate["servers"])
    assert_rows_equal(
        shares_df.select("datacenter", "site_watts").distinct(),
        [("dc1", 4960), ("dc2", 1550)],
    )


def test_multi_day_run_matches_single_day_results(example):
    one_day = NEXT_DAY - DAY
    two_day_tables = {
        name: [
            *EXAMPLE_TABLES[name],
            *((time + one_day, *rest) for time, *rest in EXAMPLE_TABLES[name]),
        ]
        for name in ("readings", "servers", "vms", "meters")
    }
    emissions_df = calculation.workload_emissions(example(**two_day_tables))
    for day in (DAY, NEXT_DAY):
        assert_matches_example(emissions_df.filter(col("period") == day))


def test_power_factor_bounds_are_inclusive_and_unmatched_utilisation_gets_zero(spark):
    expected = [
        (-1, 0.3),
        (5, 0.3),
        (5.01, 0.42),
        (95, 0.91),
        (100, 1),
        (100.01, 0),
        (None, 0),
    ]
    utilisation_df = create_df(
        spark, "cpu_util double", [(cpu_util,) for cpu_util, _ in expected]
    )
    assert_rows_equal(utilisation.with_power_factor(utilisation_df), expected)


def test_custom_power_curve_overrides_default(spark):
    utilisation_df = create_df(spark, "cpu_util double", [(10,), (60,)])
    assert_rows_equal(
        utilisation.with_power_factor(utilisation_df, [(100, 1), (50, 0.4)]),
        [(10, 0.4), (60, 1)],
    )


def test_daily_mean_is_unweighted_and_interval_energy_is_time_weighted(spark):
    readings_df = create_df(
        spark,
        "readings",
        [make_reading(0, "a", 100, 10), make_reading(30, "a", 200, 30)],
    )
    assert_rows_equal(
        telemetry.aggregate_daily_power(readings_df), [(DAY, "a", 150, 40, 2)]
    )
    assert_rows_equal(
        telemetry.interval_energy(readings_df), [(DAY, "a", 7000 / 60e6, 40, 2)]
    )


def test_server_energy_with_null_servername_and_stale_or_duplicate_utilisation(example):
    estate = example(
        **without("readings", "GB00002"),
        **extend_example_table(
            "servers", (DAY, None, None, "compute", "dc1", UK, 500, None)
        ),
        **extend_example_table("utilisation", (date(2024, 4, 30), "GB00004", 100)),
    )
    rated_df = calculation.server_energy(estate).filter(
        "type = 'compute' AND origin = 'rated'"
    )
    assert_rows_equal(
        rated_df.select("servername", "avg_watts", "energy_mwh"),
        [
            (
                "GB00002",
                600,
                0,
            ),  # Its only utilisation record is from the previous month.
            ("GB00003", 700, 0.007056),
            (
                "GB00004",
                610,
                0.0061488,
            ),  # One row for each of its two utilisation records.
            ("GB00004", 610, 0.01464),
            ("HK00002", 750, 0.00918),
        ],
    )


def test_energy_of_clustered_host_without_vms_is_allocated_to_cluster_vms(example):
    estate = example(**without("vms", "GBVM006", "GBVM007"))
    workloads = index_by_workload(calculation.workload_emissions(estate))
    assert workloads["GB00003"].energy_mwh is None
    total_vm_mwh = sum(row.energy_mwh for row in workloads.values() if row.vm_name)
    assert total_vm_mwh == pytest.approx(CLUSTER_MWH)


def test_only_attribution_plan_splits_standalone_host_energy_across_vms(example):
    estate = example(
        **extend_example_table(
            "vms", (DAY, "GB00004", "left", 2), (DAY, "GB00004", "right", 2)
        )
    )
    calculated = index_by_workload(calculation.workload_emissions(estate))
    attributed = index_by_workload(attribution.workload_emissions(estate))
    for name in ("left", "right"):
        assert calculated[name].energy_mwh == pytest.approx(0.0061488)
        assert attributed[name].energy_mwh == pytest.approx(0.0030744)
    assert sum(row.total_mwh for row in attributed.values()) == pytest.approx(0.28)


def test_zero_weight_cluster_returns_null_energy(example):
    estate = example(
        **without("utilisation", *(row[2] for row in EXAMPLE_TABLES["vms"]))
    )
    vm_emissions_df = calculation.workload_emissions(estate).filter(
        col("vm_name").isNotNull()
    )
    assert_rows_equal(
        vm_emissions_df.select("energy_mwh", "total_mwh"), [(None, None)] * 7
    )


def test_allocation_leakage_reports_double_counted_and_lost_energy(example):
    estate = example(
        vms=[(DAY, "GB00004", name, 2) for name in ("left", "middle", "right")]
    )
    leakage_df = audits.compute_allocation_leakage(
        *calculation.build_server_energy_and_weights(estate)
    )
    assert_rows_equal(
        leakage_df.select("datacenter", "repeated_mwh", "lost_mwh", "shifted_mwh"),
        [("dc1", 2 * 0.0061488, CLUSTER_MWH, 0), ("dc2", 0, 0, 0)],
    )


def test_metered_energy_below_server_total_gives_negative_overhead_and_reconciles(
    example,
):
    estate = example(meters=[(DAY, "dc2", 0.02, 0.01)])
    emissions_df = calculation.workload_emissions(estate)
    assert index_by_workload(emissions_df)["HK00001"].it_overhead_mwh < 0
    reconciliation_df = audits.reconcile_site_energy(estate["meters"], emissions_df)
    assert_rows_equal(reconciliation_df, [(DAY, "dc2", 0.03, 2, 0, 0.03, "balanced")])


def test_retains_workloads_without_meter_or_emission_factor(example):
    estate = example(**without("meters", "dc2"), **without("factors", UK))
    workloads = index_by_workload(calculation.workload_emissions(estate))
    assert workloads.keys() == EXPECTED.keys()
    assert workloads["HK00001"][-7:] == (pytest.approx(0.0168), *[None] * 6)
    assert workloads["GB00007"][-3:] == (pytest.approx(0.035483871), None, None)


def test_footprint_report_distinguishes_subtotal_from_null_cluster(example):
    emissions_df = calculation.workload_emissions(example())
    report_df = reports.build_footprint_report(emissions_df, {"cluster": "clustername"})
    assert_rows_equal(
        report_df.select(
            "month_start", "level", "clustername", "workload_rows", "energy_mwh"
        ),
        [
            (MONTH, "estate", None, 13, 0.0986088),
            (MONTH, "cluster", "Cluster1", 7, CLUSTER_MWH),
            (MONTH, "cluster", None, 6, 0.0986088 - CLUSTER_MWH),
        ],
    )


def test_reads_parquet_with_timestamp_periods_and_pushes_down_date_filter(
    spark, tmp_path, capsys
):
    for name, rows in EXAMPLE_TABLES.items():
        df = create_df(spark, name, rows).drop("hardware_key")
        if "period" in df.columns:
            df = df.withColumn(
                "period", timestamp_seconds(unix_date("period") * 86_400)
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    estate = Estate(spark, str(tmp_path), Days.of([DAY]))
    assert_matches_example(calculation.workload_emissions(estate))
    estate["servers"].explain("formatted")
    assert "GreaterThanOrEqual(period," in capsys.readouterr().out
