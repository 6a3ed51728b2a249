"""Tests for reports and history tables, using small inputs that can be checked by hand."""

from __future__ import annotations

from datetime import date

from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    MONTH,
    timestamp_at,
    offset_day,
    create_df,
    make_reading,
    make_server,
)
from wattledger.operators import (
    audits,
    emissions,
    hosts,
    meters,
    migrations,
    reports,
    telemetry,
)

FOOTPRINT_SCHEMA = """
    period date, datacenter string, application string, total_mwh double, location_tco2e double"""
HOST_ENERGY_SCHEMA = "period date, servername string, origin string, energy_mwh double"
MONDAY = date(2024, 4, 15)


def test_top_emitters_break_ties_by_name_and_compute_share_over_all_applications(spark):
    rows = [
        (DAY, "north", "b", 1, 2 + 1e-12),
        (DAY, "north", "a", 1, 1),
        (DAY, "south", "a", 1, 1),
        (DAY, "north", "c", 1, 1),
        (DAY, "east", "a", 9, None),
        (DAY, "north", None, 9, 9),
    ]
    assert_rows_equal(
        reports.rank_applications_by_emissions(
            create_df(spark, FOOTPRINT_SCHEMA, rows), count=2
        ),
        [(MONTH, 1, "a", 2, 2, 2, 0.4), (MONTH, 2, "b", 1, 1, 2, 0.4)],
    )


def test_week_over_week_change_compares_daily_means_of_consecutive_weeks_only(spark):
    daily_totals = [(0, 1, 1), (1, 3, 1), (7, 4, 6), (21, 4, 6)]
    footprint_df = create_df(
        spark,
        FOOTPRINT_SCHEMA,
        [(offset_day(n), "north", "a", *totals) for n, *totals in daily_totals],
    )
    assert_rows_equal(
        reports.compute_emission_changes(footprint_df).drop("application"),
        [
            (MONDAY, 2, 2, 1, None, None, None),
            (date(2024, 4, 22), 1, 4, 6, 2, 6, 3),
            (date(2024, 5, 6), 1, 4, 6, None, None, None),
        ],
    )


def test_rollup_has_server_and_estate_rows_at_each_grain(spark):
    energy_df = create_df(
        spark,
        HOST_ENERGY_SCHEMA,
        [(MONDAY, "a", "actual", 1), (offset_day(-3), "a", "rated", 2)],
    )
    expected_totals = [
        ("day", offset_day(-3), 1, 2, 0),
        ("day", MONDAY, 1, 1, 1),
        ("week", date(2024, 4, 8), 1, 2, 0),
        ("week", MONDAY, 1, 1, 1),
        ("year", date(2024, 1, 1), 2, 3, 1),
    ]
    assert_rows_equal(
        reports.roll_up_energy(energy_df),
        [
            (grain, start, name, *sums)
            for grain, start, *sums in expected_totals
            for name in ("a", None)
        ],
    )


def test_host_is_idle_at_threshold_of_95_in_100_samples(spark):
    loads = {
        "idle": [5] * 95 + [25] * 5,
        "busy": [5] * 94 + [25] * 6,
        "brief": [0] * 99 + [-1],
    }
    samples = [
        (timestamp_at(), name, load)
        for name, values in loads.items()
        for load in values
    ]
    energy_df = create_df(
        spark, HOST_ENERGY_SCHEMA, [(DAY, name, "rated", 2) for name in loads]
    )
    assert_rows_equal(
        reports.find_idle_servers(create_df(spark, "cpu_samples", samples), energy_df),
        [(MONTH, "idle", 100, 6, 1, 0, 2)],
    )


def test_scope2_statement_reports_energy_with_missing_emission_factor(spark):
    schema = """period date, country string, it_energy double, building_energy double,
                loc_m double, mar_m double"""
    site_days_df = create_df(
        spark, schema, [(DAY, None, 2, 1, 0.5, None), (DAY, None, 4, None, None, 0)]
    )
    assert_rows_equal(
        emissions.build_scope2_statement(site_days_df),
        [(MONTH, None, 2, 7, 1.5, 0, 4, 3)],
    )


def test_trailing_week_window_uses_calendar_days_and_skips_invalid_days(spark):
    daily_energy = [(0, 1, 1), (3, 1, 0), (4, None, 1), (6, 0, 3), (7, 1, 2)]
    meters_df = create_df(
        spark,
        "meters",
        [(offset_day(n), "north", *energy) for n, *energy in daily_energy],
    )
    assert_rows_equal(
        meters.compute_efficiency_trend(meters_df).drop("datacenter"),
        [(DAY, 2, 1, 2), (offset_day(6), 1, 2, 1.25), (offset_day(7), 1.5, 2, 1.2)],
    )


def test_peak_demand_counts_each_server_once_and_breaks_ties_by_earliest_time(spark):
    polls = [*[(100, "a", 100), (119, "a", 300)] * 9, (101, "b", 100), (120, "a", 300)]
    servers_df = create_df(
        spark, "servers", [make_server("a", 700), make_server("b", None)]
    )
    peaks_df = telemetry.compute_site_peak_demand(
        create_df(spark, "readings", [make_reading(*poll) for poll in polls]),
        hosts.build_rated_hosts(servers_df, create_df(spark, "hardware", [])),
    )
    assert_rows_equal(peaks_df, [(DAY, "north", timestamp_at(100), 300, 2, 700)])


def test_orphan_readings_are_classified_as_misspelt_other_days_or_unknown(spark):
    names = ["a", " A.example.invalid ", "b", "B", None]
    daily_power_df = telemetry.aggregate_daily_power(
        create_df(spark, "readings", [make_reading(0, n, 1000) for n in names])
    )
    servers_df = create_df(
        spark,
        "servers",
        [make_server("a"), make_server("a"), make_server("b", day=offset_day(1))],
    )
    assert_rows_equal(
        audits.find_orphan_readings(daily_power_df, servers_df).drop(
            "period", "reading_count"
        ),
        [
            (names[1], 0.024, "misspelt", "a"),
            ("b", 0.024, "other_days", None),
            ("B", 0.024, "unknown", None),
        ],
    )


def test_inventory_history_closes_validity_range_on_change_or_missing_day(spark):
    cluster_by_day = {0: None, 1: None, 2: "c", 3: None, 5: None}
    rows = [
        make_server("a", day=offset_day(day), cluster=name)
        for day, name in cluster_by_day.items()
    ]
    servers_df = create_df(spark, "servers", rows)
    rated_hosts_df = hosts.build_rated_hosts(
        servers_df, create_df(spark, "hardware", [])
    )
    history_df = hosts.build_inventory_history(rated_hosts_df, servers_df)
    assert_rows_equal(
        history_df.select("valid_from", "valid_to", "clustername", "is_current"),
        [
            (offset_day(first), offset_day(last), cluster_by_day[first], last == 5)
            for first, last in [(0, 1), (2, 2), (3, 3), (5, 5)]
        ],
    )


def test_migration_is_detected_across_missing_days_and_links_hosts_into_one_domain(
    spark,
):
    placements = [
        (0, "b", "v"),
        (1, "b", "v"),
        (4, "a", "v"),
        (4, "b", "v"),
        (4, "c", None),
    ]
    vms_df = create_df(
        spark,
        "vms",
        [(offset_day(day), *placement, 2) for day, *placement in placements],
    )
    rows = [
        make_server("b", day=offset_day(1), cluster="old"),
        make_server("a", day=DAY, cluster="other"),
    ]
    servers_df = create_df(spark, "servers", rows)
    assert_rows_equal(
        migrations.detect_vm_migrations(vms_df, servers_df),
        [("v", offset_day(4), offset_day(1), "b", "a", "old", None, "north", None)],
    )
    assert_rows_equal(
        migrations.find_migration_domains(vms_df, servers_df),
        [("a", "a", 2, 2), ("b", "a", 2, 2), ("c", "c", 1, 0)],
    )
