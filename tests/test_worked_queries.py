"""Tests of queries against hand-calculated results for a small estate.

Host `a` is measured at 500 W for two hours and runs VM `v`. Host `b` is rated at 10 percent load
and runs an application directly. `blind` has no utilisation report, and `stray` is missing from the
inventory.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    MONTH,
    timestamp_at,
    build_estate,
    offset_day,
    make_server_entry,
    make_server_page,
    make_poll_target_files,
    make_reading,
    make_server,
)
from wattledger.queries.catalog import QUERIES

SERVICES = [{"name": "mail"}, {"name": "chat"}]
ESTATE_TABLES = {
    "servers": [
        make_server("a", key=1),
        make_server("b", key=2),
        make_server("blind", 0, kind="storage"),
    ],
    "hardware": [
        (1, "DELL", "R1", 1000),
        (2, "DELL", "R1", 1000),
        (3, "DELL", "R9", 500),
    ],
    "readings": [
        make_reading(0, "a", 400, 60),
        make_reading(60, "a", 600, 60),
        make_reading(-2880, "b", 100),
        make_reading(0, "blind", None),
        *(make_reading(60 * hour, "stray", 70) for hour in range(6)),
    ],
    "vms": [(DAY, "a", "v", 4), (DAY, "stray", "lost", 2)],
    "utilisation": [(MONTH, "a", 10), (MONTH, "b", 10), (MONTH, "v", 50)],
    "cpu_samples": [(timestamp_at(0), "a", 10), (timestamp_at(60), "a", 12)],
    "app_instances": [
        (DAY, "v", "shop", 1, False),
        (DAY, "v", "shop", 2, False),
        (DAY, "v", "shop", 3, False),
        (DAY, "b", "wiki", 4, False),
        (DAY, "lost", "ghost", 5, False),
    ],
    "meters": [(DAY, "north", 0.01, 0.02108)],
    "factors": [("Norland", 0.5, 0.1)],
    "sites": [("north", None, "Norland", [("compute", 0.7), ("storage", 0.2)], [])],
    "landed_files": [
        *make_poll_target_files("a"),
        make_server_page("vms", [make_server_entry("v", "Virtual", services=SERVICES)]),
    ],
}

# In MWh: `a` extrapolated to 24 hours, `a` summed over its two intervals, the rated energy of `b`,
# and the metered energy that the hosts do not account for.
EXTRAPOLATED = 0.012
SUMMED = 0.001
RATED = 0.01008
GAP = 0.01
VM_TOTAL = 0.03108 * EXTRAPOLATED / (EXTRAPOLATED + RATED)
SHOP_SHARE = SUMMED / (SUMMED + RATED)

# Query name -> (columns to compare, expected rows).
EXPECTED_RESULTS = {
    "estate_map": (
        "hardware_key model servername vm_name application instance_id",
        [
            (1, "R1", "a", None, None, None),
            *((1, "R1", "a", "v", "shop", instance_id) for instance_id in (1, 2, 3)),
            (2, "R1", "b", None, "wiki", 4),
            (None, None, "blind", None, None, None),
            (3, "R9", None, None, None, None),
        ],
    ),
    "measured_servers": (
        "period servername",
        [(DAY, "a"), (DAY, "stray"), (offset_day(-2), "b")],
    ),
    "unmeasured_servers": (
        "period servername last_measured days_since",
        [(DAY, "b", offset_day(-2), 2), (DAY, "blind", None, None)],
    ),
    "actual_energy": (
        "servername avg_watts measured_minutes energy_mwh",
        [("a", 500, 120, EXTRAPOLATED)],
    ),
    "rated_energy": (
        "servername cpu_util pf energy_mwh",
        [("b", 10, 0.42, RATED), ("blind", None, 0, 0)],
    ),
    "gap_by_fractions": (
        "type fraction type_gap_mwh",
        [("compute", 0.7, 0.007), ("storage", 0.2, 0.002)],
    ),
    "application_overheads": (
        "application it_by_instances it_by_energy building_by_energy",
        [
            ("shop", 0.75 * GAP, SHOP_SHARE * GAP, SHOP_SHARE * 0.01),
            ("wiki", 0.25 * GAP, (1 - SHOP_SHARE) * GAP, (1 - SHOP_SHARE) * 0.01),
            (None, 0, 0, 0),
        ],
    ),
    "application_category_overheads": (
        "application type overhead_mwh",
        [
            ("shop", "compute", 0.00525),
            ("shop", "storage", 0.0015),
            ("wiki", "compute", 0.00175),
            ("wiki", "storage", 0.0005),
        ],
    ),
    "service_emissions": (
        "service vm_count total_mwh location_tco2e market_tco2e",
        [
            (name, 1, VM_TOTAL / 2, VM_TOTAL / 4, VM_TOTAL / 20)
            for name in ("mail", "chat")
        ],
    ),
    "measurement_coverage": (
        "server_count measured_servers thin_servers blind_servers measured_share",
        [(3, 1, 1, 1, EXTRAPOLATED / (EXTRAPOLATED + RATED))],
    ),
    "energy_method_comparison": (
        "model host_days interval_mwh extrapolated_mwh rated_mwh rated_ratio rated_error",
        [("R1", 1, SUMMED, EXTRAPOLATED, RATED, 0.84, 0.16)],
    ),
    "stuck_sensors": (
        "servername watts first_ts last_ts hour_count",
        [("stray", 70, timestamp_at(0), timestamp_at(300), 6)],
    ),
    "orphan_workloads": (
        "kind name host",
        [("vm", "lost", "stray"), ("application", "ghost", "lost")],
    ),
    "recalibrated_host_energy": (
        "servername standard_pf learned_pf learned_mwh",
        [("a", 0.42, 0.5, 0.012), ("b", 0.42, 0.5, 0.012), ("blind", 0.42, 0.42, 0)],
    ),
    "stream_active_readings": (
        "ts servername vendor console_fqdn",
        [(timestamp_at(minute), "a", "DELL", "a.invalid") for minute in (0, 60)],
    ),
    "stream_hourly_site_emissions": (
        "hour_start server_count energy_mwh location_tco2e",
        [(timestamp_at(0), 1, 0.0004, 0.0002), (timestamp_at(60), 1, 0.0006, 0.0003)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return build_estate(
        spark, tmp_path_factory.mktemp("worked"), **ESTATE_TABLES
    ).folder


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, folder, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert_rows_equal(
        QUERIES[name](spark, folder).select(columns.split()), expected_rows
    )


def test_unmetered_days_use_site_uplift_with_estate_fallback(spark, estate_of):
    site_days = [(0, "north"), (0, "south"), (1, "north"), (1, "west"), (20, "north")]
    estate = estate_of(
        servers=[
            make_server(site, day=offset_day(day), site=site) for day, site in site_days
        ],
        utilisation=[(offset_day(day), site, 100) for day, site in site_days],
        meters=[(DAY, "north", 0.012, 0.036), (DAY, "south", 0.024, 0.072)],
        factors=[("Norland", 0.5, None), ("Norland", 0.25, None)],
    )
    estimates_df = QUERIES["unmetered_site_emissions"](spark, estate.folder)
    assert_rows_equal(
        estimates_df,
        [
            (offset_day(1), "north", "Norland", 0.024, "site", 2, 0.048, 0.012, None),
            (offset_day(1), "west", "Norland", 0.024, "estate", 3, 0.072, 0.018, None),
            (offset_day(20), "north", "Norland", 0.024, None, None, None, None, None),
        ],
    )
