"""Tests for attribution: host ratings, imputation, energy conservation, applications and emission factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rough_estate import generate_dirty_tables
from tests.samples import DAY, MONTH, offset_day, create_df, make_reading, make_server
from wattledger.operators import applications, balancing, emissions, meters, utilisation
from wattledger.plans import attribution

HOST_ENERGY_SCHEMA = """
    period date, servername string, datacenter string, type string, rated_watts double,
    origin string, energy_mwh double"""


def test_rated_power_uses_hardware_table_and_falls_back_to_max_nameplate(estate_of):
    estate = estate_of(
        servers=[
            make_server("registered", 500, key=1),
            make_server("unrated", 500, key=2),
            make_server("unknown", None, key=3),
            make_server("twice", None, key=1),
            make_server("twice", 700, site="south"),
            make_server("twice", 700, site=None),
        ],
        hardware=[(1, "DELL", "R1", 900), (2, "DELL", "R2", None)],
    )
    assert_rows_equal(
        attribution.rated_hosts(estate).select(
            "servername", "datacenter", "model", "rated_watts"
        ),
        [
            ("registered", "north", "R1", 900),
            ("unrated", "north", "R2", 500),
            ("unknown", "north", None, None),
            ("twice", "south", None, 700),
        ],
    )


def test_imputes_missing_utilisation_with_monthly_mean_per_machine_kind(estate_of):
    reports = [
        ("a", 10),
        ("a", 10),
        ("a", 40),
        ("b", 60),
        ("c", 101),
        ("unlisted", 100),
    ]
    estate = estate_of(
        servers=[make_server(name) for name in "abc"],
        vms=[(DAY, "a", "v", 2)],
        utilisation=[
            (date(2023, 4, 1), "v", 50),
            *((MONTH, *report) for report in reports),
        ],
    )
    utilisation_df = utilisation.compute_machine_utilisation(
        estate["servers"], estate["vms"], estate["utilisation"]
    )
    assert_rows_equal(
        utilisation_df.drop("month_start"),
        [
            ("host", "a", 20, False, 0.46),
            ("host", "b", 60, False, 0.68),
            ("host", "c", 40, True, 0.56),
            ("vm", "v", None, True, 0),
        ],
    )


def test_conserves_energy_for_each_pool_type(estate_of):
    cluster_by_host = {
        "a": "solo",
        "bare": "solo",
        "solo": None,
        "b": "weightless",
        "empty": "vacant",
    }
    guests = [
        ("a", "v1", 1),
        ("a", "v2", 2),
        ("a", "v2", 3),
        ("solo", "v3", 2),
        ("b", "v4", -1),
    ]
    estate = estate_of(
        servers=[
            make_server(name, cluster=cluster)
            for name, cluster in cluster_by_host.items()
        ],
        readings=[make_reading(0, name, 1000, 60) for name in cluster_by_host],
        vms=[(DAY, *guest) for guest in guests],
        utilisation=[(MONTH, "v1", 50)],
    )
    _, workloads_df = attribution.build_host_and_workload_energy(estate)
    assert_rows_equal(
        workloads_df.select("servername", "vm_name", "energy_mwh"),
        [
            ("a", "v1", 0.0005),
            ("a", "v2", 0.0015),
            ("bare", None, 0),
            ("solo", "v3", 0.001),
            ("b", None, 0.001),
            ("empty", None, 0.001),
        ],
    )


def test_allocates_machine_energy_by_application_and_overhead_by_instance_count(
    estate_of,
):
    instances = [
        ("shared", "billing", 1, False),
        ("shared", "billing", 2, None),
        ("shared", "wiki", 3, False),
        ("shared", "hypervisor", 4, True),
        ("plain", "hypervisor", 5, True),
        ("unlisted", "wiki", 6, False),
    ]
    hosts = ("shared", "plain", "unused")
    estate = estate_of(
        servers=[make_server(name) for name in hosts],
        readings=[make_reading(0, name, 1e6, 120) for name in hosts],
        app_instances=[(DAY, *instance) for instance in instances * 2],
        meters=[(DAY, "north", 8, 10)],
        factors=[("Norland", 0.5, 9)],
        sites=[("north", None, "Norland", None, [(1, "certificate", 0, None, None)])],
    )
    assert_rows_equal(
        attribution.application_footprint(estate).drop("period", "datacenter"),
        [
            ("billing", 2, 1, 2, 4, 7, 3.5, 0),
            ("wiki", 1, 1, 1, 2, 4, 2, 0),
            ("hypervisor", 1, 2, 1, 2, 5, 2.5, 0),
            (None, 0, 2, 0, 0, 2, 1, 0),
        ],
    )
    services_df = applications.drop_infrastructure_services(estate["app_instances"])
    assert_rows_equal(services_df.select("instance_id"), [(1,), (2,), (3,), (5,), (6,)])
    assert_tables_equal(
        applications.drop_infrastructure_services(services_df), services_df
    )


def test_conserves_energy_from_hosts_to_applications(estate_of):
    def sum_daily_energy(df):
        return df.groupBy("period").agg(F.sum("energy_mwh"))

    hosts_df, applications_df = attribution.build_host_and_application_energy(
        estate_of(**generate_dirty_tables(6))
    )
    assert_tables_equal(sum_daily_energy(applications_df), sum_daily_energy(hosts_df))


def test_market_factor_falls_back_in_priority_order_as_instruments_expire(spark):
    sources_by_priority = [
        "certificate",
        "contract",
        "supplier",
        "residual_mix",
        "grid_average",
    ]
    sources_by_priority.append("international")
    candidates = [
        (9 - n, source, n / 10, None, offset_day(n))
        for n, source in enumerate(sources_by_priority)
    ]
    candidates += [(0, "certificate", None, None, None), (0, "regional", 1, None, None)]
    sites_df = create_df(
        spark, "sites", [("north", None, None, None, candidates[::-1])]
    )
    site_days_df = create_df(
        spark,
        "period date, datacenter string",
        [(offset_day(n), "north") for n in range(7)],
    )
    assert_rows_equal(
        emissions.resolve_market_factor(site_days_df, sites_df).drop("datacenter"),
        [
            (offset_day(n), source, 9 - n, n / 10)
            for n, source in enumerate(sources_by_priority)
        ]
        + [(offset_day(6), None, None, None)],
    )


def test_regional_factor_overrides_national_factor_while_valid(spark):
    candidates = [
        (factor_id, "regional", factor, DAY, DAY)
        for factor_id, factor in ((None, 0), (2, 0.4))
    ]
    sites_df = create_df(spark, "sites", [("north", None, "Norland", None, candidates)])
    factors_df = create_df(
        spark, "factors", [("Norland", loc_m, 0) for loc_m in (0.3, None, 0.2)]
    )
    site_days = [(DAY, "north"), (offset_day(1), "north"), (DAY, "unlisted")]
    expected_factors = [
        ("regional", 2, 0.4),
        ("national", None, 0.2),
        (None, None, None),
    ]
    site_days_df = create_df(spark, "period date, datacenter string", site_days)
    assert_rows_equal(
        emissions.resolve_location_factor(site_days_df, sites_df, factors_df),
        [
            site_day + expected
            for site_day, expected in zip(site_days, expected_factors)
        ],
    )


def test_allocates_gap_up_to_host_cap_and_leaves_remainder_unallocated(spark):
    host_energy = [
        ("busy", "rated", 0.02),
        ("calm", "rated", 0.008),
        ("measured", "actual", 0.002),
    ]
    hosts_df = create_df(
        spark,
        HOST_ENERGY_SCHEMA,
        [
            (DAY, name, site, None, 1000, *rest)
            for site in "abc"
            for name, *rest in host_energy
        ],
    )
    meters_df = create_df(
        spark, "meters", [(DAY, "a", 0, 0.042), (DAY, "b", 0, 0.06), (DAY, "c", 0, 0)]
    )
    allocated_df = balancing.allocate_capped_gap(
        hosts_df, meters.compute_data_gap(meters_df, hosts_df)
    )
    assert_rows_equal(
        allocated_df.select("datacenter", "servername", "adjusted_mwh", "unplaced_mwh"),
        [
            ("a", "busy", 0.024, 0),
            ("a", "calm", 0.016, 0),
            ("b", "busy", 0.024, 0.01),
            ("b", "calm", 0.024, 0.01),
        ],
    )


def test_balanced_energy_matches_meter_totals_and_declared_fractions(spark):
    energy_rows = [
        (0, "compute", 1),
        (0, "storage", 2),
        (1, "compute", 3),
        (1, "storage", 1),
    ]
    balanced_df = balancing.balance_energy_by_type(
        create_df(
            spark,
            HOST_ENERGY_SCHEMA,
            [
                (offset_day(n), "h", "a", host_type, 1, "rated", mwh)
                for n, host_type, mwh in energy_rows
            ],
        ),
        create_df(spark, "meters", [(DAY, "a", 0, 5), (offset_day(1), "a", 0, 7)]),
        create_df(
            spark,
            "sites",
            [("a", None, None, [("compute", 0.6), ("storage", 0.2)], None)],
        ),
    )
    assert_rows_equal(
        balanced_df.groupBy("period").sum("balanced_mwh"),
        [(DAY, 5), (offset_day(1), 7)],
    )
    assert_rows_equal(
        balanced_df.groupBy("type").sum("balanced_mwh"),
        [("compute", 9), ("storage", 3)],
    )
