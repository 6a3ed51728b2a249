"""Tests that batch job outputs stay correct across reruns, failures and new input."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql_definition
from tests.rough_estate import DAYS, generate_dirty_tables
from tests.samples import (
    CSV_HEADER,
    DAY,
    MONTH,
    NEXT_DAY,
    timestamp_at,
    make_csv_line,
    offset_day,
    append_input_files,
    make_device_body,
    create_df,
    make_server_entry,
    make_lookup_file,
    make_server_page,
    make_poll_target_files,
    make_power_body,
    make_power_file,
    make_reading,
    make_poll_response,
    make_server,
)
from tests.stops import list_data_files, delete_checkpoint_commits, stopped_at
from wattledger import Days, Estate
from wattledger.jobs import (
    attribution,
    calculation,
    collection,
    quality,
    recalculation,
    warehouse,
)
from wattledger.sources import filesystem, store
from wattledger.sources.schemas import SchemaError

CALCULATION_TABLES = (
    "server_energy",
    "rated_power_split",
    "workload_energy",
    "overhead_pools",
    "workload_emissions",
)


def test_rerunning_day_after_failure_rebuilds_all_calculation_tables(
    spark, estate_of, output
):
    estate = estate_of(**generate_dirty_tables(2))
    calculation.calculate_emissions(estate, output)
    next_day_files = list_data_files(output, str(NEXT_DAY))

    append_input_files(
        estate.folder,
        servers=[make_server("new", cluster="c1")],
        readings=[make_reading(5, "new", 300)],
    )
    with stopped_at(calculation, "replace_days", "overhead_pools"):
        calculation.calculate_day(estate, output, DAY)
    calculation.calculate_day(estate, output, DAY)

    assert list_data_files(output, str(NEXT_DAY)) == next_day_files
    for name in CALCULATION_TABLES:
        expected = run_sql_definition(estate.folder, name)
        assert_tables_equal(
            spark.read.parquet(f"{output}/{name}").select(expected.column_names),
            expected,
        )


def test_rerunning_day_without_inventory_deletes_its_rows(spark, estate_of, output):
    populated_estate = estate_of(
        servers=[make_server("a")], meters=[(DAY, "north", 0.1, 0.2)]
    )
    assert calculation.calculate_day(populated_estate, output, DAY).count() == 1
    calculation.calculate_day(estate_of(), output, DAY)
    assert [
        spark.read.parquet(f"{output}/{name}").count() for name in CALCULATION_TABLES
    ] == [0] * 5


def test_footprint_report_overwrites_whole_months(spark, estate_of, output):
    may_server = make_server("a", day=date(2024, 5, 9))
    calculation.publish_footprint_report(
        estate_of(servers=[make_server("a"), may_server]), output
    )
    calculation.publish_footprint_report(
        estate_of(servers=[may_server]), output, Days.of([MONTH])
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/footprint_report").select("month_start", "level"),
        [
            (date(2024, 5, 1), level)
            for level in ("estate", "site", "cluster", "server")
        ],
    )


def test_reports_reuse_stored_days_and_compute_missing_days(estate_of, output):
    def make_estate(watts: float):
        services = [{"name": "mail"}, {"name": "wiki"}]
        return estate_of(
            servers=[
                make_server("a"),
                make_server("bare"),
                make_server("a", day=NEXT_DAY),
            ],
            vms=[(DAY, "a", "v", 2), (NEXT_DAY, "a", "v", 2)],
            readings=[
                make_reading(0, "a", watts),
                make_reading(0, "bare", 50),
                make_reading(1440, "a", watts),
            ],
            landed_files=[
                make_server_page(
                    "0", [make_server_entry("v", "Virtual", services=services)]
                )
            ],
        )

    calculation.calculate_day(make_estate(100), output, DAY)
    footprint_report_df = calculation.publish_footprint_report(make_estate(300), output)
    assert_rows_equal(
        footprint_report_df.filter("level = 'estate'").select("energy_mwh"),
        [(450 * 24e-6,)],
    )
    for _ in range(2):
        service_report_df = calculation.publish_service_report(make_estate(300), output)
    service_totals_df = service_report_df.filter("level = 'service'")
    assert_rows_equal(
        service_totals_df.select("service", "day_count", "vm_count", "energy_mwh"),
        [
            ("mail", 1, 1, 50 * 24e-6),
            ("wiki", 1, 1, 50 * 24e-6),
            (None, 2, 1, 350 * 24e-6),
        ],
    )


def test_stored_power_curve_applies_to_rated_hosts_and_vm_weights_by_host_type(
    spark, estate_of, output
):
    curve_steps = [("compute", 15, 0.2), ("compute", 55, 0.6), ("network", 15, 0.9)]
    curve_path = f"{output}/own_curve"
    create_df(
        spark, "type string, upper_bound int, learned_pf double", curve_steps
    ).write.parquet(curve_path)
    estate = estate_of(
        servers=[make_server("a", cluster="c"), make_server("disk", kind="storage")],
        vms=[(DAY, "a", "low", 1), (DAY, "a", "high", 1)],
        utilisation=[(MONTH, name, 10) for name in ("a", "disk", "low")]
        + [(MONTH, "high", 50)],
        meters=[(DAY, "north", 0.02, 0.06)],
    )
    calculation.calculate_emissions(estate, output)
    standard_files = list_data_files(output, "workload_emissions")
    comparison_df = calculation.recalibrate_emissions(estate, output, curve_path)
    assert list_data_files(output, "workload_emissions") == standard_files
    expected = [
        ("low", 0.0012, 0.01, 0.01008 * 0.42 / 1.03),
        ("high", 0.0036, 0.03, 0.01008 * 0.61 / 1.03),
        (None, 0.01008, 0.04, 0.01008),
    ]
    columns = ["vm_name", "energy_mwh", "total_mwh"]
    assert_rows_equal(comparison_df.select(*columns, "standard_energy_mwh"), expected)
    custom_curve_emissions_df = calculation.calculate_day(
        estate, output, DAY, power_curve=curve_path
    )
    assert_rows_equal(
        custom_curve_emissions_df.select(*columns), [row[:-1] for row in expected]
    )


def test_warehouse_import_validates_schema_and_preserves_emissions(
    spark, estate_of, output
):
    estate = estate_of(**generate_dirty_tables(6))
    period_timestamp = timestamp_seconds(unix_date("period") * 86_400)
    warehouse_export = estate.with_tables(
        **{
            name: estate[name]
            .withColumn("period", period_timestamp)
            .drop("hardware_key")
            for name in ("servers", "vms", "utilisation", "meters")
        }
    )
    with pytest.raises(SchemaError, match="factors.mar_m is missing"):
        incomplete_export = warehouse_export.with_tables(
            factors=estate["factors"].drop("mar_m")
        )
        warehouse.import_warehouse_tables(incomplete_export, output)
    assert not Path(output).exists()
    for days in (Days.between(None, DAYS[3]), Days.between(DAYS[2], None)):
        warehouse.import_warehouse_tables(warehouse_export, output, days)
    emissions_df = calculation.calculate_emissions(
        Estate(spark, output), f"{output}/results"
    )
    assert_tables_equal(
        emissions_df, run_sql_definition(estate.folder, "workload_emissions")
    )


def test_attribution_over_overlapping_date_ranges_matches_full_run(
    spark, estate_of, output
):
    estate = estate_of(**generate_dirty_tables(3))
    for days in (Days.between(None, DAYS[3]), Days.between(DAYS[2], None)):
        attribution.attribute_to_applications(estate, output, days)
    expected = run_sql_definition(estate.folder, "application_footprint")
    stored_df = spark.read.parquet(f"{output}/application_footprint")
    assert_tables_equal(stored_df.select(expected.column_names), expected)


def test_conservation_error_lists_days_with_lost_energy(spark):
    input_df = create_df(
        spark, "period date, energy_mwh double", [(DAY, 1), (DAY, 2), (NEXT_DAY, 4)]
    )
    with pytest.raises(attribution.ConservationError, match=f"on {NEXT_DAY}$"):
        attribution.check_conservation(
            input_df, create_df(spark, input_df.schema.toDDL(), [(DAY, 3)])
        )


def test_utilisation_upsert_recovers_from_failure_without_rewriting_other_months(
    estate_of, output
):
    march = date(2024, 3, 1)
    estate = estate_of(
        utilisation=[
            (march, "a", 10),
            (MONTH, "a", 20),
            (DAY, "a", 40),
            (MONTH, "b", None),
        ],
        cpu_samples=[
            (timestamp_at(), "a", 50),
            (timestamp_at(), "a", 70),
            (timestamp_at(), "a", 101),
            (timestamp_at(), "c", 5),
        ],
    )
    with stopped_at(store, "replace_days"):
        attribution.upsert_utilisation(estate, output)
    march_files = list_data_files(output, str(march))
    for _ in range(2):
        assert_rows_equal(
            attribution.upsert_utilisation(estate, output),
            [
                (march, "a", 10, 10, "kept"),
                (MONTH, "a", 60, 30, "updated"),
                (MONTH, "b", None, None, "kept"),
                (MONTH, "c", 5, None, "inserted"),
            ],
        )
    assert list_data_files(output, str(march)) == march_files


def test_host_registry_resumes_after_failure_and_retains_hosts_and_consoles(
    estate_of, output
):
    last_day = offset_day(2)
    later_files = [
        make_server_page(
            "0",
            [
                make_server_entry("stays"),
                make_server_entry("moves"),
                make_server_entry("new"),
            ],
            NEXT_DAY,
        ),
        make_lookup_file("stays", make_device_body(None, "LENOVO"), NEXT_DAY),
        make_lookup_file(
            "moves", make_device_body("moved.invalid", "LENOVO"), NEXT_DAY
        ),
        make_lookup_file("leaves", make_device_body("unlisted.invalid"), NEXT_DAY),
        make_server_page(
            "0", [make_server_entry("stays"), make_server_entry("moves")], last_day
        ),
    ]
    estate = estate_of(
        landed_files=make_poll_target_files("stays", "moves", "leaves") + later_files
    )
    with stopped_at(collection, "replace_table", str(NEXT_DAY)):
        collection.update_host_registry(estate, output)
    first_snapshot_files = list_data_files(output, str(DAY))
    for _ in range(2):
        assert_rows_equal(
            collection.update_host_registry(estate, output),
            [
                ("stays", DAY, last_day, 3, "stays.invalid", "DELL", "R1", True),
                ("moves", DAY, last_day, 3, "moved.invalid", "LENOVO", "R1", True),
                ("leaves", DAY, DAY, 1, "leaves.invalid", "DELL", "R1", False),
                ("new", NEXT_DAY, NEXT_DAY, 1, None, None, None, False),
            ],
        )
    assert list_data_files(output, str(DAY)) == first_snapshot_files


@pytest.mark.parametrize("late_day", [DAY, NEXT_DAY])
def test_host_registry_includes_late_arriving_files_for_merged_days(
    estate_of, output, late_day
):
    estate = estate_of(
        landed_files=make_poll_target_files("a", "b")
        + make_poll_target_files("a", day=NEXT_DAY)
    )
    collection.update_host_registry(estate, output)
    late_files = [
        make_server_page("late", [make_server_entry("b")], late_day),
        *make_poll_target_files("new", day=late_day),
    ]
    append_input_files(estate.folder, landed_files=late_files)
    expected = run_sql_definition(estate.folder, "host_registry_upsert")
    assert_tables_equal(collection.update_host_registry(estate, output), expected)
    purged_estate = estate.with_tables(
        landed_files=estate["landed_files"].filter(col("period") > DAY)
    )
    assert_tables_equal(
        collection.update_host_registry(purged_estate, output), expected
    )


def test_poll_target_refresh_is_idempotent(spark, estate_of, output):
    estate = estate_of(landed_files=generate_dirty_tables(4)["landed_files"])
    collection.refresh_poll_targets(estate, output)
    collection.refresh_poll_targets(estate, output, Days.of([DAY]))
    query_by_table = {"poll_targets": "poll_target_refresh"}
    for name in ("poll_targets", "vm_services", "inventory_problems"):
        expected = run_sql_definition(estate.folder, query_by_table.get(name, name))
        assert_tables_equal(
            spark.read.parquet(f"{output}/{name}").select(expected.column_names),
            expected,
        )


def test_collect_power_appends_each_response_exactly_once_across_failures(
    spark, estate_of, output
):
    first_batch = [
        make_poll_response(0, "a", make_power_body(1)),
        make_poll_response(0, "unlisted", None, 500),
    ]
    estate = estate_of(
        landed_files=make_poll_target_files("a"), poll_responses=first_batch
    )
    with stopped_at(filesystem, "rename"):
        collection.collect_power(estate, output)
    collection.collect_power(estate, output)
    earlier_files = set(Path(output, collection.COLLECTED_CSV_DIR).rglob("*.csv"))
    delete_checkpoint_commits(output, 0)

    second_batch = [
        make_poll_response(20, "a", make_power_body(2)),
        make_poll_response(40, "a", "no", 401),
    ]
    append_input_files(estate.folder, poll_responses=second_batch)
    collected_df = collection.collect_power(estate, output)

    assert_rows_equal(collected_df.select("averageconsumedwatts"), [("1",), ("2",)])
    failures_df = spark.read.parquet(f"{output}/collection_failures")
    assert_rows_equal(
        failures_df.select("servername", "error_code", "period"), [("a", "401", DAY)]
    )
    files = set(Path(output, collection.COLLECTED_CSV_DIR).rglob("*.csv"))
    assert earlier_files < files
    assert all(file.read_text().count(CSV_HEADER) == 1 for file in files)
    assert sum(file.read_text().count('"a"') for file in files) == 2


def test_response_arriving_before_inventory_pages_is_collected_exactly_once(
    estate_of, output
):
    early_responses = [
        make_poll_response(0, "a", make_power_body(1)),
        make_poll_response(0, "b", make_power_body(2)),
    ]
    estate = estate_of(poll_responses=early_responses)
    assert collection.collect_power(estate, output).count() == 0
    append_input_files(estate.folder, landed_files=make_poll_target_files("a"))
    assert collection.collect_power(estate, output).count() == 1
    # The replayed micro-batch sees more files than it did on the first attempt.
    delete_checkpoint_commits(output, 1)
    append_input_files(estate.folder, landed_files=make_poll_target_files("b"))
    collected_df = collection.collect_power(estate, output)
    assert_rows_equal(
        collected_df.select("servername", "averageconsumedwatts"),
        [("a", "1"), ("b", "2")],
    )


def test_incremental_daily_collection_matches_full_run(
    spark, data_root, estate_of, output
):
    sample_estate = Estate(spark, str(data_root / "sf0.01"))
    estate = estate_of()
    sample_estate["poll_responses"].write.mode("append").parquet(
        f"{estate.folder}/poll_responses.parquet"
    )
    for day in (offset_day(-1), DAY, NEXT_DAY):
        landed_files_df = sample_estate.during(Days.of([day]))["landed_files"]
        landed_files_df.write.mode("append").parquet(
            f"{estate.folder}/landed_files.parquet"
        )
        collected_df = collection.collect_power(estate, output)
    assert_tables_equal(
        collected_df, run_sql_definition(sample_estate.folder, "power_collection")
    )


def test_responses_to_emissions_counts_each_response_exactly_once_across_failures(
    spark, estate_of, output
):
    estate = estate_of(
        landed_files=make_poll_target_files("a", "failing"),
        poll_responses=[
            make_poll_response(0, "a", make_power_body(100)),
            make_poll_response(0, "failing", None, 500),
        ],
        servers=[
            make_server("a"),
            make_server("failing"),
            make_server("a", day=NEXT_DAY),
        ],
        readings=[make_reading(0, "failing", 999)],
    )
    with stopped_at(recalculation, "load_power_csv"):
        recalculation.responses_to_emissions(estate, output)
    append_input_files(
        estate.folder,
        poll_responses=[make_poll_response(20, "a", make_power_body(300))],
    )
    with stopped_at(calculation, "replace_days", "workload_energy"):
        recalculation.responses_to_emissions(estate, output)

    emissions_df = recalculation.responses_to_emissions(estate, output)
    assert_rows_equal(
        emissions_df.select("servername", "energy_mwh"), [("a", 0.0048), ("failing", 0)]
    )
    server_energy_df = calculation.read_server_energy(spark, output)
    assert_rows_equal(
        server_energy_df.select("origin", "measured_minutes"),
        [("actual", 40), ("rated", 0)],
    )


def test_restatement_overwrites_only_affected_days_and_is_idempotent(
    spark, estate_of, output
):
    late_readings = [("a", 300), ("b", 500), ("c", "null"), ("unlisted", 1)]
    lines = [
        make_csv_line("2024-04-17T10:00:00Z", name, watts)
        for name, watts in late_readings
    ]
    estate = estate_of(
        servers=[
            make_server(name, day=day) for name in "abcd" for day in (DAY, NEXT_DAY)
        ],
        readings=[make_reading(0, "a", 100)],
        meters=[(DAY, "north", 0.1, 0.2)],
        landed_files=[make_power_file("late.csv", "\n".join(lines))],
    )
    calculation.calculate_emissions(estate, output)
    next_day_files = list_data_files(output, str(NEXT_DAY))

    with stopped_at(calculation, "replace_days", "workload_energy"):
        recalculation.restate_late_readings(estate, output)
    recalculation.restate_late_readings(estate, output)
    restated_files = list_data_files(output, str(DAY))
    assert_rows_equal(
        recalculation.restate_late_readings(estate, output),
        [
            (DAY, "a", 1, "actual", "actual", 0.0024, 0.0048),
            (DAY, "b", 1, "rated", "actual", 0, 0.012),
            (DAY, "c", 1, "rated", "rated", 0, 0),
        ],
    )
    assert list_data_files(output, str(DAY)) == restated_files
    assert list_data_files(output, str(NEXT_DAY)) == next_day_files

    second_late_file = make_power_file(
        "later.csv", make_csv_line("2024-04-17T11:00:00Z", "b", 100)
    )
    append_input_files(estate.folder, landed_files=[second_late_file])
    net_change_df = recalculation.restate_late_readings(estate, output).filter(
        "servername = 'b'"
    )
    assert_rows_equal(net_change_df, [(DAY, "b", 2, "rated", "actual", 0, 0.0072)])

    calculation.calculate_day(estate, output, DAY)
    on_time_readings = [
        make_reading(600, "a", 300),
        make_reading(600, "b", 500),
        make_reading(660, "b", 100),
    ]
    append_input_files(estate.folder, readings=on_time_readings)
    expected = run_sql_definition(estate.folder, "workload_emissions")
    assert_tables_equal(calculation.read_workload_emissions(spark, output), expected)


def test_validation_stores_each_violation_with_reason(spark, estate_of, output):
    factors = [("A", 1, 0.0), ("A", 1, -0.0), ("A", 2, 0), (None, -1, 0), ("B", 1, 1)]
    summary_df = quality.validate_inputs(estate_of(factors=factors), output)
    assert_rows_equal(summary_df.filter("row_count > 0"), [("factors", 5, 1, 1, 1, 1)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/input_offences").select(
            "reason", "row", "row_count"
        ),
        [
            ("copy", '{"country":"A","loc_m":1.0,"mar_m":0.0}', 1),
            ("conflicting_key", '{"country":"A","loc_m":1.0,"mar_m":0.0}', 2),
            ("conflicting_key", '{"country":"A","loc_m":2.0,"mar_m":0.0}', 1),
            ("null_key", '{"country":null,"loc_m":-1.0,"mar_m":0.0}', 1),
            ("bad_value", '{"country":null,"loc_m":-1.0,"mar_m":0.0}', 1),
        ],
    )


def test_validation_rejects_column_type_mismatch(estate_of, output):
    estate = estate_of()
    invalid_vms_df = estate["vms"].withColumn("cpu_cores", lit("two"))
    with pytest.raises(SchemaError, match="vms.cpu_cores is string"):
        quality.validate_inputs(estate.with_tables(vms=invalid_vms_df), output)


def test_every_reading_is_written_to_clean_or_quarantine_table(
    spark, estate_of, output
):
    clean_rows = [
        make_reading(0, "a", 100),
        make_reading(1, "a", 100),
        (timestamp_at(2), "a", None, 100, None, 20),
    ]
    rejected_rows = [
        (*make_reading(1, "a", 100), "copy"),
        (*make_reading(1, "a", 100), "copy"),
        (*make_reading(3, None, 100), "no_name"),
        (*make_reading(3, None, 200), "no_name"),
        (*make_reading(4, "a", 100), "conflict"),
        (*make_reading(4, "a", None), "conflict"),
        (*make_reading(4, "a", None), "copy"),
        (*make_reading(5, "a", 0), "no_power"),
        (timestamp_at(6), "a", 200, 100, 300, 20, "bad_range"),
        (*make_reading(7, "a", 100, None), "bad_interval"),
    ]
    estate = estate_of(readings=clean_rows + [row[:-1] for row in rejected_rows])
    for _ in range(2):
        quality.quarantine_readings(estate, output)
    assert_rows_equal(
        spark.read.parquet(f"{output}/clean_readings").drop("period"), clean_rows
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantined_readings").drop("period"),
        rejected_rows,
    )
