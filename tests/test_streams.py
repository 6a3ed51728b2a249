"""Tests that streams match the batch result for any arrival order, batch size or restart."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql_definition
from tests.rough_estate import generate_dirty_tables
from tests.samples import (
    DAY,
    NEXT_DAY,
    timestamp_at,
    offset_day,
    append_input_files,
    make_lookup_file,
    make_poll_target_files,
    make_power_body,
    make_reading,
    make_poll_response,
    make_server,
)
from tests.stops import list_data_files, delete_checkpoint_commits
from wattledger import Estate
from wattledger.streaming import appends, collector, energy, health, pairs

STREAM_SOURCES = ("readings", "cpu_samples", "poll_responses")

STREAMS = {
    "stream_power_collection": collector.stream_power_collection,
    "stream_power_readings": appends.stream_power_readings,
    "stream_active_readings": appends.stream_active_readings,
    "stream_daily_power": energy.stream_daily_power,
    "stream_host_energy_upsert": energy.stream_host_energy,
    "stream_hourly_site_emissions": energy.stream_site_hours,
    "stream_reporting_sessions": health.stream_reporting_sessions,
    "stream_poll_failure_rate": health.stream_poll_alerts,
    "stream_power_cpu_pairs": pairs.stream_power_cpu_pairs,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_replay(
    estate_of, output, name
):
    tables = generate_dirty_tables(5)

    def get_input_split(index: int) -> dict[str, list]:
        return {source: tables[source][index::3] for source in STREAM_SOURCES}

    estate = estate_of(**(tables | get_input_split(0)))
    STREAMS[name](estate, output)
    append_input_files(estate.folder, **get_input_split(1))
    STREAMS[name](estate, output)
    delete_checkpoint_commits(output, 1)
    append_input_files(estate.folder, **get_input_split(2))
    assert_tables_equal(
        STREAMS[name](estate, output), run_sql_definition(estate.folder, name)
    )


def test_failed_polls_are_written_to_failures_table(spark, estate_of, output):
    estate = estate_of(poll_responses=generate_dirty_tables(5)["poll_responses"])
    appends.stream_power_readings(estate, output)
    delete_checkpoint_commits(output, 0)
    appends.stream_power_readings(estate, output)
    failures_df = spark.read.parquet(f"{output}/live_poll_failures").drop(
        "period", "batch"
    )
    assert_tables_equal(failures_df, run_sql_definition(estate.folder, "poll_failures"))


def test_late_reading_merges_sessions_across_midnight_and_preserves_old_partitions(
    estate_of, output
):
    old, evening, morning = -5000, 1400, 1500
    estate = estate_of(
        readings=[make_reading(minute, "a", 100) for minute in (old, evening, morning)]
    )
    assert health.stream_reporting_sessions(estate, output).count() == 3
    old_partition_files = list_data_files(output, str(timestamp_at(old).date()))
    append_input_files(
        estate.folder,
        readings=[make_reading(1450, "a", 900), make_reading(morning + 60, "a", None)],
    )
    assert_rows_equal(
        health.stream_reporting_sessions(estate, output),
        [
            ("a", timestamp_at(old), timestamp_at(old), 1, 150),
            ("a", timestamp_at(evening), timestamp_at(morning), 3, 950),
            ("a", timestamp_at(morning + 60), timestamp_at(morning + 60), 1, None),
        ],
    )
    assert list_data_files(output, str(timestamp_at(old).date())) == old_partition_files


def test_late_reading_rewrites_only_partitions_of_affected_sessions(estate_of, output):
    daily_readings = [make_reading(1440 * day + 600, "daily", 100) for day in range(6)]
    continuous_readings = [
        make_reading(minute, "long", 100) for minute in range(600, 3500, 50)
    ]
    estate = estate_of(readings=daily_readings + continuous_readings)
    health.stream_reporting_sessions(estate, output)
    files_before = [list_data_files(output, str(offset_day(day))) for day in range(6)]
    append_input_files(
        estate.folder,
        readings=[make_reading(570, name, 100) for name in ("long", "other")],
    )
    sessions_df = health.stream_reporting_sessions(estate, output)
    assert_tables_equal(
        sessions_df, run_sql_definition(estate.folder, "stream_reporting_sessions")
    )
    rewritten_days = [
        day
        for day in range(6)
        if list_data_files(output, str(offset_day(day))) != files_before[day]
    ]
    assert rewritten_days == [0, 2]


def test_history_read_is_pruned_to_adjacent_slots(spark, estate_of, output, capsys):
    estate = estate_of(
        readings=[make_reading(minute, "a", 100) for minute in range(-1440, 2880, 20)]
    )
    pairs.stream_power_cpu_pairs(estate, output)
    history_path = f"{output}/power_cpu_pairs.history"
    batch_df = (
        spark.read.parquet(history_path)
        .drop("batch")
        .filter(col("ts").isin(timestamp_at(0), timestamp_at(600)))
    )
    adjacent_df = pairs.read_adjacent_slot_history(batch_df, history_path, batch_id=1)
    assert_rows_equal(
        adjacent_df.select("ts"),
        [(timestamp_at(minute),) for minute in (-20, 0, 20, 580, 600, 620)],
    )
    assert not any(str(NEXT_DAY) in file for file in adjacent_df.inputFiles())
    adjacent_df.explain("formatted")
    assert "GreaterThanOrEqual(slot," in capsys.readouterr().out


def test_late_inventory_files_resolve_and_reclassify_responses(
    spark, estate_of, output
):
    def collect_outcomes() -> list[str]:
        rows = collector.stream_power_collection(estate, output).sort("ts").collect()
        return [row.outcome for row in rows]

    responses = [
        ("a", make_power_body()),
        ("a", None, 500),
        ("a", "{}"),
        ("b", make_power_body()),
    ]
    estate = estate_of(
        poll_responses=[
            make_poll_response(n, *response) for n, response in enumerate(responses)
        ]
    )
    assert collect_outcomes() == ["waiting"] * 4
    append_input_files(estate.folder, landed_files=make_poll_target_files("b"))
    assert collect_outcomes() == ["unlisted"] * 3 + ["reading"]
    delete_checkpoint_commits(output, 1)
    append_input_files(
        estate.folder,
        landed_files=[
            *make_poll_target_files("a"),
            make_lookup_file("b", "[]", attempt=2),
        ],
    )
    assert collect_outcomes() == ["reading", "failed", "no_metrics", "unlisted"]
    append_input_files(
        estate.folder, poll_responses=[make_poll_response(9, "a", make_power_body())]
    )
    assert collect_outcomes()[-1] == "reading"
    for table, minutes in (("listed_readings", (0, 9)), ("listed_failures", (1,))):
        stored_df = spark.read.parquet(f"{output}/{table}")
        assert_rows_equal(
            stored_df.select(stored_df.columns[:2]),
            [(timestamp_at(minute), "a") for minute in minutes],
        )


def test_later_successful_responses_retract_alert(estate_of, output):
    estate = estate_of(
        poll_responses=[
            make_poll_response(minute, "a", None, 500) for minute in range(3)
        ]
    )
    expected_alerts = [
        (timestamp_at(-20 * offset), "a", 3, 3, 1.0) for offset in range(6)
    ]
    assert_rows_equal(health.stream_poll_alerts(estate, output), expected_alerts)
    append_input_files(
        estate.folder,
        poll_responses=[make_poll_response(5, "a", make_power_body())] * 4,
    )
    assert_rows_equal(health.stream_poll_alerts(estate, output), [])


@contextmanager
def running(stream: Callable, estate: Estate, output: str) -> Iterator[Future]:
    """Run a stream in the background until it has processed the input written in the block."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream, estate, output, "200 milliseconds")
        try:
            deadline = time.monotonic() + 120
            while not any(Path(output).glob("*.checkpoint/commits/0")):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.1)
            yield future
            # Call twice: the first call may use a file listing that predates the new input.
            for query in estate.spark.streams.active * 2:
                query.processAllAvailable()
        finally:
            for query in estate.spark.streams.active:
                query.stop()


def test_running_stream_picks_up_late_inventory_day(estate_of, output):
    estate = estate_of()
    with running(energy.stream_host_energy, estate, output) as future:
        append_input_files(
            estate.folder,
            servers=[make_server("a")],
            readings=[make_reading(0, "a", 300)],
        )
    assert_rows_equal(future.result(), [(DAY, "a", "north", "actual", 0.0001, 1)])


def test_running_stream_picks_up_poll_targets_for_new_day(estate_of, output):
    estate = estate_of(
        landed_files=make_poll_target_files("a"),
        readings=[make_reading(1440, "a", 100)],
    )
    with running(appends.stream_active_readings, estate, output) as future:
        append_input_files(
            estate.folder, landed_files=make_poll_target_files("a", day=NEXT_DAY)
        )
        append_input_files(
            estate.folder,
            readings=[make_reading(1460, "a", 200), make_reading(1460, "unlisted", 1)],
        )
    active_df = future.result().select("averageconsumedwatts", "console_fqdn")
    assert_rows_equal(active_df, [(100, "a.invalid"), (200, "a.invalid")])
