"""Collector jobs: refresh the poll list, maintain the host registry and write responses as CSV."""

from __future__ import annotations

from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from wattledger.days import ALL_DAYS, Days
from wattledger.functions.times import utc_day
from wattledger.operators import discovery, polling
from wattledger.plans import collection
from wattledger.session import cached, run_concurrently
from wattledger.sources import filesystem, power_files
from wattledger.sources.estate import Estate
from wattledger.sources.store import (
    append_batch,
    create_empty_df,
    read_table_or_empty,
    replace_days,
    replace_table,
    list_partition_days,
)
from wattledger.streaming.poll_lists import run_poll_list_filter_stream

POLL_TARGETS_TABLE = "poll_targets"
COLLECTED_CSV_DIR = "collected_csv"

REGISTRY_SCHEMA = """
    hostname string, first_seen date, last_seen date, days_listed bigint, console_fqdn string,
    vendor string, model string, active boolean"""
SOURCE_MARKER_PREFIX = "_made-from-"


def refresh_poll_targets(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Recompute `days` in the poll list, VM services and inventory problems tables.

    Returns the poll list written for those days.
    """
    estate = estate.during(days)

    def write_table(
        name: str, df: DataFrame, partition_col: str = "period"
    ) -> DataFrame:
        return replace_days(df, f"{output}/{name}", days, partition_col)

    with (
        cached(collection.load_server_pages(estate)) as pages,
        cached(collection.load_device_lookups(estate)) as lookups,
    ):
        hosts = discovery.join_device_records(pages, lookups)
        targets, *_ = run_concurrently(
            estate.spark,
            lambda: write_table(POLL_TARGETS_TABLE, discovery.resolve_endpoints(hosts)),
            lambda: write_table(
                "vm_services", discovery.vm_services(pages), "import_date"
            ),
            lambda: write_table(
                "inventory_problems", discovery.inventory_problems(pages, lookups)
            ),
        )
    return targets


def collect_power(estate: Estate, output: str, every: str | None = None) -> DataFrame:
    """Refresh the poll list, and append its hosts' new readings to CSV and failures to a table.

    The list is refreshed for each day with new inventory files since the last run. Responses from
    unlisted hosts are deferred until the host is listed. No response is appended twice, even across
    reruns and failures. Returns the CSV contents as strings.
    """
    csv_dir = f"{output}/{COLLECTED_CSV_DIR}"
    failures_path = f"{output}/collection_failures"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        formatted_df = power_files.format_readings_as_text(
            polling.select_readings(batch_df)
        )
        run_concurrently(
            estate.spark,
            lambda: power_files.append_power_csv(
                formatted_df, csv_dir, f"batch-{batch_id:08}"
            ),
            lambda: append_batch(
                polling.select_failures(batch_df, "period"), failures_path, batch_id
            ),
        )

    filesystem.make_folder(estate.spark, csv_dir)
    polls = polling.classify_responses(estate.stream("poll_responses"))
    polls_with_period = polls.withColumn("period", utc_day("collected_at"))
    refresh_targets = partial(refresh_poll_targets, estate, output)
    run_poll_list_filter_stream(
        estate, polls_with_period, failures_path, refresh_targets, write_batch, every
    )
    return power_files.read_power_csv(estate.spark, csv_dir)


def record_poll_failures(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Recompute `days` in the dead-letter table of failed polls, including unlisted hosts."""
    failures = polling.poll_failures(estate.during(days)["poll_responses"])
    failures_with_period = failures.withColumn("period", utc_day("collected_at"))
    return replace_days(failures_with_period, f"{output}/poll_failures", days).drop(
        "period"
    )


def update_host_registry(estate: Estate, output: str) -> DataFrame:
    """Upsert each unprocessed daily refresh into the host registry and return the registry.

    Each day has an `as_of` snapshot with a marker file that fingerprints its source files and the
    previous snapshot. A run resumes from the first day whose marker is missing or stale, so
    late-arriving files are merged too. Days whose source files were deleted stay merged.
    """
    spark = estate.spark
    table_path = f"{output}/host_registry"

    def snapshot_path(day: date) -> str:
        return f"{table_path}/as_of={day}"

    def find_marker(day: date) -> str:
        names = filesystem.list_names(spark, snapshot_path(day))
        return next(
            (name for name in names if name.startswith(SOURCE_MARKER_PREFIX)), ""
        )

    fingerprints = collection.compute_refresh_fingerprints(estate)
    last_merged_day = None
    marker = ""
    pending_markers = {}
    for day in sorted(
        {*fingerprints, *list_partition_days(spark, table_path, "as_of")}
    ):
        if day in fingerprints:
            marker = (
                SOURCE_MARKER_PREFIX
                + sha256(f"{marker} {fingerprints[day]}".encode()).hexdigest()
            )
            if pending_markers or find_marker(day) != marker:
                pending_markers[day] = marker
            else:
                last_merged_day = day
        elif not pending_markers and find_marker(day):
            last_merged_day, marker = day, find_marker(day)

    registry = create_empty_df(spark, REGISTRY_SCHEMA)
    if last_merged_day:
        registry = read_table_or_empty(
            spark, snapshot_path(last_merged_day), REGISTRY_SCHEMA
        )
    for day, marker in pending_markers.items():
        listed_hosts = collection.build_host_consoles(estate.during(Days.of([day])))
        registry = replace_table(
            discovery.upsert_host_registry(registry, listed_hosts, day),
            snapshot_path(day),
        )
        filesystem.touch(spark, f"{snapshot_path(day)}/{marker}")
    return registry
