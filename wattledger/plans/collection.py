"""The inventory refresh: build the list of consoles to poll from landed files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, bool_or, col, count, xxhash64

from wattledger.operators import discovery
from wattledger.sources.estate import Estate
from wattledger.sources.landing import (
    SERVER_PAGE,
    filter_inventory_files,
    filter_by_kind,
)
from wattledger.sources.store import get_distinct_days


def list_refresh_days(estate: Estate) -> list[date]:
    """Return the sorted days on which any server page landed, including unreadable pages."""
    return get_distinct_days(filter_by_kind(estate["landed_files"], SERVER_PAGE))


def compute_refresh_fingerprints(estate: Estate) -> dict[date, str]:
    """Fingerprint each day with a server page, to detect newly added inventory files."""
    daily_stats = (
        filter_inventory_files(estate["landed_files"])
        .groupBy("period")
        .agg(count("*"), bit_xor(xxhash64("path")), bool_or(col("kind") == SERVER_PAGE))
    )
    return {
        day: f"{file_count} {digest}"
        for day, file_count, digest, has_page in daily_stats.collect()
        if has_page
    }


def load_server_pages(estate: Estate) -> DataFrame:
    """Parse the server pages from the landed files."""
    return discovery.parse_server_pages(estate["landed_files"])


def load_device_lookups(estate: Estate) -> DataFrame:
    """Parse the device lookups from the landed files."""
    return discovery.parse_device_lookups(estate["landed_files"])


def build_host_consoles(estate: Estate) -> DataFrame:
    """Return each day's active physical hosts, with console details where available."""
    return discovery.join_device_records(
        load_server_pages(estate), load_device_lookups(estate)
    )


def poll_targets(estate: Estate) -> DataFrame:
    """Resolve the console endpoints to poll for each day."""
    return discovery.resolve_endpoints(build_host_consoles(estate))
