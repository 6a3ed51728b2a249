"""Parse landed inventory documents into the list of consoles to poll.

Server pages list the machines; device lookups provide connection details for the physical ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    try_variant_get,
    when,
)

from wattledger.functions.documents import (
    extract_variant_string,
    unescape_surrogates,
    with_parsed_json,
)
from wattledger.operators.keys import CONSOLE_DAY_KEY
from wattledger.operators.relational import first_per_key
from wattledger.sources.landing import DEVICE_LOOKUP, SERVER_PAGE, filter_by_kind

SERVER_PAGE_SCHEMA = """array<struct<
    hostname: variant, type: struct<name: string>, lifeCycleState: struct<name: string>,
    services: array<variant>>>"""

DEVICE_LOOKUP_SCHEMA = """array<struct<device: struct<
    consoleFqdn: string, consoleIpAddress: string,
    model: struct<name: string, manufacturer: struct<name: string>>>>>"""

# Path of the Redfish power resource on a console, keyed by exact vendor name.
VENDOR_PATHS = {
    "DELL": "/redfish/v1/Chassis/System.Embedded.1/Power",
    "DELL EMC": "/redfish/v1/Chassis/System.Embedded.1/Power",
    "DELLEMC": "/redfish/v1/Chassis/System.Embedded.1/Power",
    "HEWLETT PACKARD": "/redfish/v1/chassis/1/power",
    "HEWLETT-PACKARD": "/redfish/v1/chassis/1/power",
    "LENOVO": "/redfish/v1/Chassis/1/Power",
}

# Inventory values for the server kinds and the retired life-cycle state.
PHYSICAL = "Physical"
VIRTUAL = "Virtual"
UNKNOWN = "unknown"
RETIRED_STATE = "Demised"

CONSOLE_COLUMNS = ("console_fqdn", "vendor", "model")


def parse_server_pages(landed_files: DataFrame) -> DataFrame:
    """Return one row per page, with entries as structs in `server` and JSON strings in `source`.

    `server` is null for an unreadable page. `source` is only parsed if the query plan uses it.
    """
    pages = filter_by_kind(landed_files, SERVER_PAGE)
    return with_parsed_json(pages, "body", SERVER_PAGE_SCHEMA).select(
        "path",
        "period",
        col("subject").alias("search"),
        col("document").alias("server"),
        from_json("body", "array<string>").alias("source"),
    )


def parse_device_lookups(landed_files: DataFrame) -> DataFrame:
    """Return one row per lookup with its `devices`, which is null for an unreadable lookup."""
    lookups = filter_by_kind(landed_files, DEVICE_LOOKUP)
    return with_parsed_json(lookups, "body", DEVICE_LOOKUP_SCHEMA).select(
        "path",
        "period",
        col("subject").alias("hostname"),
        col("document").alias("devices"),
    )


def explode_page_entries(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode pages to one row per `server`, zipped with the parallel arrays in `extra_columns`."""
    return pages.select(
        "path", "period", "search", inline(arrays_zip("server", *extra_columns))
    )


def filter_active_servers(entries: DataFrame) -> DataFrame:
    """Keep complete entries for non-retired servers, adding `hostname` and `state`."""
    life_cycle = col("server.lifeCycleState")
    return entries.withColumns(
        {
            "hostname": extract_variant_string(col("server.hostname")),
            "state": life_cycle["name"],
        }
    ).filter(
        col("hostname").isNotNull()
        & col("server.type").isNotNull()
        & life_cycle.isNotNull()
        & ~col("state").eqNullSafe(RETIRED_STATE)
    )


def classify_servers(entries: DataFrame) -> DataFrame:
    """Add `kind`: physical, virtual or unknown."""
    declared_type = col("server.type.name")
    return entries.withColumn(
        "kind",
        when(declared_type.isin(PHYSICAL, VIRTUAL), declared_type).otherwise(UNKNOWN),
    )


def extract_server_records(pages: DataFrame) -> DataFrame:
    """Return every active server entry with its kind and life-cycle state."""
    return _extract_active_servers(pages).select(
        "period", "search", "hostname", "kind", "state"
    )


def extract_physical_hosts(pages: DataFrame) -> DataFrame:
    """Return the distinct active physical hosts for each day."""
    return (
        _extract_active_servers(pages)
        .filter(col("kind") == PHYSICAL)
        .select(*CONSOLE_DAY_KEY)
        .distinct()
    )


def vm_services(pages: DataFrame) -> DataFrame:
    """Return every active virtual server entry with its `services` as a compact JSON string."""
    # The parsed entry does not preserve JSON key order, so extract from the raw source instead.
    services_json = unescape_surrogates(get_json_object("source", "$.services"))
    return (
        _extract_active_servers(pages, "source")
        .filter(col("kind") == VIRTUAL)
        .select(
            col("period").alias("import_date"),
            col("hostname").alias("name"),
            when(col("server.services").isNotNull(), services_json).alias("services"),
        )
    )


def extract_service_memberships(pages: DataFrame) -> DataFrame:
    """Return the distinct service names per active virtual server and day."""
    return (
        _extract_active_servers(pages)
        .filter(col("kind") == VIRTUAL)
        .withColumn("entry", explode("server.services"))
        .select(
            "period",
            col("hostname").alias("vm_name"),
            try_variant_get("entry", "$.name", "string").alias("service"),
        )
        .filter(col("service").isNotNull())
        .distinct()
    )


def extract_device_records(lookups: DataFrame) -> DataFrame:
    """Return console, vendor and model per host-day, from the first device of the last lookup."""
    device = get("devices", 0)["device"]
    manufacturer = device["model"]["manufacturer"]
    device_records = lookups.filter(col("hostname").isNotNull()).select(
        *CONSOLE_DAY_KEY,
        "path",
        coalesce(
            _null_if_empty(device["consoleFqdn"]),
            _null_if_empty(device["consoleIpAddress"]),
        ).alias("console_fqdn"),
        _null_if_empty(manufacturer["name"]).alias("vendor"),
        when(manufacturer.isNotNull(), _null_if_empty(device["model"]["name"])).alias(
            "model"
        ),
    )
    return first_per_key(device_records, CONSOLE_DAY_KEY, [desc("path")]).drop("path")


def join_device_records(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each day's physical hosts to their console, vendor and model (null without a lookup)."""
    return extract_physical_hosts(pages).join(
        extract_device_records(lookups), CONSOLE_DAY_KEY, "left"
    )


def filter_pollable_devices(hosts: DataFrame) -> DataFrame:
    """Keep hosts that have both a vendor and a console."""
    return hosts.dropna(subset=["vendor", "console_fqdn"])


def resolve_endpoints(
    hosts: DataFrame, vendor_paths: Mapping[str, str] = VENDOR_PATHS
) -> DataFrame:
    """Return pollable hosts from known vendors, with the `url` of the console's power endpoint."""
    path_map = map_from_arrays(
        lit(list(vendor_paths)), lit(list(vendor_paths.values()))
    )
    url = concat(
        lit("https://"), "console_fqdn", try_element_at(path_map, col("vendor"))
    )
    return (
        filter_pollable_devices(hosts)
        .filter(col("vendor").isin(*vendor_paths))
        .select(*CONSOLE_DAY_KEY, "vendor", "model", "console_fqdn", url.alias("url"))
    )


def inventory_problems(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the records a refresh skipped: unreadable files and servers of an unknown kind."""

    def label_problem(df: DataFrame, problem: str) -> DataFrame:
        return df.select("period", "path", "hostname", lit(problem).alias("problem"))

    unreadable_pages = pages.filter(col("server").isNull()).withColumn(
        "hostname", lit(None).cast("string")
    )
    return (
        label_problem(unreadable_pages, "unreadable_page")
        .union(
            label_problem(lookups.filter(col("devices").isNull()), "unreadable_lookup")
        )
        .union(
            label_problem(
                _extract_active_servers(pages).filter(col("kind") == UNKNOWN),
                "unknown_kind",
            )
        )
    )


def upsert_host_registry(
    registry: DataFrame, host_days: DataFrame, last_day: date
) -> DataFrame:
    """Upsert the `host_days` from refreshes up to `last_day` into the host registry.

    New hosts are inserted and existing ones updated. Hosts missing on `last_day` are kept but marked
    inactive. The latest non-null console is used, so a failed lookup never overwrites a known one.
    """
    day = col("period")
    updates = host_days.withColumns(
        {"first_seen": day, "last_seen": day, "days_listed": lit(1)}
    )
    dated_console = struct("last_seen", *CONSOLE_COLUMNS)
    latest_console = F.max(when(col("console_fqdn").isNotNull(), dated_console))
    return (
        registry.unionByName(updates, allowMissingColumns=True)
        .groupBy("hostname")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_listed").alias("days_listed"),
            *(latest_console[name].alias(name) for name in CONSOLE_COLUMNS),
            (F.max("last_seen") == last_day).alias("active"),
        )
    )


def _extract_active_servers(pages: DataFrame, *extra_columns: str) -> DataFrame:
    return classify_servers(
        filter_active_servers(explode_page_entries(pages, *extra_columns))
    )


def _null_if_empty(column: Column) -> Column:
    return when(column != "", column)
