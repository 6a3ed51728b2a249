"""Declared schemas of the input tables.

Timestamps are UTC instants and `period` is a UTC date. Power is in watts, energy in MWh and
emission factors in tCO2e per MWh.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from wattledger.functions.times import utc_day, ntz_to_utc_timestamp

INPUT_SCHEMAS = {
    # One row per power poll of a physical server.
    "readings": """
        ts timestamp, servername string, minconsumedwatts double, averageconsumedwatts double,
        maxconsumedwatts double, intervalinmin double""",
    # Daily snapshot of physical servers; `watts` is the nameplate power.
    "servers": """
        period date, clustername string, servername string, type string, datacenter string,
        locationname string, watts double, hardware_key bigint""",
    # Daily snapshot of VMs; `servername` is the host.
    "vms": "period date, servername string, vm_name string, cpu_cores double",
    # Monthly CPU report; `servername` is a host or a VM.
    "utilisation": "period date, servername string, cpu_util double",
    # Daily metered energy per site; building energy excludes IT energy.
    "meters": "period date, datacenter string, building_energy double, it_energy double",
    # National location-based and market-based emission factors.
    "factors": "country string, loc_m double, mar_m double",
    # Device reference table, one row per `hardware_key`.
    "hardware": "hardware_key bigint, vendor string, model string, max_watts double",
    # Hardware capacity reference table, one row per `hardware_key`.
    "hardware_specs": "hardware_key bigint, physical_cores int, memory_gb double",
    # VM reference table, one row per `vm_name`, with its configured memory.
    "vm_specs": "vm_name string, memory_gb double",
    # Raw CPU samples of hosts and VMs.
    "cpu_samples": "ts timestamp, servername string, cpu_util double",
    # Hourly CPU samples of all running VMs, collected by the host `servername`.
    "guest_samples": "ts timestamp, servername string, vm_name string, cpu_util double",
    # Daily snapshot of deployed software; `host` is a server or a VM.
    "app_instances": """
        period date, host string, application string, instance_id bigint,
        is_infrastructure boolean""",
    # Site reference table, one row per `datacenter`, with its declared fractions and factors.
    "sites": """
        datacenter string, subregion string, country string,
        fractions array<struct<type: string, fraction: double>>,
        candidates array<struct<factor_id: bigint, source: string, factor: double,
                                valid_from: date, valid_to: date>>""",
    # Raw server console responses, one row per poll.
    "poll_responses": """
        collected_at timestamp, hostname string, console_fqdn string, url string, status int,
        error string, body string""",
    # Raw contents of landed files, one row per `path`.
    "landed_files": "path string, kind string, period date, subject string, body string",
}

# An estate without a device reference table may omit this column.
OPTIONAL_COLUMNS = {("servers", "hardware_key")}

# (stored, declared) type pairs that are compatible because all times are UTC.
EQUIVALENT_TYPES = {
    ("timestamp_ntz", "timestamp"),
    ("timestamp_ntz", "date"),
    ("timestamp", "date"),
}

# Measure field names in console responses and power files. Table columns are lowercase.
MEASURE_FIELDS = (
    "MinConsumedWatts",
    "AverageConsumedWatts",
    "MaxConsumedWatts",
    "IntervalInMin",
)
MEASURE_COLUMNS = tuple(field.lower() for field in MEASURE_FIELDS)


class SchemaError(ValueError):
    """Raised when a stored table is incompatible with its declared schema."""


@cache
def declared_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(INPUT_SCHEMAS[name])


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of an input table and cast them to their declared types.

    Timestamps without a time zone are treated as UTC. Timestamps in date columns are converted
    to their UTC date.
    """
    schema = declared_schema(name)
    if df.schema == schema:
        return df
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}

    def cast_field(field: StructField) -> Column:
        conversion = actual_types.get(field.name), field.dataType.simpleString()
        if conversion[0] is None:
            if (name, field.name) not in OPTIONAL_COLUMNS:
                raise SchemaError(f"{name}.{field.name} is missing")
            return lit(None).cast(field.dataType)
        if conversion == ("timestamp", "date"):
            return utc_day(field.name)
        if conversion == ("timestamp_ntz", "timestamp"):
            return ntz_to_utc_timestamp(field.name)
        return col(field.name).cast(field.dataType)

    return df.select(*(cast_field(field).alias(field.name) for field in schema))


def find_schema_mismatches(name: str, stored_schema: StructType) -> list[str]:
    """Return a message for each missing required column or incompatible type in `stored_schema`."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    mismatches = []
    for field in declared_schema(name):
        declared = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            if (name, field.name) not in OPTIONAL_COLUMNS:
                mismatches.append(f"{name}.{field.name} is missing")
        elif actual != declared and (actual, declared) not in EQUIVALENT_TYPES:
            mismatches.append(f"{name}.{field.name} is {actual}, not {declared}")
    return mismatches
