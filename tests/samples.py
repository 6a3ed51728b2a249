"""Test data builders for small estates. All names and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger import Estate
from wattledger.sources.schemas import INPUT_SCHEMAS, MEASURE_FIELDS

DAY = date(2024, 4, 17)
NEXT_DAY = date(2024, 4, 18)
MONTH = date(2024, 4, 1)
CSV_HEADER = ",".join(f'"{field}"' for field in ("ts", "ServerName", *MEASURE_FIELDS))


def timestamp_at(minutes: float = 0, day: date = DAY) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        minutes=minutes
    )


def offset_day(days: int) -> date:
    """Return `DAY` offset by the given number of days."""
    return DAY + timedelta(days=days)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def append_input_files(data_dir: str | Path, **tables: Iterable[Sequence]) -> None:
    """Append one Parquet file with the given rows to each named input table."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")


def build_estate(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> Estate:
    """Create an estate in `data_dir` from the given rows. Unspecified tables are empty."""
    append_input_files(data_dir, **(dict.fromkeys(INPUT_SCHEMAS, ()) | tables))
    return Estate(spark, str(data_dir))


def make_reading(
    minutes: float, name: str | None, watts: float | None, interval: float | None = 20
):
    """Build a `readings` row with minimum and maximum power 50 W either side of the mean."""
    min_watts, max_watts = (None, None) if watts is None else (watts - 50, watts + 50)
    return timestamp_at(minutes), name, min_watts, watts, max_watts, interval


def make_server(
    name: str | None,
    watts: float | None = 1000,
    *,
    day: date = DAY,
    cluster: str | None = None,
    kind: str | None = "compute",
    site: str | None = "north",
    country: str | None = "Norland",
    key: int | None = None,
):
    """Build a `servers` row."""
    return day, cluster, name, kind, site, country, watts, key


def make_power_body(watts: Any = 400, **overrides: Any) -> str:
    """Build a console's JSON response body with the given mean power."""
    metrics = dict(zip(MEASURE_FIELDS, (300, watts, 500, 20))) | overrides
    return json.dumps({"PowerControl": [{"PowerMetrics": metrics}]})


def make_poll_response(
    minutes: float, host: str, body: str | None, status: int | None = 200, error=None
):
    """Build a `poll_responses` row."""
    return (
        timestamp_at(minutes),
        host,
        f"{host}.invalid",
        f"https://{host}.invalid/p",
        status,
        error,
        body,
    )


def make_server_entry(
    name: Any, kind: str = "Physical", state: str = "Live", **overrides: Any
) -> dict:
    """Build one entry of a server page."""
    return {
        "hostname": name,
        "type": {"name": kind},
        "lifeCycleState": {"name": state},
    } | overrides


def make_server_page(
    path: str, entries: list | str | None, day: date = DAY, search: str = "all"
):
    """Build a `landed_files` row containing a server page."""
    body = json.dumps(entries) if isinstance(entries, list) else entries
    return f"pages/{day}/{path}", "server_page", day, search, body


def make_device_body(
    console_fqdn: str | None, vendor: str | None = "DELL", **overrides: Any
) -> str:
    """Build the JSON response body of a device lookup."""
    model = {"name": "R1", "manufacturer": {"name": vendor}}
    return json.dumps(
        [{"device": {"consoleFqdn": console_fqdn, "model": model} | overrides}]
    )


def make_lookup_file(
    host: str | None, body: str | None, day: date = DAY, attempt: int = 1
):
    """Build a `landed_files` row containing a device lookup."""
    return f"devices/{day}/{host}-{attempt}", "device", day, host, body


def make_poll_target_files(*hosts: str, day: date = DAY) -> list[tuple]:
    """Build the `landed_files` rows that register `hosts` as poll targets on `day`."""
    lookups = (
        make_lookup_file(host, make_device_body(f"{host}.invalid"), day)
        for host in hosts
    )
    return [
        make_server_page(
            "+".join(hosts), [make_server_entry(host) for host in hosts], day
        ),
        *lookups,
    ]


def make_power_file(path: str, body: str | None):
    """Build a `landed_files` row containing a power file, inferring the format from its extension."""
    return path, f"power_{path.rpartition('.')[2]}", DAY, None, body


def make_csv_line(ts: str, name: str, watts: Any = 400) -> str:
    """Build one line in the collector's CSV format."""
    return f'"{ts}","{name}","300","{watts}","500","20"'
