"""Power file jobs: convert JSON exports to CSV, and import CSV as typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.days import ALL_DAYS, Days
from wattledger.functions.times import utc_day
from wattledger.session import (
    cached,
    create_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from wattledger.sources import filesystem, power_files
from wattledger.sources.estate import Estate
from wattledger.sources.landing import (
    POWER_CSV,
    POWER_JSON,
    TextFolder,
    filter_by_kind,
    unpack,
)
from wattledger.sources.schemas import INPUT_SCHEMAS
from wattledger.sources.store import (
    append_batch,
    read_day_partitions,
    read_table_or_empty,
    replace_table,
)
from wattledger.sources.streams import run_stream

IMPORTED_READINGS_TABLE = "imported_readings"
IMPORTED_READINGS_SCHEMA = f"{INPUT_SCHEMAS['readings']}, path string"


def convert_power_json(
    estate: Estate, output: str, source: str | None = None
) -> DataFrame:
    """Convert the JSON exports in the `source` folder (default: landed files) to quoted CSV.

    The CSV output and the table of unreadable files are always overwritten, even if the new
    results are empty. Returns the CSV contents as strings.
    """
    spark = estate.spark
    csv_dir = f"{output}/converted_csv"
    with scratch_scope(spark):
        if source is None:
            landed_files = filter_by_kind(estate["landed_files"], POWER_JSON)
            files = unpack(
                landed_files, f"{create_scratch_folder(spark, 'exports')}/json"
            )
        else:
            files = TextFolder(spark, source)
        bodies = files.read_bodies()
        with cached(power_files.parse_power_json(bodies)) as exports:
            readings = power_files.explode_exported_readings(exports)
            paths = files.paths_of(bodies)
            unreadable_exports = power_files.find_unreadable_exports(
                paths, files.with_origins(exports)
            )
            run_concurrently(
                spark,
                lambda: power_files.write_power_csv(readings, csv_dir),
                lambda: replace_table(
                    unreadable_exports, f"{output}/unreadable_exports"
                ),
            )
    return power_files.read_power_csv(spark, csv_dir)


def load_power_csv(estate: Estate, output: str, source: str | None = None) -> DataFrame:
    """Import each CSV file in the `source` folder (default: landed files) exactly once.

    Valid lines are appended to the imported readings table, partitioned by day. Invalid lines are
    quarantined with their source file and rejection reason. Returns all readings imported so far.
    """
    spark = estate.spark
    table_path = f"{output}/{IMPORTED_READINGS_TABLE}"
    if source is None:
        _load_landed_files(estate, output)
    else:
        lines = power_files.parse_power_csv(TextFolder(spark, source).stream_lines())
        writer = lines.writeStream.foreachBatch(
            lambda batch_df, batch_id: _write_parsed_lines(batch_df, output, batch_id)
        )
        run_stream(writer, table_path)
    return read_day_partitions(spark, table_path, IMPORTED_READINGS_SCHEMA)


def read_imported_readings(
    spark: SparkSession, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the readings that previous runs imported for `days`, if any."""
    return read_day_partitions(
        spark, f"{output}/{IMPORTED_READINGS_TABLE}", INPUT_SCHEMAS["readings"], days
    )


def _load_landed_files(estate: Estate, output: str) -> None:
    """Unpack and load the files not yet in the `loaded_files` table as a single delivery.

    Only that delivery's folder is listed. The delivery is committed to the table last, by a rename,
    so a retry after a failure repeats the same delivery and overwrites any partial output.
    """
    spark = estate.spark
    manifest_path = f"{output}/loaded_files"
    loaded_files = read_table_or_empty(spark, manifest_path, "path string")
    new_files = filter_by_kind(estate["landed_files"], POWER_CSV).join(
        loaded_files, "path", "left_anti"
    )
    if new_files.isEmpty():
        return
    delivery_id = len(filesystem.list_names(spark, manifest_path))
    files = unpack(new_files, f"{output}/landed_csv/delivery={delivery_id}")
    lines = files.with_origins(power_files.parse_power_csv(files.read_lines()))
    run_concurrently(
        spark,
        lambda: _write_parsed_lines(lines, output, f"delivery-{delivery_id}"),
        lambda: replace_table(new_files.select("path"), f"{manifest_path}.staging"),
    )
    filesystem.make_folder(spark, manifest_path)
    filesystem.rename(
        spark, f"{manifest_path}.staging", f"{manifest_path}/delivery={delivery_id}"
    )


def _write_parsed_lines(
    parsed_lines: DataFrame, output: str, batch_id: int | str
) -> None:
    with cached(parsed_lines) as lines:
        readings = power_files.select_valid_lines(lines).withColumn(
            "period", utc_day("ts")
        )
        quarantine_path = f"{output}/quarantined_lines/batch={batch_id}"
        run_concurrently(
            lines.sparkSession,
            lambda: append_batch(
                readings, f"{output}/{IMPORTED_READINGS_TABLE}", batch_id
            ),
            lambda: replace_table(
                power_files.select_invalid_lines(lines), quarantine_path
            ),
        )
