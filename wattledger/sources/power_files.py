"""Readers and writers for power readings in JSON exports and the collector's quoted CSV.

Values stay strings during JSON-to-CSV conversion, so nothing is lost before they are cast on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_parse_json,
    when,
)

from wattledger.functions.arithmetic import parse_decimal, format_whole_number
from wattledger.functions.documents import quote_numbers, with_parsed_json
from wattledger.functions.times import format_iso_timestamp, parse_iso_timestamp
from wattledger.sources import filesystem
from wattledger.sources.landing import TextFolder
from wattledger.sources.schemas import MEASURE_FIELDS, MEASURE_COLUMNS

# Field names in a JSON export, also used as the CSV header.
FIELDS = ("ts", "ServerName", *MEASURE_FIELDS)
COLUMNS = tuple(field.lower() for field in FIELDS)

EXPORT_SCHEMA = f"array<struct<{', '.join(f'{field}: string' for field in FIELDS)}>>"

CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
FULL_LINE_PATTERN = rf"\A{','.join([QUOTED_FIELD_PATTERN] * len(FIELDS))}\z"
HEADER_LINE_PATTERN = r'\A("ts"|ts)(,|\z)'


def parse_power_json(files_df: DataFrame) -> DataFrame:
    """Parse each export into `path` and string-typed `readings` (null if not a JSON array)."""
    parsed_df = with_parsed_json(files_df, "body", "array<variant>")
    raw_readings = try_parse_json(quote_numbers("body")).try_cast(EXPORT_SCHEMA)
    return parsed_df.select(
        "path", when(col("document").isNotNull(), raw_readings).alias("readings")
    )


def explode_exported_readings(exports_df: DataFrame) -> DataFrame:
    """Explode the parsed exports into one string-typed reading per JSON object."""
    return (
        exports_df.select(explode_outer("readings").alias("reading"))
        .filter(col("reading").isNotNull())
        .select("reading.*")
        .toDF(*COLUMNS)
    )


def find_unreadable_exports(paths_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Return the paths of files that could not be parsed as a JSON array."""
    return paths_df.join(
        exports_df.filter(col("readings").isNotNull()), "path", "left_anti"
    )


def read_power_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read string-typed readings from all valid JSON exports in a folder."""
    return explode_exported_readings(
        parse_power_json(TextFolder(spark, folder).read_bodies())
    )


def format_readings_as_text(readings_df: DataFrame) -> DataFrame:
    """Format collected readings, whose measures are whole numbers, as strings for CSV output."""
    measures = (format_whole_number(col(name)) for name in MEASURE_COLUMNS)
    return readings_df.select(format_iso_timestamp("ts"), "servername", *measures).toDF(
        *COLUMNS
    )


def write_power_csv(text_readings_df: DataFrame, folder: str) -> None:
    """Write string-typed readings as fully quoted CSV, overwriting any existing output."""
    text_readings_df.toDF(*FIELDS).write.mode("overwrite").options(**CSV_OPTIONS).csv(
        folder
    )


def append_power_csv(text_readings_df: DataFrame, folder: str, batch_name: str) -> None:
    """Append string-typed readings as the CSV subfolder `batch_name`, unless it already exists.

    The batch is staged and renamed into place only when complete, so readers never see duplicates.
    """
    spark = text_readings_df.sparkSession
    staging_path = f"{folder}.staging/{batch_name}"
    if not filesystem.exists(spark, f"{folder}/{batch_name}"):
        write_power_csv(text_readings_df, staging_path)
        filesystem.make_folder(spark, folder)
        filesystem.rename(spark, staging_path, f"{folder}/{batch_name}")


def read_power_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV written by this module as string columns. Empty fields are read as null."""
    schema = ", ".join(f"{column} string" for column in COLUMNS)
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)
    return reader.csv(folder, schema)


def parse_power_csv(lines_df: DataFrame) -> DataFrame:
    """Parse collector CSV lines into typed values, with `line` and `reason` set for invalid rows.

    Each line is validated independently, because a CSV parser would treat the lines after a
    truncated one as part of its unclosed quoted field. Empty lines and headers at any position
    are skipped.
    """
    line, fields = col("line"), col("fields")
    extracted_fields = when(
        line.rlike(FULL_LINE_PATTERN),
        regexp_extract_all(line, lit(QUOTED_FIELD_PATTERN)),
    )
    reason = (
        when(fields.isNull(), "not_six_quoted_fields")
        .when(parse_iso_timestamp(fields[0]).isNull(), "bad_time")
        .when(fields[1] == "", "no_name")
    )
    return (
        lines_df.withColumn("line", regexp_replace(line, r"\r\z", ""))
        .filter((line != "") & ~line.rlike(HEADER_LINE_PATTERN))
        # The explode blocks predicate pushdown, so later filters do not re-evaluate the regex.
        .withColumn("fields", explode(array(extracted_fields)))
        .select(
            parse_iso_timestamp(fields[0]).alias("ts"),
            replace(fields[1], lit('""'), lit('"')).alias("servername"),
            *(
                parse_decimal(fields[index]).alias(name)
                for index, name in enumerate(MEASURE_COLUMNS, 2)
            ),
            "path",
            when(reason.isNotNull(), line).alias("line"),
            reason.alias("reason"),
        )
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed readings from valid lines, with their source file `path`."""
    return parsed_df.filter(col("reason").isNull()).select(*COLUMNS, "path")


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file `path` and rejection `reason`."""
    return parsed_df.filter(col("reason").isNotNull()).select("path", "line", "reason")
