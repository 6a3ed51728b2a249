"""Tests for converting and loading power files. The malformed files and lines are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.samples import (
    CSV_HEADER,
    timestamp_at,
    make_csv_line,
    append_input_files,
    create_df,
    make_power_file,
)
from tests.stops import stopped_at
from wattledger import Estate
from wattledger.jobs.power_files import convert_power_json, load_power_csv
from wattledger.sources import filesystem, power_files

MIDNIGHT = "2024-04-17T00:00:00Z"


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return source_dir


def read_csv_texts(directory: str) -> list[str]:
    return [path.read_bytes().decode() for path in Path(directory).glob("*.csv")]


def test_converts_json_export_to_fully_quoted_csv(spark, source, output):
    # A sample export of four polls, with nanosecond and microsecond timestamps.
    polls = [
        ("2024-04-24T12:05:34.313216100Z", "HKE00200", 678, 699, 823, 20),
        ("2024-04-24T12:25:44.625364400Z", "HKE00200", 671, 697, 811, 20),
        ("2024-04-24T12:05:35.796883900Z", "HKE00676", 678, 699, 823, 20),
        ("2024-04-24T12:25:42.673584Z", "HKE00676", 671, 697, 811, 20),
    ]
    records = [dict(zip(power_files.FIELDS, poll)) for poll in polls]
    (source / "export.json").write_text(json.dumps(records, indent=2))
    convert_power_json(Estate(spark), output, str(source))
    expected_lines = [
        CSV_HEADER,
        *(",".join(f'"{value}"' for value in poll) for poll in polls),
    ]
    assert read_csv_texts(f"{output}/converted_csv") == [
        "\n".join(expected_lines) + "\n"
    ]
    assert_rows_equal(
        power_files.read_power_json(spark, str(source)),
        [map(str, poll) for poll in polls],
    )


def test_conversion_preserves_raw_values_and_reports_unreadable_exports(
    spark, estate_of, output
):
    edge_case_json = """[{"ts": " 7 ", "ServerName": "", "MinConsumedWatts": 1.50, "IntervalInMin": -0,
               "AverageConsumedWatts": 2E+3, "MaxConsumedWatts": null, "other": [1]},
              {"servername": "wrong case"}, 5, null, []]"""
    unreadable_bodies = [
        None,
        "",
        "{}",
        '[{"ts": "a"}, {',
        '[{"ts": 01}]',
        '[{"ts": "a"}] x',
    ]
    unreadable_files = [
        make_power_file(f"bad-{i}.json", body)
        for i, body in enumerate(unreadable_bodies)
    ]
    estate = estate_of(
        landed_files=[make_power_file("odd.json", edge_case_json), *unreadable_files]
    )
    assert_rows_equal(
        convert_power_json(estate, output),
        [(" 7 ", None, "1.50", "2E+3", None, "-0"), (None,) * 6],
    )
    assert '"","","","","",""\n' in "".join(read_csv_texts(f"{output}/converted_csv"))
    assert_rows_equal(
        spark.read.parquet(f"{output}/unreadable_exports"),
        [file[:1] for file in unreadable_files],
    )


def test_conversion_preserves_special_characters(estate_of, output):
    rng = Random(5)
    values = [
        "".join(rng.choices('a1 ,"\\\t\r\n#é\U0001f5a5', k=5)) for _ in range(400)
    ]
    export_json = json.dumps(
        [{"ts": value, "IntervalInMin": value} for value in values]
    )
    converted_df = convert_power_json(
        estate_of(landed_files=[make_power_file("a.json", export_json)]), output
    )
    assert_rows_equal(
        converted_df.select("ts", "intervalinmin"), [(value, value) for value in values]
    )
    (path,) = Path(output, "converted_csv").glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["ts"] for row in csv.DictReader(csv_file)] == values


def test_empty_conversion_overwrites_previous_output(spark, source, output):
    for body, expected_count in (('[{"ts": "a"}]', 1), ("[]", 0)):
        (source / "export.json").write_text(body)
        assert (
            convert_power_json(Estate(spark), output, str(source)).count()
            == expected_count
        )


def test_invalid_lines_are_quarantined_without_affecting_valid_lines(
    spark, estate_of, output
):
    complete_line = make_csv_line(MIDNIGHT, "torn")
    invalid_lines = {
        complete_line[:28]: "not_six_quoted_fields",
        complete_line + complete_line: "not_six_quoted_fields",
        complete_line.replace('"', ""): "not_six_quoted_fields",
        make_csv_line("2024-02-30T00:00:00Z", "a"): "bad_time",
        make_csv_line("2024-04-17 00:00:00", "a"): "bad_time",
        make_csv_line("0000-01-01T00:00:00Z", "a"): "bad_time",
        make_csv_line(MIDNIGHT, ""): "no_name",
    }
    valid_lines = {
        make_csv_line("2024-04-17T00:00:00.000001999Z", "a"): (
            timestamp_at() + timedelta(0, 0, 1),
            "a",
            400,
        ),
        make_csv_line(MIDNIGHT, ' B,""é""\r ', 1.25): (
            timestamp_at(),
            ' B,"é"\r ',
            1.25,
        ),
        make_csv_line(MIDNIGHT, "c", "null"): (timestamp_at(), "c", None),
        make_csv_line(MIDNIGHT, "d", "NaN"): (timestamp_at(), "d", None),
    }
    body = "".join(
        f"{line}\r\n\n{CSV_HEADER}\n" for line in [*invalid_lines, *valid_lines]
    )
    loaded_df = load_power_csv(
        estate_of(landed_files=[make_power_file("../up.csv", body)]), output
    )
    assert_rows_equal(
        loaded_df.select("ts", "servername", "averageconsumedwatts", "path"),
        [(*values, "../up.csv") for values in valid_lines.values()],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantined_lines").drop("batch")
    assert_rows_equal(
        quarantine_df,
        [("../up.csv", *line_and_reason) for line_and_reason in invalid_lines.items()],
    )


def test_each_file_is_loaded_exactly_once_despite_interruption_or_duplicate_content(
    estate_of, output
):
    estate = estate_of(
        landed_files=[make_power_file("1.csv", make_csv_line(MIDNIGHT, "a"))]
    )
    with stopped_at(filesystem, "rename"):
        load_power_csv(estate, output)
    for _ in range(2):
        assert_rows_equal(load_power_csv(estate, output).select("path"), [("1.csv",)])
    append_input_files(
        estate.folder,
        landed_files=[make_power_file("2.csv", make_csv_line(MIDNIGHT, "a"))],
    )
    assert_rows_equal(
        load_power_csv(estate, output).select("path"), [("1.csv",), ("2.csv",)]
    )


def test_incremental_load_reads_only_the_new_delivery_partition(estate_of, output):
    estate = estate_of(
        landed_files=[make_power_file("1.csv", make_csv_line(MIDNIGHT, "a"))]
    )
    load_power_csv(estate, output)
    (old_partition,) = Path(output, "landed_csv").glob("delivery=0/period=*/file_id=*")
    (old_partition / "stray.txt").write_text(make_csv_line(MIDNIGHT, "stray"))
    append_input_files(
        estate.folder,
        landed_files=[make_power_file("2.csv", make_csv_line(MIDNIGHT, "b"))],
    )
    assert_rows_equal(
        load_power_csv(estate, output).select("servername"), [("a",), ("b",)]
    )


def test_zero_byte_export_is_reported_as_unreadable(spark, source, output):
    (source / "no bytes.json").touch()
    (source / "50% é.json").write_text("[]")
    convert_power_json(Estate(spark), output, str(source))
    unreadable_df = spark.read.parquet(f"{output}/unreadable_exports")
    assert_rows_equal(unreadable_df, [((source / "no bytes.json").as_uri(),)])


def test_readings_round_trip_through_csv(spark, source, output):
    fractions = {0: "", 250_000: ".250", 1: ".000001"}
    rows = [
        (timestamp_at() + timedelta(0, 0, micros), 'a,"b"', -1, 0, 3e10, 20)
        for micros in fractions
    ]
    readings_df = create_df(spark, "readings", rows)
    formatted_df = power_files.format_readings_as_text(readings_df)
    timestamps = [
        MIDNIGHT.replace("Z", f"{fraction}Z") for fraction in fractions.values()
    ]
    assert_rows_equal(
        formatted_df.drop("servername"),
        [(ts, "-1", "0", "30000000000", "20") for ts in timestamps],
    )
    for delivery in ("first", "second", "second"):
        power_files.append_power_csv(formatted_df, str(source), delivery)
    loaded_df = load_power_csv(Estate(spark), output, str(source))
    assert_tables_equal(loaded_df.drop("path"), readings_df.union(readings_df))
