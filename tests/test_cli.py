"""Tests for running jobs and queries by name from the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.samples import DAY, NEXT_DAY, make_reading, make_poll_response
from wattledger.cli import build_parser, main
from wattledger.jobs.catalog import JOBS, UnknownJobError, run_job


def test_job_processes_only_requested_date_range(spark, estate_of, output):
    estate = estate_of(
        poll_responses=[
            make_poll_response(minute, "a", None, 500) for minute in (0, 1440)
        ]
    )
    path_args = ["--data", estate.folder, "--output", output]
    main(["record-poll-failures", *path_args, "--first-day", str(NEXT_DAY)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/poll_failures").select("period"), [(NEXT_DAY,)]
    )


def test_query_writes_result_and_does_not_overwrite_existing_output(
    spark, estate_of, output
):
    estate = estate_of(readings=[make_reading(0, "a", 100)])
    command = [
        "query",
        "daily_server_power",
        "--data",
        estate.folder,
        "--output",
        output,
    ]
    main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert_rows_equal(spark.read.parquet(output), [(DAY, "a", 100, 20, 1)])


@pytest.mark.parametrize(
    "command",
    [
        "no-such-job --data in",
        "query no_such_query --data in",
        "calculate-day --data in",
        "calculate-emissions --data in --first-day 2024-04-18 --last-day 2024-04-17",
        "load-power-csv",
    ],
)
def test_invalid_command_exits_without_writing_output(command, output):
    with pytest.raises(SystemExit, match="2"):
        main([*command.split(), "--output", output])
    assert not Path(output).exists()


def test_unknown_job_raises_without_writing_output(estate_of, output):
    with pytest.raises(UnknownJobError, match="collect-power"):
        run_job("collect", estate_of(), output)
    assert not Path(output).exists()


def test_help_lists_all_jobs():
    assert all(name in build_parser().format_help() for name in JOBS)
