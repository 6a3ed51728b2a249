"""Command-line interface for running jobs and showing or saving query results."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from wattledger.days import Days
from wattledger.jobs.catalog import JOBS, run_job
from wattledger.queries.catalog import QUERIES
from wattledger.session import create_session_builder
from wattledger.sources.estate import Estate

QUERY_COMMAND = "query"


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and a shared one for queries."""
    parser = argparse.ArgumentParser(
        "wattledger", description="Run an energy or carbon job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(job_parser, job)

    query_parser = subparsers.add_parser(
        QUERY_COMMAND,
        help="Show or save the result of a named query.",
        epilog="\n".join(
            f"{name}\n    {_get_docstring_summary(query)}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those listed below"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    query_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job or query."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command, data_path, output_path = (
        options.pop(name) for name in ("command", "data", "output")
    )
    if data_path is None and options["source"] is None:
        parser.error("one of --data and --source is required")
    if "first_day" in options:
        try:
            options["days"] = Days.between(
                options.pop("first_day"), options.pop("last_day")
            )
        except ValueError as error:
            parser.error(str(error))

    spark = create_session_builder(f"wattledger {command}").getOrCreate()
    if command != QUERY_COMMAND:
        run_job(command, Estate(spark, data_path), output_path, **options)
    elif output_path is None:
        QUERIES[options["name"]](spark, data_path).show(truncate=False)
    else:
        QUERIES[options["name"]](spark, data_path).write.save(
            output_path, options["format"], header=True
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add options to a job's subparser based on the job function's signature."""
    job_params = inspect.signature(job).parameters
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument(
        "--data", required="source" not in job_params, help="folder of input tables"
    )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    if "days" in job_params:
        parser.add_argument("--first-day", help="default: the earliest", **date_kwargs)
        parser.add_argument("--last-day", help="default: the latest", **date_kwargs)
    if "day" in job_params:
        parser.add_argument(
            "--day", required=True, help="the UTC day to rebuild", **date_kwargs
        )
    if "source" in job_params:
        parser.add_argument(
            "--source", help="folder of files; default: the landed files"
        )
    if "power_curve" in job_params:
        required = job_params["power_curve"].default is not None
        parser.add_argument(
            "--power-curve", required=required, help="folder of a stored curve"
        )
    if "every" in job_params:
        parser.add_argument(
            "--every", help="such as '20 minutes'; default: catch up and stop"
        )


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
