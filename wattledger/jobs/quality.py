"""Data quality jobs that validate the inputs and write the results."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from wattledger.days import ALL_DAYS, Days
from wattledger.operators import quality
from wattledger.session import scratch_scope, run_concurrently
from wattledger.sources.estate import Estate
from wattledger.sources.store import replace_days, replace_table


def validate_inputs(estate: Estate, output: str, days: Days = ALL_DAYS) -> DataFrame:
    """Validate the calculation's six input tables, write the violations and return a summary.

    Raises `SchemaError` if a table's columns or types differ from its declared schema.
    """
    estate.check_schemas(quality.VALIDATION_RULES)
    tables = {name: estate.during(days)[name] for name in quality.VALIDATION_RULES}
    with scratch_scope(estate.spark):
        checks = (
            partial(quality.offending_rows, name, df) for name, df in tables.items()
        )
        violations = reduce(DataFrame.union, run_concurrently(estate.spark, *checks))
        stored_violations = replace_table(violations, f"{output}/input_offences")
    return quality.summarise_validation(tables, stored_violations)


def quarantine_readings(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Recompute `days` in the clean and quarantined readings, and return daily outcome counts."""
    with scratch_scope(estate.spark):
        valid_df, rejected_df = quality.validate_readings(
            estate.during(days)["readings"]
        )
        stored_dfs = run_concurrently(
            estate.spark,
            lambda: replace_days(valid_df, f"{output}/clean_readings", days),
            lambda: replace_days(rejected_df, f"{output}/quarantined_readings", days),
        )
    return quality.count_verdicts(*stored_dfs)
