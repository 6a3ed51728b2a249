"""Data quality checks for input rows that would silently distort the results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from wattledger.functions.arithmetic import coalesce_zero, sum_where
from wattledger.functions.times import month_start, utc_day
from wattledger.operators.relational import (
    lookup_join,
    repeat_rows,
    compute_shard_count,
)
from wattledger.session import materialise


@dataclass(frozen=True)
class ValidationRule:
    """An input table's expected unique key and the measures that must be non-null and non-negative."""

    key: tuple[str, ...]
    measures: tuple[str, ...]
    monthly: bool = False


VALIDATION_RULES = {
    "readings": ValidationRule(("ts", "servername"), ("averageconsumedwatts",)),
    "servers": ValidationRule(("period", "servername"), ("watts",)),
    "vms": ValidationRule(("period", "vm_name"), ("cpu_cores",)),
    "utilisation": ValidationRule(
        ("period", "servername"), ("cpu_util",), monthly=True
    ),
    "meters": ValidationRule(
        ("period", "datacenter"), ("building_energy", "it_energy")
    ),
    "factors": ValidationRule(("country",), ("loc_m", "mar_m")),
}
MAX_VALUES = {"cpu_util": 100}
READING_KEY = VALIDATION_RULES["readings"].key


def count_row_duplicates(
    rows: DataFrame, key: Column, wanted: Column | None = None
) -> DataFrame:
    """Return each distinct row with its `key`, its `row_count` and a `shares_key` flag.

    `shares_key` is true if a different row has the same key. All rows are shuffled once, by key,
    and filtered by `wanted` before being materialised. Hot keys are salted across several tasks;
    their few partial counts are merged and filtered in a separate step.
    """
    wanted = lit(True) if wanted is None else wanted
    keyed = rows.withColumn("key", key)
    shard_count = compute_shard_count(keyed, xxhash64("key"))
    # Salting with the input partition ID spreads even exact duplicates and is stable on retry.
    shard = pmod(xxhash64(*rows.columns, spark_partition_id()), shard_count)
    shard_row_counts = materialise(
        keyed.withColumns({"is_hot": shard_count > 1, "shard": shard})
        .repartition("key", "shard")
        .groupBy(*keyed.columns, "is_hot", "shard")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "shares_key", count("*").over(Window.partitionBy("key", "shard")) > 1
        )
        .filter(col("is_hot") | wanted)
        .drop("key", "shard")
    ).withColumn("key", key)
    hot_rows = (
        shard_row_counts.filter("is_hot")
        .groupBy(*keyed.columns)
        .agg(F.sum("row_count").alias("row_count"))
    )
    hot_key_flags = hot_rows.groupBy("key").agg((count("*") > 1).alias("shares_key"))
    unsalted_rows = shard_row_counts.filter("NOT is_hot").drop("is_hot")
    return unsalted_rows.unionByName(
        lookup_join(hot_rows, hot_key_flags, ["key"]).filter(wanted)
    )


def offending_rows(name: str, rows: DataFrame) -> DataFrame:
    """Return an input table's rule violations, one per distinct row and `reason`.

    The key and the row are serialised as JSON. `row_count` is the number of occurrences of the
    row; for the reason 'copy' it excludes the first occurrence.
    """
    rule = VALIDATION_RULES[name]
    key_columns = [
        (
            month_start(column).alias(column)
            if rule.monthly and column == "period"
            else col(column)
        )
        for column in rule.key
    ]
    has_null_key = reduce(or_, (col(column).isNull() for column in rule.key))
    checks = {
        "null_key": has_null_key,
        "copy": col("row_count") > 1,
        "conflicting_key": col("shares_key") & ~has_null_key,
        "bad_value": reduce(or_, map(_is_invalid_measure, rule.measures)),
    }
    failure_reasons = array(
        *(when(condition, reason) for reason, condition in checks.items())
    )
    return (
        count_row_duplicates(
            rows, struct(*key_columns), wanted=reduce(or_, checks.values())
        )
        .withColumn("reason", explode(failure_reasons))
        .filter(col("reason").isNotNull())
        .select(
            lit(name).alias("table_name"),
            "reason",
            _as_json(col("key")).alias("key"),
            _as_json(struct(*rows.columns)).alias("row"),
            (col("row_count") - (col("reason") == "copy").cast("int")).alias(
                "row_count"
            ),
        )
    )


def summarise_validation(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Return each table's row count and its number of violations by reason."""
    row_counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("table_rows"))
        for name, df in tables.items()
    ]
    reason = col("reason")
    return (
        reduce(DataFrame.union, row_counts)
        .unionByName(violations, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            coalesce_zero(F.sum("table_rows")).alias("row_count"),
            sum_where(reason == "null_key", "row_count").alias("null_key_rows"),
            sum_where(reason == "copy", "row_count").alias("copied_rows"),
            count_distinct(when(reason == "conflicting_key", col("key"))).alias(
                "conflicting_keys"
            ),
            sum_where(reason == "bad_value", "row_count").alias("bad_value_rows"),
        )
    )


def validate_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into deduplicated valid rows and quarantined rows, adding `period` to both.

    A quarantined row's `verdict` is the first check it fails. Exact duplicates beyond the first
    occurrence get the verdict 'copy'.
    """
    watts = col("averageconsumedwatts")
    out_of_range = (watts < col("minconsumedwatts")) | (watts > col("maxconsumedwatts"))
    verdict = (
        when(col("servername").isNull(), "no_name")
        .when(col("shares_key"), "conflict")
        .when(coalesce_zero(watts) <= 0, "no_power")
        .when(out_of_range, "bad_range")
        .when(coalesce_zero("intervalinmin") <= 0, "bad_interval")
        .otherwise("ok")
    )
    deduplicated = count_row_duplicates(readings, struct(*READING_KEY))
    output_columns = [*readings.columns, utc_day("ts").alias("period")]
    classified = deduplicated.select(*output_columns, verdict.alias("verdict"))
    duplicates = deduplicated.select(
        *output_columns,
        lit("copy").alias("verdict"),
        (col("row_count") - 1).alias("copies"),
    )
    is_valid = col("verdict") == "ok"
    return (
        classified.filter(is_valid).drop("verdict"),
        classified.filter(~is_valid).union(repeat_rows(duplicates, "copies")),
    )


def count_verdicts(clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count readings and distinct servers per day and verdict."""
    return (
        quarantined.unionByName(clean.withColumn("verdict", lit("ok")))
        .groupBy("period", "verdict")
        .agg(
            count("*").alias("reading_count"),
            count_distinct("servername").alias("server_count"),
        )
    )


def _is_invalid_measure(measure: str) -> Column:
    value = col(measure)
    exceeds_max = value > MAX_VALUES[measure] if measure in MAX_VALUES else lit(False)
    return value.isNull() | (value < 0) | exceeds_max


def _as_json(struct_column: Column) -> Column:
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    }
    return to_json(struct_column, options)
