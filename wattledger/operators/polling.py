"""Parsing of raw console responses into power readings, failures and polling health metrics.

The row-level operators support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, get, lit, when

from wattledger.functions.arithmetic import (
    coalesce_zero,
    parse_decimal,
    truncate_toward_zero,
)
from wattledger.functions.documents import with_parsed_json
from wattledger.functions.times import HOUR, time_bucket_index, utc_day
from wattledger.operators.discovery import CONSOLE_COLUMNS, VENDOR_PATHS
from wattledger.operators.keys import CONSOLE_DAY_KEY
from wattledger.sources.schemas import MEASURE_FIELDS

_METRICS_DDL = ", ".join(f"{field}: string" for field in MEASURE_FIELDS)
POWER_RESOURCE_SCHEMA = (
    f"struct<PowerControl: array<struct<PowerMetrics: struct<{_METRICS_DDL}>>>>"
)

# Error code for any failure other than a 4xx client error.
UNSPECIFIED_ERROR = "XXX"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, replacing `body` with `metrics`, `refusal` and a `failed` flag.

    `metrics` comes from the first `PowerControl` entry, if any; `refusal` is the body of a 4xx
    response. Redirects and valid responses without metrics yield no reading but are not failures.
    """
    status, body = col("status"), col("body")
    is_malformed = _is_success() & col("document").isNull()
    return (
        with_parsed_json(responses, when(_is_success(), body), POWER_RESOURCE_SCHEMA)
        .withColumns(
            {
                "metrics": get("document.PowerControl", 0)["PowerMetrics"],
                "refusal": when(_is_client_error() & (body != ""), body),
                "failed": status.isNull() | (status >= 400) | is_malformed,
            }
        )
        .drop("document", "body")
    )


def select_readings(polls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one reading per classified response that has metrics.

    Measures are truncated to whole numbers; missing or invalid values default to 0.
    """
    return polls.filter(col("metrics").isNotNull()).select(
        col("collected_at").alias("ts"),
        col("hostname").alias("servername"),
        *(_parse_measure(field).alias(field.lower()) for field in MEASURE_FIELDS),
        *extra_columns,
    )


def select_failures(polls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the classified responses that failed. Only 4xx errors keep their status code and body."""
    return polls.filter("failed").select(
        "collected_at",
        col("hostname").alias("servername"),
        "console_fqdn",
        "url",
        _get_error_code().alias("error_code"),
        col("error").alias("message"),
        col("refusal").alias("metadata"),
        *extra_columns,
    )


def extract_power_metrics(responses: DataFrame) -> DataFrame:
    """Extract power readings from raw responses."""
    return select_readings(classify_responses(responses.filter(_is_success())))


def poll_failures(responses: DataFrame) -> DataFrame:
    """Extract failed polls from raw responses."""
    return select_failures(classify_responses(responses))


def compute_response_outcomes(
    polls: DataFrame, poll_targets: DataFrame, days_with_pages: DataFrame
) -> DataFrame:
    """Assign an `outcome` to each classified response, using the poll targets of days with server pages."""
    outcome = (
        when(col("paged").isNull(), "waiting")
        .when(col("vendor").isNull(), "unlisted")
        .when(col("metrics").isNotNull(), "reading")
        .when(col("failed"), "failed")
        .otherwise("no_metrics")
    )
    return (
        polls.join(
            days_with_pages.select("period", lit(True).alias("paged")), "period", "left"
        )
        .join(poll_targets.select(*CONSOLE_DAY_KEY, "vendor"), CONSOLE_DAY_KEY, "left")
        .select(
            col("collected_at").alias("ts"),
            col("hostname").alias("servername"),
            outcome.alias("outcome"),
            "vendor",
            *(
                when(outcome == "reading", _parse_measure(field)).alias(field.lower())
                for field in MEASURE_FIELDS
            ),
            when(outcome == "failed", _get_error_code()).alias("error_code"),
        )
    )


def build_polling_funnel(hosts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first polling stage that failed for each physical host and day, or 'ok' if none did."""
    poll_counts = (
        classify_responses(responses)
        .groupBy(utc_day("collected_at").alias("period"), "hostname")
        .agg(count("*").alias("poll_count"), count("metrics").alias("reading_count"))
    )
    outcome = (
        when(coalesce(*CONSOLE_COLUMNS).isNull(), "no_device")
        .when(col("vendor").isNull(), "no_vendor")
        .when(col("console_fqdn").isNull(), "no_console")
        .when(~col("vendor").isin(*VENDOR_PATHS), "unknown_vendor")
        .when(col("poll_count").isNull(), "not_polled")
        .when(col("reading_count") == 0, "no_reading")
        .otherwise("ok")
    )
    return hosts.join(poll_counts, CONSOLE_DAY_KEY, "left").select(
        *CONSOLE_DAY_KEY,
        coalesce_zero("poll_count").alias("poll_count"),
        coalesce_zero("reading_count").alias("reading_count"),
        outcome.alias("outcome"),
    )


def detect_poll_outages(responses: DataFrame, min_failed_polls: int = 3) -> DataFrame:
    """Find runs of at least `min_failed_polls` consecutive polls with no reading, and their recovery time.

    Failed polls are grouped into outages by their next successful poll. That is first resolved
    within hourly buckets to limit skew: the per-host window then holds at most two rows per hour,
    regardless of polling frequency.
    """
    polls = (
        classify_responses(responses)
        .groupBy("hostname", "collected_at")
        .agg(
            F.max(when(col("metrics").isNotNull(), col("collected_at"))).alias(
                "good_at"
            )
        )
        .withColumn("hour", time_bucket_index("collected_at", HOUR))
    )
    hour_window = Window.partitionBy("hostname", "hour")
    failed_at = when(col("good_at").isNull(), col("collected_at"))
    segments = (
        polls.withColumns(
            {
                "next_good": F.min("good_at").over(
                    hour_window.orderBy(desc("collected_at"))
                ),
                "first_good": F.min("good_at").over(hour_window),
            }
        )
        .filter(col("good_at").isNull() | (col("good_at") == col("first_good")))
        .groupBy("hostname", "hour", "first_good", "next_good")
        .agg(
            F.min("collected_at").alias("begins"),
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_failed_at"),
            count(failed_at).alias("failed_polls"),
        )
    )
    # A segment between two successful polls in the same hour is complete, so it gets its own partition.
    closed_segment_key = when(col("next_good") > col("first_good"), col("next_good"))
    lookahead_window = Window.partitionBy("hostname", closed_segment_key).orderBy(
        desc("begins")
    )
    return (
        segments.withColumn("recovered_at", F.min("next_good").over(lookahead_window))
        .filter(col("failed_polls") > 0)
        .groupBy("hostname", "recovered_at")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failed_polls").alias("failed_polls"),
        )
        .filter(col("failed_polls") >= min_failed_polls)
        .select(
            "hostname", "started_at", "last_failed_at", "failed_polls", "recovered_at"
        )
    )


def _parse_measure(field: str) -> Column:
    return coalesce_zero(truncate_toward_zero(parse_decimal(col("metrics")[field])))


def _get_error_code() -> Column:
    return when(_is_client_error(), col("status").cast("string")).otherwise(
        UNSPECIFIED_ERROR
    )


def _is_success() -> Column:
    return col("status").between(200, 299)


def _is_client_error() -> Column:
    return col("status").between(400, 499)
