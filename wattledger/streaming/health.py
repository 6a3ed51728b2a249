"""Streaming health monitoring: server reporting sessions and console poll failure alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    make_dt_interval,
    timestamp_micros,
    unix_micros,
    window,
)

from wattledger.days import ONE_DAY, Days
from wattledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    time_bucket_index,
    utc_day,
)
from wattledger.operators import polling
from wattledger.sources.estate import Estate
from wattledger.sources.store import (
    MergedTable,
    get_distinct_days,
    read_day_partitions,
    replace_days,
)
from wattledger.streaming.merging import run_merge_stream, run_sum_stream

# A gap of at least this many seconds between readings ends a session.
SESSION_GAP = HOUR
SESSIONS_SCHEMA = """
    servername string, first_ts timestamp, last_ts timestamp, reading_count bigint,
    peak_watts double, period date"""

SPAN_LENGTH, SPAN_SLIDE = "2 hours", "20 minutes"
LEAST_POLLS, ALERT_RATE = 3, 0.5
SPANS_SCHEMA = """
    period date, span_start timestamp, hostname string, poll_count bigint, failure_count bigint"""


def stream_reporting_sessions(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Sessionize each server's readings into periods of continuous reporting.

    Sessions are partitioned by the date of their last reading. A micro-batch rewrites only the
    partitions of its own readings and of sessions within an hour of them.
    """
    table = MergedTable(estate.spark, f"{output}/reporting_sessions", SESSIONS_SCHEMA)
    readings_df = estate.stream("readings").filter(col("servername").isNotNull())
    initial_sessions_df = readings_df.select(
        "servername",
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).alias("reading_count"),
        col("maxconsumedwatts").alias("peak_watts"),
    )

    def get_adjacent_session_days(updates_df: DataFrame, first_day: date) -> list[date]:
        candidate_days = Days.between(first_day - ONE_DAY)
        if not any(day in candidate_days for day in table.days()):
            return []
        return get_distinct_days(
            _filter_sessions_within_gap(table.read(candidate_days), updates_df)
        )

    run_merge_stream(
        initial_sessions_df,
        table,
        condense=_merge_sessions_within_slots,
        combine=lambda existing_df, updates_df: _merge_adjacent_sessions(
            existing_df.unionByName(updates_df)
        ),
        also_affected=get_adjacent_session_days,
        every=every,
    )
    return table.read().drop("period")


def _filter_sessions_within_gap(
    sessions: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return sessions within `SESSION_GAP` of the updates' time range for each server and day."""
    gap = make_dt_interval(secs=lit(SESSION_GAP))
    bounds_df = updates_df.groupBy(col("servername").alias("reporter"), "period").agg(
        (F.min("first_ts") - gap).alias("earliest"),
        (F.max("last_ts") + gap).alias("latest"),
    )
    # A literal upper bound can be pushed down to skip files whose sessions all start later.
    upper_bound = timestamp_micros(
        lit(bounds_df.agg(F.max(unix_micros("latest"))).first()[0])
    )
    overlaps = expr(
        "servername = reporter AND last_ts > earliest AND first_ts < latest"
    )
    return sessions.filter(col("first_ts") < upper_bound).join(
        bounds_df.drop("period"), overlaps, "left_semi"
    )


def _merge_sessions_within_slots(sessions: DataFrame) -> DataFrame:
    """Pre-aggregate by server and `SESSION_GAP`-sized slot, whose readings always share a session."""
    slot = time_bucket_index("first_ts", SESSION_GAP)
    return _aggregate_sessions(sessions.groupBy("servername", slot.alias("part")))


def _merge_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    server_window = Window.partitionBy("servername").orderBy("first_ts")
    max_previous_ts = F.max("last_ts").over(
        server_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("silence") >= SESSION_GAP * MICROS_PER_SECOND
    return _aggregate_sessions(
        sessions.withColumn(
            "silence", unix_micros("first_ts") - unix_micros(max_previous_ts)
        )
        .withColumn("part", count_if(is_new_session).over(server_window))
        .groupBy("servername", "part")
    )


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("reading_count").alias("reading_count"),
        F.max("peak_watts").alias("peak_watts"),
        utc_day(F.max("last_ts")).alias("period"),
    ).drop("part")


def stream_poll_alerts(
    estate: Estate, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of sliding windows in which at least half of a console's polls failed.

    Counts for all windows are stored separately, so later responses can retract an alert.
    """
    alerts_path = f"{output}/poll_alerts"
    table = MergedTable(estate.spark, f"{output}/poll_spans", SPANS_SCHEMA)

    def publish(days: Days) -> None:
        failure_rate = col("failure_count") / col("poll_count")
        should_alert = (col("poll_count") >= LEAST_POLLS) & (failure_rate >= ALERT_RATE)
        alerts_df = table.read(days).filter(should_alert)
        replace_days(
            alerts_df.withColumn("failure_rate", failure_rate), alerts_path, days
        )

    polls_df = (
        polling.classify_responses(estate.stream("poll_responses"))
        .withColumn(
            "span_start", window("collected_at", SPAN_LENGTH, SPAN_SLIDE)["start"]
        )
        .select(
            utc_day("span_start").alias("period"),
            "span_start",
            "hostname",
            lit(1).alias("poll_count"),
            col("failed").cast("int").alias("failure_count"),
        )
    )
    run_sum_stream(
        polls_df,
        table,
        ["period", "span_start", "hostname"],
        publish=publish,
        every=every,
    )
    return read_day_partitions(
        estate.spark, alerts_path, f"{SPANS_SCHEMA}, failure_rate double"
    ).drop("period")
