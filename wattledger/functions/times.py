"""Date and timestamp expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    left,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
POLL_INTERVAL = 20 * MINUTE

MICROS_PER_SECOND = 1_000_000

# Year 0 is excluded because Python's datetime cannot represent it.
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z"


def time_bucket_index(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains `ts`."""
    return floor(unix_seconds(ts) / bucket_seconds)


def time_bucket_start(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket that contains `ts`."""
    return timestamp_seconds(time_bucket_index(ts, bucket_seconds) * bucket_seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def ntz_to_utc_timestamp(column: str) -> Column:
    """Convert a `timestamp_ntz` column to a timestamp, interpreting its values as UTC."""
    return concat(col(column).cast("string"), lit("Z")).cast("timestamp")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string ending in Z, truncated to microseconds; return null otherwise."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with 0, 3 or 6 fractional digits as needed."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    micros = pmod(unix_micros(ts), lit(MICROS_PER_SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    fraction_width = when(micros == 0, 0).when(micros % 1000 == 0, 4).otherwise(7)
    return concat(
        translate(datetime_str, " ", "T"), left(fraction, fraction_width), lit("Z")
    )
