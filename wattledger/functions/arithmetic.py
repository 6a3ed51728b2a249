"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, format_string, lit, when

DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

# Energy differences within this tolerance are treated as floating-point error.
EPSILON_MWH = 1e-12


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce_zero(F.sum(when(condition, value)))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def snap_to_zero(mwh: Column) -> Column:
    """Replace an energy difference with exactly 0 if it is within `EPSILON_MWH` of zero."""
    return when(F.abs(mwh) <= EPSILON_MWH, 0.0).otherwise(mwh)


def exceeds_limit(total: Column, limit: Column) -> Column:
    """Check whether `total` exceeds `limit`.

    Both are rounded to six decimal places so that summation order does not affect the result.
    """
    return F.round(total, 6) > F.round(limit, 6)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input.

    The format is validated first because a plain cast also accepts 'NaN' and '1d'.
    """
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fractional part of a double. Values that overflow a long are already integral."""
    return coalesce(value.try_cast("bigint").cast("double"), value)


def format_whole_number(value: Column) -> Column:
    """Format an integral double as a string without a decimal point or an exponent."""
    return coalesce(
        value.try_cast("bigint").cast("string"), format_string("%.0f", value)
    )
