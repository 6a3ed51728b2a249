"""Tests for date sets and UTC date arithmetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.samples import DAY, NEXT_DAY, timestamp_at, offset_day, create_df
from wattledger import ALL_DAYS, Days
from wattledger.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    utc_day,
)

CALENDAR = [offset_day(offset) for offset in range(-20, 20)]
days_strategy = st.lists(st.sampled_from(CALENDAR))
ONE_MICROSECOND = timedelta(microseconds=1)


@settings(deadline=None, database=None)
@given(days_strategy, days_strategy)
def test_days_follow_set_semantics(included, excluded):
    assert {day for day in CALENDAR if day in Days.of(included)} == set(included)
    assert Days.of(included).without(excluded) == Days.of(set(included) - set(excluded))
    assert {day for day in CALENDAR if day not in ALL_DAYS.without(excluded)} == set(
        excluded
    )


def test_whole_months_expands_to_month_boundaries():
    assert Days.of([date(2024, 2, 9)]).whole_months() == Days.between(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert ALL_DAYS.whole_months() == ALL_DAYS


def test_between_rejects_start_after_end():
    with pytest.raises(ValueError, match="lies after"):
        Days.between(NEXT_DAY, DAY)


def test_day_filter_includes_start_of_day_and_excludes_next_midnight(spark):
    timestamps = [
        (timestamp_at() - ONE_MICROSECOND,),
        (timestamp_at(),),
        (timestamp_at(1440) - ONE_MICROSECOND,),
        (timestamp_at(1440),),
    ]
    filtered_df = create_df(spark, "ts timestamp", timestamps).filter(
        Days.of([DAY]).cover_instant("ts")
    )
    assert_rows_equal(
        filtered_df.withColumn("day", utc_day("ts")),
        [(timestamp_at(), DAY), (timestamp_at(1440) - ONE_MICROSECOND, DAY)],
    )


def test_pre_epoch_timestamp_has_correct_utc_day_and_iso_round_trip(spark):
    timestamp = timestamp_at(0, date(1970, 1, 1)) - ONE_MICROSECOND
    df = create_df(spark, "ts timestamp", [(timestamp,)]).withColumn(
        "text", format_iso_timestamp("ts")
    )
    assert_rows_equal(
        df.select(
            utc_day("ts").alias("day"),
            "text",
            parse_iso_timestamp(col("text")).alias("ts"),
        ),
        [(date(1969, 12, 31), "1969-12-31T23:59:59.999999Z", timestamp)],
    )
