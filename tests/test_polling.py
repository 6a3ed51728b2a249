"""Tests for parsing console responses into readings, failures and outages.

The malformed response bodies are synthetic.
"""

from __future__ import annotations

from itertools import groupby
from random import Random

from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    timestamp_at,
    create_df,
    make_power_body,
    make_poll_response,
)
from wattledger.operators import polling

VALID_BODY = make_power_body()


def create_responses_df(spark, *rows):
    return create_df(spark, "poll_responses", rows)


def test_metrics_are_truncated_toward_zero_and_default_to_zero(spark):
    numeric_cases = [
        (699.9, 699),
        (-1.5, -1),
        (-0.5, 0),
        ("412.9", 412),
        ("1e3", 1000),
        (3e10, 3e10),
    ]
    non_numeric_cases = [
        (value, 0) for value in ("n/a", "", "NaN", "12d", "0x10", None, True, [1], {})
    ]
    cases = dict(enumerate(numeric_cases + non_numeric_cases))
    rows = [
        make_poll_response(minute, "a", make_power_body(value))
        for minute, (value, _) in cases.items()
    ]
    empty_metrics_row = make_poll_response(
        99, "a", '{"PowerControl": [{"PowerMetrics": {}}]}'
    )
    assert_rows_equal(
        polling.extract_power_metrics(
            create_responses_df(spark, *rows, empty_metrics_row)
        ),
        [
            (timestamp_at(minute), "a", 300, watts, 500, 20)
            for minute, (_, watts) in cases.items()
        ]
        + [(timestamp_at(99), "a", 0, 0, 0, 0)],
    )


def test_response_is_classified_as_reading_failure_or_ignored(spark):
    valid_cases = {
        "plain": (VALID_BODY, 200),
        "created": (f" {VALID_BODY}\n", 299),
        "second-entry": (VALID_BODY.replace("}]", "}, 5]"), 200),
        "member-twice": (VALID_BODY[:-1] + ', "Id": 1, "Id": 2}', 200),
    }
    ignored_cases = {
        "redirect": (VALID_BODY, 302),
        "no-control": ("{}", 200),
        "lower-case": (VALID_BODY.replace("PowerControl", "powercontrol"), 200),
        "no-entry": ('{"PowerControl": []}', 200),
        "not-first": (VALID_BODY.replace("[", "[{}, "), 200),
        "not-a-list": (VALID_BODY.replace("[", "").replace("]", ""), 200),
    }
    generic_errors = {
        "cut": (VALID_BODY[:-1], 200),
        "trailing": (VALID_BODY + "x", 200),
        "list": (f"[{VALID_BODY}]", 200),
        "html": ("<html>", 200),
        "no-content": (None, 204),
        "server-error": (VALID_BODY, 503),
        "timeout": (None, None),
    }
    client_errors = {"denied": ("no", 401), "gone": ("", 404)}
    cases = valid_cases | ignored_cases | generic_errors | client_errors
    responses_df = create_responses_df(
        spark, *(make_poll_response(0, host, *case) for host, case in cases.items())
    )

    servernames_df = polling.extract_power_metrics(responses_df).select("servername")
    assert_rows_equal(servernames_df, [(host,) for host in valid_cases])
    assert_rows_equal(
        polling.poll_failures(responses_df).select(
            "servername", "error_code", "metadata"
        ),
        [
            ("denied", "401", "no"),
            ("gone", "404", None),
            *((h, "XXX", None) for h in generic_errors),
        ],
    )


def test_funnel_reports_first_failed_stage_per_host(spark):
    consoles = {
        "no_device": (None, None, None),
        "no_vendor": (None, None, "R1"),
        "no_console": (None, "DELL", None),
        "unknown_vendor": ("c", "ACME", None),
        **dict.fromkeys(["not_polled", "no_reading", "ok"], ("c", "DELL", "R1")),
    }
    schema = (
        "period date, hostname string, console_fqdn string, vendor string, model string"
    )
    hosts_df = create_df(
        spark, schema, [(DAY, host, *console) for host, console in consoles.items()]
    )
    polls = [
        (0, "ok", VALID_BODY),
        (1, "ok", ""),
        (0, "no_reading", "{}"),
        (1440, "not_polled", VALID_BODY),
    ]
    expected_counts = {"ok": (2, 1), "no_reading": (1, 0)}
    assert_rows_equal(
        polling.build_polling_funnel(
            hosts_df,
            create_responses_df(spark, *(make_poll_response(*poll) for poll in polls)),
        ),
        [(DAY, host, *expected_counts.get(host, (0, 0)), host) for host in consoles],
    )


def test_outages_match_reference_on_dense_and_sparse_polls(spark):
    rng, rows, expected = Random(3), [], []
    for host, (span_minutes, success_rate) in enumerate(
        [(200, 0.3), (3000, 0.3), (90000, 0.5), (500, 0)]
    ):
        polls = [
            (rng.randrange(span_minutes), rng.random() < success_rate)
            for _ in range(200)
        ]
        rows += [
            make_poll_response(minute, str(host), VALID_BODY if succeeded else None)
            for minute, succeeded in polls
        ]
        success_minutes = {minute for minute, succeeded in polls if succeeded}
        for succeeded, streak in groupby(
            sorted({m for m, _ in polls}), success_minutes.__contains__
        ):
            streak = list(streak)
            if not succeeded and len(streak) >= 3:
                recovery_ts = min(
                    (timestamp_at(m) for m in success_minutes if m > streak[-1]),
                    default=None,
                )
                expected.append(
                    (
                        str(host),
                        timestamp_at(streak[0]),
                        timestamp_at(streak[-1]),
                        len(streak),
                        recovery_ts,
                    )
                )
    assert_rows_equal(
        polling.detect_poll_outages(create_responses_df(spark, *rows)), expected
    )


def test_rejects_trailing_content_after_json_object(spark):
    suffixes = [
        '],"x":[1',
        "]",
        ",1",
        f",{VALID_BODY}",
        f"],[{VALID_BODY}",
        ',"seal"]',
        " x",
    ]
    responses_df = create_responses_df(
        spark, *(make_poll_response(0, "a", VALID_BODY + suffix) for suffix in suffixes)
    )
    assert polling.extract_power_metrics(responses_df).count() == 0
    assert polling.poll_failures(responses_df).count() == len(suffixes)
