"""Tests for deriving poll targets from inventory documents. Malformed inputs are synthetic."""

from __future__ import annotations

import json

from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    NEXT_DAY,
    make_device_body,
    make_server_entry,
    make_lookup_file,
    make_server_page,
)
from wattledger.operators import discovery
from wattledger.plans import collection


def test_server_entries_are_filtered_and_classified_independently(estate_of):
    entries = [
        make_server_entry("metal"),
        make_server_entry("metal"),
        make_server_entry(" guest ", "Virtual"),
        make_server_entry("blade", "physical"),
        make_server_entry("retired", state="Demised"),
        make_server_entry("lower", state="demised"),
        make_server_entry("stateless", lifeCycleState=None),
        make_server_entry("nameless-state", lifeCycleState={}),
        make_server_entry("text-type", type="Physical"),
        make_server_entry("nameless-type", type={}),
        make_server_entry(None),
        make_server_entry(17),
        {"Hostname": "capital", "type": {}, "lifeCycleState": {}},
        "text",
        None,
    ]
    records_df = discovery.extract_server_records(
        collection.load_server_pages(
            estate_of(landed_files=[make_server_page("0", entries)])
        )
    )
    assert_rows_equal(
        records_df.drop("period", "search"),
        [
            ("metal", "Physical", "Live"),
            ("metal", "Physical", "Live"),
            (" guest ", "Virtual", "Live"),
            ("blade", "unknown", "Live"),
            ("lower", "Physical", "demised"),
            ("nameless-state", "Physical", None),
            ("nameless-type", "unknown", "Live"),
        ],
    )


def test_malformed_pages_are_skipped_and_empty_page_does_not_end_pagination(estate_of):
    valid_json = json.dumps([make_server_entry("lost"), make_server_entry("too")])
    malformed_bodies = [
        None,
        "",
        valid_json[:-20],
        valid_json + "]",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
        "{}",
    ]
    malformed_files = [
        make_server_page(f"broken-{index}", body)
        for index, body in enumerate(malformed_bodies)
    ]
    estate = estate_of(
        landed_files=[
            *malformed_files,
            make_server_page("1", []),
            make_server_page("2", [make_server_entry("kept")]),
        ]
    )
    pages_df = collection.load_server_pages(estate)
    assert_rows_equal(
        discovery.extract_server_records(pages_df).select("hostname"), [("kept",)]
    )
    problems_df = discovery.inventory_problems(
        pages_df, collection.load_device_lookups(estate)
    )
    assert_rows_equal(
        problems_df,
        [(DAY, path, None, "unreadable_page") for path, *_ in malformed_files],
    )


def test_vm_services_are_serialised_as_compact_json_in_source_order(estate_of):
    services = [
        {"tier": 2, "name": 'a "b" \\ c/d é \U0001f5a5'},
        {"name": None},
        {"name": None},
    ]
    entries = [
        make_server_entry("full", "Virtual", services=services),
        make_server_entry("empty", "Virtual", services=[]),
        make_server_entry("text", "Virtual", services="[]"),
        make_server_entry("absent", "Virtual"),
        make_server_entry("metal", services=services),
    ]
    estate = estate_of(
        landed_files=[make_server_page("0", json.dumps(entries, indent=2))]
    )
    compact_json = json.dumps(services, separators=(",", ":"), ensure_ascii=False)
    assert_rows_equal(
        discovery.vm_services(collection.load_server_pages(estate)),
        [
            (DAY, "full", compact_json),
            (DAY, "empty", "[]"),
            (DAY, "text", None),
            (DAY, "absent", None),
        ],
    )


def test_device_record_uses_first_device_of_latest_lookup(estate_of):
    two_device_body = (
        make_device_body("first")[:-1] + "," + make_device_body("second")[1:]
    )
    cases = {
        "named": (
            make_device_body("name", consoleIpAddress="192.0.2.1"),
            "name",
            "DELL",
            "R1",
        ),
        "numbered": (
            make_device_body("", consoleIpAddress="192.0.2.1"),
            "192.0.2.1",
            "DELL",
            "R1",
        ),
        "unreachable": (make_device_body(None), None, "DELL", "R1"),
        "twins": (two_device_body, "first", "DELL", "R1"),
        "no-maker": (
            make_device_body("name", model={"name": "R1"}),
            "name",
            None,
            None,
        ),
        "nameless-maker": (make_device_body("name", ""), "name", None, "R1"),
        "empty": ("[]", None, None, None),
        "cut": (make_device_body("name")[:-2], None, None, None),
    }
    files = [make_lookup_file(host, body) for host, (body, *_) in cases.items()]
    retry_files = [
        make_lookup_file("retry", make_device_body("old")),
        make_lookup_file("retry", None, attempt=2),
    ]
    estate = estate_of(
        landed_files=[
            *files,
            *retry_files,
            make_lookup_file(None, make_device_body("name")),
        ]
    )
    assert_rows_equal(
        discovery.extract_device_records(collection.load_device_lookups(estate)).drop(
            "period"
        ),
        [
            ("retry", None, None, None),
            *((host, *expected) for host, (_, *expected) in cases.items()),
        ],
    )


def test_endpoint_resolution_requires_exact_vendor_match(estate_of):
    vendors = [
        "DELL",
        "DELL EMC",
        "DELLEMC",
        "HEWLETT PACKARD",
        "HEWLETT-PACKARD",
        "LENOVO",
    ]
    vendors += ["Dell", "LENOVO ", "ACME"]
    lookups = [
        make_lookup_file(vendor, make_device_body("c.invalid", vendor))
        for vendor in vendors
    ]
    estate = estate_of(
        landed_files=[
            make_server_page("0", [make_server_entry(vendor) for vendor in vendors]),
            *lookups,
        ]
    )
    paths = (
        ["Chassis/System.Embedded.1/Power"] * 3
        + ["chassis/1/power"] * 2
        + ["Chassis/1/Power"]
    )
    assert_rows_equal(
        collection.poll_targets(estate).select("vendor", "url"),
        [
            (vendor, f"https://c.invalid/redfish/v1/{path}")
            for vendor, path in zip(vendors, paths)
        ],
    )
    custom_endpoints_df = discovery.resolve_endpoints(
        collection.build_host_consoles(estate), {"ACME": "/power"}
    )
    assert_rows_equal(custom_endpoints_df.select("url"), [("https://c.invalid/power",)])


def test_poll_targets_are_deduplicated_per_day_and_not_carried_forward(estate_of):
    files = [
        make_server_page(
            "0",
            [
                make_server_entry("a"),
                make_server_entry("a"),
                make_server_entry("never-looked-up"),
            ],
        ),
        make_server_page("0", [make_server_entry("a", state="Demised")], NEXT_DAY),
        *(
            make_lookup_file("a", make_device_body("a.invalid"), day)
            for day in (DAY, NEXT_DAY)
        ),
    ]
    targets_df = collection.poll_targets(estate_of(landed_files=files))
    assert_rows_equal(targets_df.select("period", "hostname"), [(DAY, "a")])
