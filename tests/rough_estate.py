"""Generate a small synthetic estate with dirty data: nulls, duplicates, conflicts and invalid values.

Values are drawn from short lists so that ties, step boundary values and duplicate keys are common.
The date range crosses both a month boundary and a week boundary.
"""

from __future__ import annotations

import json
from datetime import date
from random import Random

from tests.samples import (
    CSV_HEADER,
    timestamp_at,
    make_csv_line,
    offset_day,
    make_device_body,
    make_server_entry,
    make_lookup_file,
    make_server_page,
    make_power_body,
    make_power_file,
    make_reading,
    make_poll_response,
)
from wattledger.operators.emissions import MARKET_SOURCES

DAYS = [offset_day(offset) for offset in range(16)]
METERED_DAYS = [offset_day(offset) for offset in range(-14, 15)]
HOSTS = [*(f"h{i}" for i in range(9)), "H1", "hé", "h\U0001f5a5", "h～"]
VMS = [*(f"v{i}" for i in range(16)), "h2"]
SITES = ["north", "north", "south", "south", "east", "North", None]
TYPES = ["compute", "compute", "compute", "storage", "network", None]
COUNTRIES = ["Norland", "Norland", "Sürland", "Atlantis", None]
APPLICATIONS = [
    "billing",
    "search",
    "Search",
    "search ",
    "wiki",
    "hypervisor",
    "",
    None,
]
CPU_LOADS = [None, -1, 0, 2, 5, 5.25, 15, 30, 47.5, 65, 80, 95, 100, 100.5]
WATTS = [None, -1, 0, 65535, *range(200, 700, 25)]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    feeds = _generate_snapshots(rng) | _generate_time_series(rng)
    for rows in feeds.values():
        rows += rng.choices(rows, k=len(rows) // 10 + 1)
        rng.shuffle(rows)
    other_tables = _generate_reference_tables(rng) | {
        "landed_files": _generate_landed_files(rng)
    }
    return feeds | other_tables | _generate_hypervisor_tables(rng)


def _generate_snapshots(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_daily_rows(keys: list, row_factory) -> list[tuple]:
        baseline_rows = {key: row_factory(key) for key in [*keys, None]}
        return [
            (day, *(row if rng.random() < 0.8 else row_factory(key)))
            for day in DAYS
            for key, row in baseline_rows.items()
            for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 2]))
        ]

    def generate_server(name: str | None) -> tuple:
        type_and_location = choice(TYPES), choice(SITES), choice(COUNTRIES)
        hardware = choice([None, 0, 600, 800, 800, 1000]), choice([None, *range(1, 12)])
        return (
            choice([None, None, "c1", "c2", "c3", "h0"]),
            name,
            *type_and_location,
            *hardware,
        )

    def generate_vm(name: str | None) -> tuple:
        return (
            choice([*HOSTS[:8], "ghost", None]),
            name,
            choice([None, -2, 0, 2, 2, 4, 8, 16]),
        )

    def generate_app_instance(instance_id: int | None) -> tuple:
        host = choice([*HOSTS, *VMS, "ghost", None])
        is_infrastructure = choice([True, False, False, None])
        return (
            host,
            choice(APPLICATIONS),
            choice([instance_id, instance_id, 1, None]),
            is_infrastructure,
        )

    def generate_meter_reading(site: str | None) -> tuple:
        return (
            site,
            choice([None, 0, 0.02, 0.03, 0.05]),
            choice([None, 0, 0.03, 0.05, 0.06, 0.08, 0.3]),
        )

    months = [date(2023, 4, 1), date(2024, 4, 1), date(2024, 4, 20), date(2024, 5, 1)]
    return {
        "servers": generate_daily_rows(HOSTS, generate_server),
        "vms": generate_daily_rows(VMS, generate_vm),
        "app_instances": generate_daily_rows(list(range(60)), generate_app_instance),
        "meters": [
            (day, *generate_meter_reading(site))
            for day in METERED_DAYS
            for site in [*SITES, "west"]
        ],
        "utilisation": [
            (choice(months), choice([*HOSTS, *VMS, None]), choice(CPU_LOADS))
            for _ in range(90)
        ],
        "factors": [
            ("Norland", 0.2, 0),
            ("Norland", 0.1, None),
            ("Sürland", 0, 0.4),
            (None, 1, 1),
        ],
    }


def _generate_time_series(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_minute(num_days: int = len(DAYS)) -> int:
        return 10 * rng.randrange(144 * num_days)

    def generate_reading() -> tuple:
        name = choice([*HOSTS[:4] * 9, "hé", " H2 ", "h3.invalid", "ghost", None])
        bounds = choice([None, 100, 100, 300]), choice([None, 600, 900, 900])
        return (
            timestamp_at(random_minute()),
            name,
            bounds[0],
            choice(WATTS),
            bounds[1],
            choice([None, 0, 5, *[20] * 9]),
        )

    def generate_poll_response() -> tuple:
        well_formed_bodies = [
            make_power_body(watts) for watts in (400, 412.9, -1.5, "350", "n/a", None)
        ]
        body = choice(
            [
                *well_formed_bodies * 2,
                well_formed_bodies[0][:-3],
                "<html>",
                "",
                None,
                "{}",
                '{"PowerControl": []}',
            ]
        )
        status = choice([*[200] * 12, 204, 302, 401, 404, 500, None])
        return make_poll_response(
            random_minute(2),
            choice(HOSTS[:6]),
            body,
            status,
            choice([None, "timed out"]),
        )

    machines = [*HOSTS[:4] * 3, *VMS[:6], None]
    return {
        "readings": [generate_reading() for _ in range(2500)]
        + [
            make_reading(random_minute(3), "h4", choice([*[300] * 40, 301]))
            for _ in range(250)
        ],
        "cpu_samples": [
            (timestamp_at(random_minute()), choice(machines), choice(CPU_LOADS))
            for _ in range(2500)
        ]
        + [
            (timestamp_at(random_minute()), "h5", choice([0, 2, 5])) for _ in range(300)
        ],
        "poll_responses": [generate_poll_response() for _ in range(600)],
    }


def _generate_reference_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_factor_candidate() -> tuple:
        source = choice(["regional", "regional", *MARKET_SOURCES, "hearsay", None])
        validity_range = choice([None, *DAYS[:6]]), choice([None, *DAYS[3:]])
        return (
            choice([None, 1, 2, 3]),
            source,
            choice([None, 0, 0.1, 0.3, 0.5]),
            *validity_range,
        )

    def generate_type_fractions() -> list[tuple]:
        return [
            (host_type, choice([None, 0, 0.1, 0.25, 0.25, 0.5])) for host_type in TYPES
        ]

    return {
        "hardware": [
            (
                key,
                "DELL",
                choice(["R1", "R1", "R2", None]),
                choice([None, 700, 900, 1200]),
            )
            for key in (*range(1, 10), 20, 21)
        ],
        "sites": [
            (
                "north",
                "Fjord",
                "Norland",
                generate_type_fractions(),
                [generate_factor_candidate() for _ in range(12)],
            ),
            (
                "south",
                None,
                "Sürland",
                generate_type_fractions(),
                [None, generate_factor_candidate(), generate_factor_candidate()],
            ),
            ("east", None, None, [], []),
            ("west", None, "Atlantis", None, None),
        ],
    }


def _generate_hypervisor_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_guest_sample() -> tuple:
        host = choice([*HOSTS[:2] * 4, "H1", None])
        guest = choice([*VMS[:5], "desktop", None])
        return timestamp_at(10 * rng.randrange(144 * 6)), host, guest, choice(CPU_LOADS)

    return {
        "hardware_specs": [
            (key, choice([None, 0, *[16, 64] * 4]), choice([None, *[64, 256] * 4]))
            for key in range(11)
        ],
        "vm_specs": [
            (name, choice([None, -1, 0, 999, *[4, 16] * 6])) for name in VMS[1:]
        ],
        "guest_samples": [
            sample
            for _ in range(900)
            for sample in [generate_guest_sample()] * choice([1, 1, 2])
        ],
    }


def _generate_landed_files(rng: Random) -> list[tuple]:
    choice = rng.choice

    def random_services() -> list | None:
        return choice(
            [
                None,
                [],
                *[[{"name": choice(APPLICATIONS), "tier": 1} for _ in range(3)]] * 4,
            ]
        )

    def random_state() -> str:
        return choice([*["Live"] * 6, "Demised", "demised"])

    def random_timestamp() -> str:
        valid_timestamp = f"{choice(DAYS)}T{rng.randrange(24):02}:15:00{choice(['', '.5', '.123456789'])}Z"
        return choice([*[valid_timestamp] * 9, "2024-02-30T00:00:00Z", "noon"])

    files = []
    for day in DAYS[:4]:
        physical_entries = [
            make_server_entry(
                host, choice([*["Physical"] * 9, "Blade"]), random_state()
            )
            for host in HOSTS
        ]
        virtual_entries = [
            make_server_entry(
                name, "Virtual", random_state(), services=random_services()
            )
            for name in VMS
        ]
        malformed_entries = [
            make_server_entry(None),
            make_server_entry("h7", type="Physical"),
            make_server_entry("h8", lifeCycleState={}),
            7,
        ]
        bodies = [
            physical_entries,
            physical_entries[:3] + malformed_entries,
            virtual_entries,
            virtual_entries[:2],
            [],
            None,
            '[{"hostname": "h',
        ]
        files += [make_server_page(str(i), body, day) for i, body in enumerate(bodies)]
        # Guarantee at least one valid poll target, regardless of the random values for other hosts.
        files.append(make_server_page("sure", [make_server_entry("h0")], day))
        files.append(make_lookup_file("h0", make_device_body("h0.invalid"), day))
        for host in HOSTS[1:]:
            vendor = choice(
                [*["DELL", "LENOVO", "HEWLETT-PACKARD"] * 3, "Dell", "", None]
            )
            well_formed_body = make_device_body(
                choice([*[f"{host}.invalid"] * 5, "", None]), vendor
            )
            for attempt in range(choice([0, 1, 1, 1, 1, 1, 2])):
                files.append(
                    make_lookup_file(
                        host,
                        choice([*[well_formed_body] * 12, "[]", "<html>"]),
                        day,
                        attempt,
                    )
                )
    for i in range(4):
        rows = [
            (random_timestamp(), choice([*HOSTS, ""]), choice([250, 400.5, "null"]))
            for _ in range(20)
        ]
        csv_lines = [
            choice(
                [*[make_csv_line(*row)] * 8, CSV_HEADER, make_csv_line(*row)[:30], ""]
            )
            for row in rows
        ]
        json_records = [
            dict(zip(("ts", "ServerName", "AverageConsumedWatts"), row)) for row in rows
        ]
        files.append(
            make_power_file(f"{i}.csv", choice(["\n", "\r\n"]).join(csv_lines))
        )
        files.append(
            make_power_file(
                f"{i}.json", json.dumps(json_records, indent=choice([None, 2]))
            )
        )
    return [
        *files,
        make_power_file("none.csv", None),
        make_power_file("cut.json", '[{"ts": "a"}, {'),
    ]
