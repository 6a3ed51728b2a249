"""Tests for connected components of hosts, VM repacking and consolidation plans."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

from tests.compare import assert_rows_equal
from tests.history import recorded
from tests.rough_estate import generate_dirty_tables
from tests.samples import DAY, MONTH, create_df, make_server
from wattledger.operators import consolidation, graph, repacking
from wattledger.plans import attribution
from wattledger.plans.consolidation import build_consolidation_plan, build_host_headroom

HOSTS_SCHEMA = """
    period date, datacenter string, clustername string, servername string, core_limit double,
    memory_limit double"""
DEMANDS_SCHEMA = "period date, servername string, vm_name string, core_demand double, memory_demand double"


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1000)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [(f"x{rng.randrange(200)}", f"y{rng.randrange(200)}") for _ in range(200)]
    reachable = {node: frozenset([node]) for edge in edges for node in edge}
    for left, right in edges:
        merged = reachable[left] | reachable[right]
        reachable.update(dict.fromkeys(merged, merged))

    degenerate_edges = [
        ("hub", "hub"),
        ("loner", "loner"),
        ("spoke0", "hub"),
        ("hub", None),
    ]
    components = defaultdict(list)
    labels_df = graph.connected_components(
        create_df(spark, "a string, b string", edges + degenerate_edges)
    )
    for node, component in labels_df.collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, set(reachable.values()))
    )


def run_repacking(
    spark, pools: dict[str, list[list[tuple]]]
) -> dict[str, dict[str, list[tuple]]]:
    """Repack with core and memory limits of 20 and return the VM sizes by pool and target host."""
    hosts = [
        (pool, f"{pool}/{n}", sizes)
        for pool in pools
        for n, sizes in enumerate(pools[pool])
    ]
    vm_sizes = {
        f"{host}/{n}": size for _, host, sizes in hosts for n, size in enumerate(sizes)
    }
    placements = repacking.repack(
        create_df(
            spark,
            HOSTS_SCHEMA,
            [(DAY, "north", pool, host, 20, 20) for pool, host, _ in hosts],
        ),
        create_df(
            spark,
            DEMANDS_SCHEMA,
            [(DAY, vm.rpartition("/")[0], vm, *vm_sizes[vm]) for vm in vm_sizes],
        ),
    ).collect()
    assert sorted(placement.vm_name for placement in placements) == sorted(vm_sizes)
    packed = defaultdict(lambda: defaultdict(list))
    for placement in placements:
        pool = placement.vm_name.partition("/")[0]
        assert placement.target_host.startswith(f"{pool}/")
        packed[pool][placement.target_host].append(vm_sizes[placement.vm_name])
    return packed


def fits_on_host(sizes: list[tuple]) -> bool:
    return all(sum(demands) <= 20 for demands in zip(*sizes))


def brute_force_min_hosts(sizes: list[tuple]) -> int:
    """Return the minimum number of hosts needed, by trying every VM-to-host assignment."""
    for host_count in range(1, len(sizes) + 1):
        for assignment in product(range(host_count), repeat=len(sizes)):
            if all(
                fits_on_host([s for s, h in zip(sizes, assignment) if h == host])
                for host in range(host_count)
            ):
                return host_count
    return 0


def test_repacking_is_near_optimal_for_small_and_large_pools(spark):
    rng = Random(3)

    def generate_vm_sizes() -> list[tuple]:
        return [
            (rng.randint(1, 10), rng.randint(1, 10)) for _ in range(rng.randint(1, 2))
        ]

    small_pools = {
        f"small{i}": [generate_vm_sizes() for _ in range(4)] for i in range(100)
    }
    large_pools = {
        "light": [[(0.03, 0.03)]] * 640,
        "crowded": [[(0.01, 0.01)] * 501, [(10, 10)]],
    }
    packed = run_repacking(spark, small_pools | large_pools)
    assert all(
        fits_on_host(sizes) for hosts in packed.values() for sizes in hosts.values()
    )
    assert len(packed["light"]) == 1 and list(packed["crowded"]) == ["crowded/1"]
    max_freed_hosts = sum(
        4 - brute_force_min_hosts(sum(hosts, [])) for hosts in small_pools.values()
    )
    assert sum(4 - len(packed[pool]) for pool in small_pools) >= 0.9 * max_freed_hosts


def test_finished_pool_is_not_reshuffled_while_larger_pool_is_repacked(spark):
    pools = {"slow": [[(0.1, 0.1)]] * 16, "quick": [[(0.001, 0.001)] * 5000, [(1, 1)]]}
    with recorded(spark) as history:
        packed = run_repacking(spark, pools)
    assert len(packed["slow"]) == 1 and list(packed["quick"]) == ["quick/0"]
    assert sum(history.shuffled_rows) < 3 * 5000


def test_additional_merge_rounds_add_no_shuffles(spark):
    with recorded(spark) as history:
        packed = run_repacking(spark, {"deep": [[(0.01, 0.01)] * 4] * 256})
    assert len(packed["deep"]) == 1
    # Across all eight rounds, each VM is shuffled once to group it with its host and once to
    # check whether it can return to its original host.
    assert sum(history.shuffled_rows) < 2 * (4 * 256 + 256)


def test_repacking_gives_same_result_in_one_task_or_several(spark):
    rng = Random(4)
    pool_hosts = [
        (f"p{size}", f"p{size}/{n}") for size in (1, 2, 3, 7, 8) for n in range(size)
    ]
    hosts_df = create_df(
        spark,
        HOSTS_SCHEMA,
        [(DAY, "north", *pool_host, 20, 20) for pool_host in pool_hosts],
    )
    demands = [
        (DAY, host, f"{host}/{n}", rng.randint(1, 6), rng.randint(1, 6))
        for _, host in pool_hosts
        for n in range(3)
    ]
    single_task_rows, multi_task_rows = (
        sorted(
            repacking.repack(
                hosts_df, create_df(spark, DEMANDS_SCHEMA, demands), hosts_per_task
            ).collect()
        )
        for hosts_per_task in (8, 2)
    )
    assert single_task_rows == multi_task_rows and len(multi_task_rows) == len(demands)
    assert any(
        vm.target_host != vm.servername
        for vm in multi_task_rows
        if vm.clustername == "p7"
    )


def test_each_lock_condition_locks_the_host(estate_of):
    vm_memory_by_host = {
        "fits": 8,
        "over": 8.1,
        "vague": -1,
        "unsized": 1,
        "working": 1,
        "supported": 1,
    }
    estate = estate_of(
        servers=[
            make_server(name, key=1 + (name == "unsized"))
            for name in [*vm_memory_by_host, "idle", "busy"]
        ],
        hardware_specs=[(1, 10, 10), (2, None, 10)],
        vms=[(DAY, host, f"on-{host}", 4) for host in vm_memory_by_host]
        + [(DAY, "idle", "on-fits", 64)],
        vm_specs=[(f"on-{host}", memory) for host, memory in vm_memory_by_host.items()],
        utilisation=[(MONTH, "on-fits", 50), (MONTH, "idle", 5), (MONTH, "busy", 6)],
        app_instances=[
            (DAY, "working", "wiki", 1, None),
            (DAY, "supported", "agent", 2, True),
        ],
    )
    unlocked_df = build_host_headroom(estate).filter("NOT locked")
    assert_rows_equal(
        unlocked_df.select(
            "servername", "vm_count", "core_demand", "memory_demand", "memory_limit"
        ),
        [("fits", 1, 2, 8, 8), ("supported", 1, 2, 1, 8), ("idle", 0, 0, 0, 8)],
    )


def test_only_hosts_left_without_workloads_are_switched_off_and_save_idle_energy(
    estate_of,
):
    loads = {"c": [5, 40, 79], "busy": [95, 95, 95], "idle": [0, 5]}
    hosts = {
        f"{pool}{n}": (pool, load)
        for pool in loads
        for n, load in enumerate(loads[pool])
    }
    estate = estate_of(
        servers=[
            make_server(name, cluster=pool, key=1) for name, (pool, _) in hosts.items()
        ],
        hardware_specs=[(1, 16, 100)],
        vms=[(DAY, f"c{i}", f"v{i}", 4) for i in range(3)],
        vm_specs=[("v0", 10), ("v1", 40), ("v2", 75)],
        utilisation=[
            (MONTH, "v0", 50),
            *((MONTH, h, load) for h, (_, load) in hosts.items()),
        ],
        meters=[(DAY, "north", 0.5, 1)],
        factors=[("Norland", 0.5, 0)],
    )
    plan_df = build_consolidation_plan(estate)
    changes_df = plan_df.filter("action IN ('switch_off', 'move')")
    assert_rows_equal(
        changes_df.select("servername", "vm_name", "target_host"),
        [("c0", None, None), ("c0", "v0", "c1"), ("idle1", None, None)],
    )
    assert_rows_equal(
        consolidation.consolidation_savings(plan_df).filter("clustername = 'c'"),
        [
            (
                DAY,
                "north",
                "c",
                3,
                2,
                3,
                1,
                0.024 * (0.3 + 0.56 + 0.82),
                0.0072,
                0.0108,
                0.0054,
                0,
            )
        ],
    )


def test_savings_do_not_reshuffle_single_host_cluster_during_other_clusters_rounds(
    spark, estate_of
):
    host_by_vm = {f"v{n}": f"h{n}" for n in range(16)} | {
        f"w{n}": "lone" for n in range(5000)
    }
    estate = estate_of(
        servers=[
            make_server(host, cluster=host[0], key=1)
            for host in set(host_by_vm.values())
        ],
        hardware_specs=[(1, 10_000, 10_000)],
        vms=[(DAY, host, name, 1) for name, host in host_by_vm.items()],
        vm_specs=[(name, 1) for name in host_by_vm],
        utilisation=[(MONTH, "v0", 50)],
    )
    with recorded(spark) as history:
        savings_df = consolidation.consolidation_savings(
            build_consolidation_plan(estate)
        )
        assert_rows_equal(
            savings_df.select(
                "clustername", "hosts_before", "hosts_after", "vm_count", "moved_vms"
            ),
            [("h", 16, 1, 16, 15), ("l", 1, 1, 5000, 0)],
        )
    assert sum(history.shuffled_rows) < 5 * len(host_by_vm)


def test_consolidation_plan_is_complete_and_feasible_on_dirty_data(estate_of):
    rng, tables = Random(2), generate_dirty_tables(9)
    for host in (f"extra{i}" for i in range(30)):
        vm_names = [f"{host}-{n}" for n in range(rng.randrange(5))]
        tables["servers"].append(
            make_server(host, cluster="c1", key=rng.randrange(1, 9))
        )
        tables["utilisation"].append((MONTH, host, rng.randrange(60)))
        tables["vms"] += [(DAY, host, name, 2) for name in vm_names]
        tables["vm_specs"] += [(name, rng.choice([4, 16, 32])) for name in vm_names]
    estate = estate_of(**tables)
    rows = build_consolidation_plan(estate).collect()
    hosts = {(row.period, row.servername): row for row in rows if row.vm_name is None}

    clustered_hosts_df = attribution.rated_hosts(estate).dropna(subset="clustername")
    (vm_count,) = (
        build_host_headroom(estate)
        .dropna(subset="clustername")
        .groupBy()
        .sum("vm_count")
        .first()
    )
    assert (len(hosts), len(rows) - len(hosts)) == (
        clustered_hosts_df.count(),
        vm_count,
    )

    vms_by_target_host = defaultdict(list)
    for vm in rows:
        if vm.vm_name is not None:
            vms_by_target_host[hosts[vm.period, vm.target_host]].append(vm)
    assert any(vm.action == "move" for vm in rows)
    assert {row.action for row in rows if row.locked} == {"keep", "stay"}
    for host, vms in vms_by_target_host.items():
        assert host.action == "keep"
        assert all((vm.datacenter, vm.clustername) == host[1:3] for vm in vms)
        if any(vm.action == "move" for vm in vms):
            assert not host.locked
            for demand_col, limit_col in repacking.DEMAND_TO_LIMIT_COLUMNS.items():
                assert sum(vm[demand_col] for vm in vms) <= host[limit_col] + 1e-6
