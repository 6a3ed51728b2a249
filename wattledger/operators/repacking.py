"""Consolidate VMs onto fewer hosts by pairwise bin packing, using DataFrame operations.

In each step, the active hosts of a pool are paired and the smaller (source) migrates as many VMs as
fit to the larger (target). Either the source is then empty or the target is full, and only the
other host stays active. A round therefore takes O(log n) steps for a pool of n hosts, and each step
considers only two hosts at a time. Rounds repeat with new pairings until one empties no host in
the pool.

Each host is a single row holding an array of its VMs and stays in one partition for a whole round.
A round thus costs one shuffle of the pools that have not converged, however many steps the largest
one takes. Only pools too large for one task have their active hosts reshuffled at every step.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    inline_outer,
    lead,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.functions.arithmetic import array_sum, exceeds_limit, coalesce_zero
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join, with_prefix_sum
from wattledger.session import materialise, materialised

# VMs migrate only within their own cluster and site.
POOL_KEY = ["period", "datacenter", "clustername"]

# Maps each VM resource demand column to the corresponding host limit column.
DEMAND_TO_LIMIT_COLUMNS = {"core_demand": "core_limit", "memory_demand": "memory_limit"}

HOSTS_PER_TASK = 4096

# Hosts are hashed into this many buckets, so that as many tasks can sort a large pool in parallel.
NUM_PAIRING_BUCKETS = 512


@materialised
def repack(
    hosts: DataFrame, demands: DataFrame, hosts_per_task: int = HOSTS_PER_TASK
) -> DataFrame:
    """Repack each day's VMs on `hosts` and return them with their pool, demands and `target_host`.

    No input host may exceed its limits. Pools with more than `hosts_per_task` hosts are spread
    across several tasks, which does not affect the result.
    """
    pool_sizes = materialise(
        hosts.groupBy(*POOL_KEY).agg(F.count("*").alias("pool_size"))
    )
    (max_pool_size,) = pool_sizes.agg(coalesce_zero(F.max("pool_size"))).first()
    pool_size = col("pool_size")
    is_large = coalesce_zero(pool_size) > hosts_per_task
    needs_next_round = (pool_size > 1) & (pool_size < col("entered"))

    candidates = _with_vms(hosts, demands).join(
        broadcast(pool_sizes.filter(is_large)), POOL_KEY, "left"
    )
    first_seed, converged_dfs = 0, []
    while True:
        seeds = range(first_seed, first_seed + _count_pairing_steps(max_pool_size))
        repacked = _repack_within_partitions(
            candidates.filter(~is_large), seeds[: _count_pairing_steps(hosts_per_task)]
        )
        if max_pool_size > hosts_per_task:
            repacked = repacked.unionByName(
                _repack_across_partitions(candidates.filter(is_large), seeds)
            )
        occupied_hosts = materialise(repacked.filter(size("host.vms") > 0))
        converged_dfs.append(occupied_hosts.filter(~needs_next_round))
        max_initial_size, max_pool_size = occupied_hosts.agg(
            F.max("entered"), F.max(when(needs_next_round, pool_size))
        ).first()
        if max_pool_size is None:
            return _revert_unnecessary_migrations(
                reduce(DataFrame.unionByName, converged_dfs)
            )
        candidates = occupied_hosts.filter(needs_next_round)
        first_seed += _count_pairing_steps(max_initial_size) + 1


def _count_pairing_steps(host_count: int) -> int:
    """Return the number of pairing steps needed to reduce `host_count` active hosts to one."""
    return max(host_count - 1, 0).bit_length()


def _with_vms(hosts: DataFrame, demands: DataFrame) -> DataFrame:
    """Build a `host` struct of name, limits and `vms` array for each host that has VMs."""
    vm = struct("servername", "vm_name", *DEMAND_TO_LIMIT_COLUMNS)
    host = struct(
        col("servername").alias("target_host"), *DEMAND_TO_LIMIT_COLUMNS.values(), "vms"
    )
    hosts = hosts.select(*POOL_KEY, "servername", *DEMAND_TO_LIMIT_COLUMNS.values())
    return (
        demands.join(hosts, SERVER_DAY_KEY)
        .groupBy(*hosts.columns)
        .agg(collect_list(vm).alias("vms"))
        .select(*POOL_KEY, host.alias("host"))
    )


def _has_pool_key() -> Column:
    return col("datacenter").isNotNull() & col("clustername").isNotNull()


def _count_pool_hosts() -> dict[str, Column]:
    """Count a pool's hosts at the start of a round (`entered`) and still with VMs (`pool_size`)."""
    return {
        "entered": count_if(_has_pool_key()),
        "pool_size": count_if(_has_pool_key() & (size("host.vms") > 0)),
    }


def _repack_within_partitions(candidates: DataFrame, seeds: range) -> DataFrame:
    """Run one round with a single shuffle and return the hosts with `_count_pool_hosts` columns."""
    hosts = (
        candidates.select(*POOL_KEY, "host")
        .repartition(*POOL_KEY)
        .withColumn("playing", _has_pool_key())
    )
    for seed in seeds:
        hosts = _migrate_vms(
            _pair_hosts(hosts.withColumns(_build_pairing_keys(seed)), among="playing")
        )
    pool_window = Window.partitionBy(*POOL_KEY)
    counts = (
        count.over(pool_window).alias(name)
        for name, count in _count_pool_hosts().items()
    )
    return hosts.select(*POOL_KEY, "host", *counts)


def _repack_across_partitions(candidates: DataFrame, seeds: range) -> DataFrame:
    """Run the same round with each pool spread across tasks. Inactive hosts skip later steps."""
    active_hosts = materialise(
        candidates.select(*POOL_KEY, "host", lit(True).alias("playing"))
    )
    inactive_dfs = []
    for seed in seeds:
        keyed = active_hosts.withColumns(_build_pairing_keys(seed))
        indexed = with_prefix_sum(
            keyed, lit(1), ["lot"], POOL_KEY, [col("urn")], buckets=1
        )
        paired = indexed.withColumn("pair", floor(col("total_before") / 2))
        repacked = materialise(_migrate_vms(_pair_hosts(paired, among="pair")))
        inactive_dfs.append(repacked.filter("NOT playing"))
        active_hosts = repacked.filter("playing")
    hosts = reduce(DataFrame.unionByName, inactive_dfs, active_hosts).drop("playing")
    counts = (count.alias(name) for name, count in _count_pool_hosts().items())
    return lookup_join(hosts, hosts.groupBy(*POOL_KEY).agg(*counts), POOL_KEY)


def _build_pairing_keys(seed: int) -> dict[str, Column]:
    host_hash = xxhash64(lit(seed), "host.target_host")
    return {
        "urn": pmod(xxhash64(host_hash), lit(NUM_PAIRING_BUCKETS)),
        "lot": host_hash,
    }


def _load(host: Column, demand: str) -> Column:
    return array_sum(array_compact(host["vms"][demand]))


def _pair_hosts(hosts: DataFrame, among: str) -> DataFrame:
    """Pair active hosts in hash order, giving one row per source (`giver`) and target (`taker`).

    Unpaired and inactive hosts keep their own rows, with both columns null.
    """

    def with_sort_key(host: Column) -> Column:
        limits = (
            host[limit].alias(limit)
            for limit in reversed(DEMAND_TO_LIMIT_COLUMNS.values())
        )
        # Round so that floating-point summation order cannot break ties between equal loads.
        loads = (
            F.round(_load(host, demand), 9).alias(demand)
            for demand in reversed(DEMAND_TO_LIMIT_COLUMNS)
        )
        return struct(*limits, *loads, host.alias("host"))

    is_active = col("playing")
    next_host = col("rival")
    pair = col("both")
    window = Window.partitionBy(*POOL_KEY, among).orderBy("urn", "lot")
    window_columns = {
        "seat": row_number().over(window),
        "rival": lead("host").over(window),
    }
    sorted_pair = sort_array(transform(array("host", next_host), with_sort_key))
    return (
        hosts.withColumns(window_columns)
        .filter(~is_active | (col("seat") % 2 == 1))
        .withColumn("both", when(is_active & next_host.isNotNull(), sorted_pair))
        .select(
            *POOL_KEY, "host", "playing", pair[0].alias("giver"), pair[1].alias("taker")
        )
    )


def _migrate_vms(pairs: DataFrame) -> DataFrame:
    """Migrate VMs from each pair's source to its target, largest first, while they fit.

    Returns one row per `host`. The source stays active (`playing`) if it has VMs left; otherwise
    the target does.
    """
    source = col("giver")
    target = col("taker")
    candidate_vms = col("offers")
    queue = col("queue")
    moved_count = col("moved")

    def fits_target(demands: Column | Mapping[str, Column]) -> Column:
        over_limit = (
            exceeds_limit(target[d] + demands[d], target[limit])
            for d, limit in DEMAND_TO_LIMIT_COLUMNS.items()
        )
        return greatest(*over_limit).eqNullSafe(False)

    def with_fit_flag(vm: Column) -> Column:
        return struct(vm.alias("vm"), fits_target(vm).alias("fits_alone"))

    def accumulate_demand(acc: Column, vm: Column) -> Column:
        totals = {
            demand: acc[demand] + coalesce_zero(vm[demand])
            for demand in DEMAND_TO_LIMIT_COLUMNS
        }
        updated = totals | {"moved": acc["moved"] + fits_target(totals).cast("int")}
        return struct(*(value.alias(name) for name, value in updated.items()))

    def build_host_row(pair_member: Column, vms: Column, is_active: Column) -> Column:
        host = pair_member["host"].withField("vms", vms)
        return struct(host.alias("host"), is_active.alias("playing"))

    eligible_vms = F.filter(candidate_vms, lambda candidate: candidate["fits_alone"])[
        "vm"
    ]
    oversized_vms = F.filter(candidate_vms, lambda candidate: ~candidate["fits_alone"])[
        "vm"
    ]
    initial_acc = struct(
        *(lit(0.0).alias(demand) for demand in DEMAND_TO_LIMIT_COLUMNS),
        lit(0).alias("moved"),
    )
    source_vms = concat(oversized_vms, F.slice(queue, moved_count + 1, size(queue)))
    target_vms = concat(target["host"]["vms"], F.slice(queue, 1, moved_count))
    is_source_empty = moved_count == size(candidate_vms)
    paired_rows = array(
        build_host_row(source, source_vms, ~is_source_empty),
        build_host_row(target, target_vms, is_source_empty),
    )
    unpaired_rows = array(struct("host", "playing"))
    return (
        pairs.withColumn("offers", transform(source["host"]["vms"], with_fit_flag))
        .withColumn("queue", array_sort(eligible_vms, _compare_vms_by_size_desc))
        .withColumn("moved", aggregate(queue, initial_acc, accumulate_demand)["moved"])
        .select(
            *POOL_KEY,
            inline_outer(when(source.isNull(), unpaired_rows).otherwise(paired_rows)),
        )
    )


def _compare_vms_by_size_desc(one: Column, other: Column) -> Column:
    """Compare two VMs by memory descending, then cores descending, then name ascending."""

    def sort_key(size_vm: Column, name_vm: Column) -> Column:
        sizes = (
            size_vm[demand].alias(demand)
            for demand in reversed(DEMAND_TO_LIMIT_COLUMNS)
        )
        return struct(*sizes, name_vm["vm_name"].alias("vm_name"))

    left_key = sort_key(other, one)
    right_key = sort_key(one, other)
    return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)


def _revert_unnecessary_migrations(hosts: DataFrame) -> DataFrame:
    """Move VMs back to their original host if it stays in use and can fit all that left it."""
    vms = hosts.select(*POOL_KEY, "host.target_host", inline("host.vms"))
    host_loads = hosts.select(
        "period",
        col("host.target_host").alias("servername"),
        *(f"host.{limit}" for limit in DEMAND_TO_LIMIT_COLUMNS.values()),
        *(
            _load(col("host"), demand).alias(f"held_{demand}")
            for demand in DEMAND_TO_LIMIT_COLUMNS
        ),
    )
    original_host_window = Window.partitionBy(*SERVER_DAY_KEY)
    loads = {
        d: col(f"held_{d}") + coalesce_zero(F.sum(d).over(original_host_window))
        for d in DEMAND_TO_LIMIT_COLUMNS
    }
    is_overloaded = greatest(
        *(
            exceeds_limit(loads[d], col(limit))
            for d, limit in DEMAND_TO_LIMIT_COLUMNS.items()
        )
    )
    original_host = col("servername")
    target_host = col("target_host")
    return (
        vms.filter(target_host != original_host)
        .join(host_loads, SERVER_DAY_KEY, "left")
        .withColumn(
            "target_host", when(~is_overloaded, original_host).otherwise(target_host)
        )
        .select(*vms.columns)
        .unionByName(vms.filter(target_host == original_host))
    )
