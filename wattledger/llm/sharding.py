"""Sharding by balanced label propagation (Ugander and Backstrom, 2013) on DataFrames.

Linked documents start in random shards. In each iteration, a document proposes a move to the shard
containing most of its neighbours, and moves are accepted up to a quota for each pair of shards.
Every iteration reduces the edge cut. Unlinked documents then fill the remaining capacity.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from wattledger.llm.columns import row_as_struct
from wattledger.operators.relational import (
    lookup_join,
    null_safe_lookup_join,
    anti_join,
    with_prefix_sum,
)
from wattledger.session import materialise, materialised

# Number of buckets used to compute the global prefix sum over unassigned documents.
RANGE_BUCKETS = 8192


def shard_documents(
    documents: DataFrame,
    links: DataFrame,
    size: Column,
    shards: int = 16,
    steps: int = 20,
    slack: float = 0.02,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous 0-based index within the shard.

    `links` has two columns of `doc_id` values. Total `size` per shard is balanced to within about
    one document; with a size of 1, row counts differ by at most one. During label propagation,
    which runs for at most `steps` iterations, a shard may exceed its target size by the fraction
    `slack`.

    A null or non-positive size is treated as 1. Rows with the same `doc_id`, including null, go to
    the same shard. Links are deduplicated, and links to null or unknown ids are ignored. Ties are
    broken by a hash. Existing `shard` and `slot` columns are replaced, and all other columns are
    preserved. Empty input produces empty output.
    """
    sized_df = documents.select(
        "doc_id", greatest(size.cast("long"), lit(1)).alias("size"), row_as_struct()
    )
    nodes = sized_df.groupBy("doc_id").agg(F.sum("size").alias("size"))
    assigned_df = _assign_shards(nodes, links, shards, steps, slack)
    numbered_df = with_prefix_sum(
        null_safe_lookup_join(sized_df, assigned_df, ["doc_id"]),
        lit(1),
        key=["doc_id"],
        by=["shard"],
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("total_before"))
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def build_group_links(documents: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the minimum `doc_id` in its non-null group, avoiding all-pairs links."""
    members_df = documents.select("doc_id", col(group_col).alias("group"))
    hubs_df = (
        members_df.groupBy("group")
        .agg(F.min("doc_id").alias("hub"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return (
        lookup_join(members_df, hubs_df, ["group"], "inner")
        .filter("doc_id != hub")
        .select("doc_id", "hub")
    )


@materialised
def _assign_shards(
    nodes: DataFrame, links: DataFrame, shards: int, steps: int, slack: float
) -> DataFrame:
    nodes = materialise(nodes)
    edges = materialise(_build_undirected_edges(links, nodes))
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_sizes = [
        total_size // shards + (shard < total_size % shards) for shard in range(shards)
    ]

    initial_shard = pmod(xxhash64("doc_id"), lit(shards)).cast("int")
    linked_df = lookup_join(
        nodes, edges.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    assigned_df = materialise(linked_df.withColumn("shard", initial_shard))
    for _ in range(steps):
        proposals_df = materialise(_propose_moves(assigned_df, edges))
        if proposals_df.isEmpty():
            break
        spare_capacities = [
            int(target * (1 + slack)) - load
            for target, load in _collect_shard_loads(assigned_df, target_sizes)
        ]
        moves_df = materialise(
            _apply_move_quotas(
                materialise(_drop_conflicting_moves(proposals_df, edges)),
                spare_capacities,
            )
        )
        if moves_df.isEmpty():
            break
        joined_df = assigned_df.join(moves_df, "doc_id", "left")
        assigned_df = materialise(
            joined_df.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            )
        )

    unlinked_df = materialise(anti_join(nodes, edges, ["doc_id"]))
    neighbour_counts_df = _count_neighbours_by_shard(assigned_df, edges).select(
        "doc_id", "size", "shard", "held"
    )
    return _rebalance_shards(
        materialise(
            _distribute_unassigned(
                materialise(neighbour_counts_df), unlinked_df, target_sizes
            )
        ),
        target_sizes,
    )


def _build_undirected_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    valid_links_df = links.toDF("doc_id", "neighbour").filter("doc_id != neighbour")
    for endpoint in valid_links_df.columns:
        valid_links_df = valid_links_df.join(
            nodes.select(col("doc_id").alias(endpoint)), endpoint, "left_semi"
        )
    both_directions = stack(lit(2), "doc_id", "neighbour", "neighbour", "doc_id")
    return valid_links_df.select(
        both_directions.alias("doc_id", "neighbour")
    ).distinct()


def _count_neighbours_by_shard(assigned_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each document's neighbours in its current shard (`held`) and in its `best` shard."""
    neighbour_shards_df = assigned_df.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    counts_df = (
        edges.join(neighbour_shards_df, "neighbour").groupBy("doc_id", "target").count()
    )
    same_shard_count = when(col("target") == col("shard"), col("count")).otherwise(0)
    return (
        counts_df.join(assigned_df, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(same_shard_count).alias("held"),
            F.max(struct("count", xxhash64("doc_id", "target"), "target")).alias(
                "best"
            ),
        )
    )


def _propose_moves(assigned_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return documents that would `gain` co-located neighbours by moving to a `target` shard."""
    gain = (col("best.count") - col("held")).alias("gain")
    neighbour_counts_df = _count_neighbours_by_shard(assigned_df, edges)
    return neighbour_counts_df.select(
        "doc_id", "size", "shard", "best.target", gain
    ).filter("gain > 0")


def _drop_conflicting_moves(proposals_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-priority move when a document targets a shard that its neighbour is leaving."""
    priority = struct("gain", xxhash64("doc_id"), "doc_id").alias("claim")
    prioritised_df = proposals_df.select("doc_id", struct("shard", "target", priority))
    deferred_df = (
        edges.join(prioritised_df.toDF("doc_id", "mine"), "doc_id")
        .join(prioritised_df.toDF("neighbour", "theirs"), "neighbour")
        .filter("mine.target = theirs.shard OR theirs.target = mine.shard")
        .filter("mine.claim < theirs.claim")
    )
    return anti_join(proposals_df, deferred_df, ["doc_id"])


def _apply_move_quotas(
    proposals_df: DataFrame, spare_capacities: list[int]
) -> DataFrame:
    """Return the moves that fit within their quota, prioritising the largest gains.

    Two shards may swap equal amounts. Any further inflow is limited by the target's spare capacity.
    """
    move_keys = ["shard", "target"]
    pair_window = Window.partitionBy(least(*move_keys), greatest(*move_keys))
    inflow_window = Window.partitionBy("target").orderBy(desc("gain"), "shard")
    spare_capacity = get(lit(spare_capacities), col("target"))
    remaining_capacity = greatest(
        spare_capacity - F.sum("excess").over(inflow_window) + col("excess"), lit(0)
    )
    quotas_df = (
        proposals_df.groupBy(*move_keys)
        .agg(F.sum("size").alias("flow"), F.sum("gain").alias("gain"))
        .withColumn(
            "swapped", least("flow", F.sum("flow").over(pair_window) - col("flow"))
        )
        .withColumn("excess", col("flow") - col("swapped"))
        .select(*move_keys, (col("swapped") + remaining_capacity).alias("quota"))
    )
    eligible_df = proposals_df.join(quotas_df, move_keys).filter("size <= quota")
    cumulative_df = with_prefix_sum(
        eligible_df,
        col("size"),
        key=["doc_id"],
        by=move_keys,
        tiers=[-_log2_bucket("gain")],
    )
    return cumulative_df.filter("total_before + size <= quota").select(
        "doc_id", "target"
    )


def _distribute_unassigned(
    assigned_df: DataFrame, unassigned_df: DataFrame, target_sizes: list[int]
) -> DataFrame:
    """Distribute unassigned documents in proportion to each shard's remaining capacity."""
    loads = _collect_shard_loads(assigned_df, target_sizes)
    end_offsets = list(accumulate(max(target - load, 0) for target, load in loads))
    scale = sum(target - load for target, load in loads) / max(end_offsets[-1], 1)
    boundaries = lit([end * scale for end in end_offsets[:-1]]).cast("array<double>")
    midpoint = col("total_before") + col("size") / 2
    distributed_df = with_prefix_sum(
        unassigned_df, col("size"), key=["doc_id"], buckets=RANGE_BUCKETS
    ).select(
        "doc_id",
        "size",
        F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)).alias(
            "shard"
        ),
        lit(0).alias("held"),
    )
    return assigned_df.unionByName(distributed_df)


def _rebalance_shards(assigned_df: DataFrame, target_sizes: list[int]) -> DataFrame:
    """Redistribute each shard's surplus, evicting by fewest co-located neighbours, then least size."""
    surpluses = lit(
        [
            load - target
            for target, load in _collect_shard_loads(assigned_df, target_sizes)
        ]
    )
    tiers = [_log2_bucket("held"), _log2_bucket("size")]
    cumulative_df = with_prefix_sum(
        assigned_df, col("size"), key=["doc_id"], by=["shard"], tiers=tiers
    )
    is_evicted = col("total_before") + col("size") <= get(surpluses, col("shard"))
    flagged_df = materialise(
        cumulative_df.select(*assigned_df.columns, is_evicted.alias("leaves"))
    )
    retained_df = flagged_df.filter("NOT leaves").drop("leaves")
    return _distribute_unassigned(
        retained_df, flagged_df.filter("leaves"), target_sizes
    ).select("doc_id", "shard")


def _collect_shard_loads(
    assigned_df: DataFrame, target_sizes: list[int]
) -> list[tuple[int, int]]:
    """Return a (target size, current size) pair for each shard."""
    loads = dict(assigned_df.groupBy("shard").agg(F.sum("size")).collect())
    return [(target, loads.get(shard, 0)) for shard, target in enumerate(target_sizes)]


def _log2_bucket(col_name: str) -> Column:
    return floor(log2(col(col_name) + 1))
