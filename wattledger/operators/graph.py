"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wattledger.session import materialise, materialised


@materialised
def connected_components(links: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` linked to another in a two-column edge list.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node picks the node with the lowest hash among itself and its neighbours as
    its leader, and the leaders become the nodes of a smaller graph. The iteration count is
    logarithmic in the graph size, even for a single long chain, and no iteration has to collect a
    whole component into one partition.
    """
    leader_mappings = []
    edges = materialise(_normalise_edges(links))
    while not edges.isEmpty():
        leaders = materialise(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in ("low", "high"):
            edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
        edges = materialise(_normalise_edges(edges.select("low_leader", "high_leader")))

    labels = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _normalise_edges(links: DataFrame) -> DataFrame:
    endpoints = links.columns
    return (
        links.select(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
        .filter(col("low") < col("high"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    return (
        edges.withColumn("node", explode(array("low", "high")))
        .groupBy("node")
        .agg(
            F.min(least(build_sort_key("low"), build_sort_key("high")))["node"].alias(
                "leader"
            )
        )
    )
