"""An exact Jaccard self-join of word shingles that uses relations between sets (Wang et al., 2017).

Two similar sets must share one of their rarest shingles, so only those prefixes are indexed. Sets
that look alike are stored together in chunks of bounded size, and an index list has one block per
chunk. A probing set skips a whole block if the shingle comes too late in it, or in all the block's
sets, for enough overlap to remain. In the chunks that it does visit, its overlaps are derived from
those of the similar set before it, by reading only the lists of the shingles in which they differ.

Pairs never become rows: a task counts the links that it finds and emits just enough to span them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from wattledger.llm.batches import lengths_to_offsets, segment_ids, concat_ranges
from wattledger.llm.corpus_counts import SHUFFLE_CLEANUP_CONF
from wattledger.llm.shingles import LEVEL_SHIFT, build_shingle_sets
from wattledger.operators.graph import connected_components
from wattledger.operators.relational import lookup_join, with_prefix_sum
from wattledger.session import materialise, materialised, settings

CHUNK_KEYS = ["family", "part"]
TOKENS_PER_CHUNK = 1 << 20
PROBES_PER_LANE = 4096
ROWS_PER_BATCH = 1 << 16

# What a set counts for in a chunk besides its tokens, which bounds the sets in a chunk too.
TOKENS_PER_SET = 512


@materialised
def similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tokens_per_chunk: int = TOKENS_PER_CHUNK,
    probes_per_lane: int = PROBES_PER_LANE,
) -> DataFrame:
    """Per row, its `doc_id`, `n_shingles`, `component_id` and `n_links`.

    A row's set is the distinct runs of `width` words in its whole text, with A to Z in lower case;
    a shorter text is one shingle. Two rows are linked if their Jaccard similarity is `threshold` or
    more. `component_id` is the smallest `doc_id` that links lead to, the row's own included.

    A null or blank text has an empty set and no links. Repeated rows are linked like any copies,
    other columns are ignored, and no rows give no rows. The last two arguments bound what one task
    holds and never change the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    bar = Fraction(threshold).limit_denominator(10_000)
    sets = build_shingle_sets(documents, width, bar).withColumn(
        "node", monotonically_increasing_id()
    )
    with settings(documents.sparkSession, SHUFFLE_CLEANUP_CONF):
        sets = materialise(sets)

    candidates = sets.filter(col("digest").isNotNull())
    classes = materialise(_build_equivalence_classes(candidates, bar))
    heads = materialise(
        _assign_chunks(
            materialise(_compute_prefixes(candidates, classes, bar)), tokens_per_chunk
        )
    )
    errands = _route_sets(
        heads, materialise(_find_candidate_chunks(heads, bar)), probes_per_lane
    )
    found = materialise(
        errands.join(candidates.select("node", "shared"), "node")
        .repartition(*CHUNK_KEYS, "lane")
        .sortWithinPartitions(*CHUNK_KEYS, "lane", "probing", "kin", "size")
        .mapInArrow(
            lambda batches: _probe_chunks(batches, bar),
            "node long, other long, links long",
        )
    )
    return lookup_join(sets, _summarise_components(classes, found), ["digest"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Of each group of linked documents, the one with the smallest id, with all its columns.

    Rows stay or go by their `doc_id`, so those with one id share their fate. A null id stays.
    """
    copies = similar_documents(documents, width, threshold).filter(
        "doc_id != component_id"
    )
    return documents.join(copies, documents["doc_id"] == copies["doc_id"], "left_anti")


def _meets_threshold(overlap, size, other_size, bar: Fraction):
    """Whether sets reach the bar, for columns and arrays alike."""
    return overlap * bar.denominator >= (size + other_size - overlap) * bar.numerator


def _build_equivalence_classes(candidates: DataFrame, bar: Fraction) -> DataFrame:
    """One `node` for all rows with a digest, since no other row can tell them apart."""
    alike = _meets_threshold(
        F.size("shared").cast("long"), col("size"), col("size"), bar
    )
    return candidates.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        greatest(count_if(alike) - 1, lit(0)).alias("inner_links"),
    )


def _compute_prefixes(
    candidates: DataFrame, classes: DataFrame, bar: Fraction
) -> DataFrame:
    """Each class with the tokens of which any similar set must have one."""
    least_overlap = expr(f"(size * {bar.numerator} - 1) div {bar.denominator} + 1")
    prefix = F.slice("shared", 1, (F.size("shared") - least_overlap + 1).cast("int"))
    return candidates.select(
        "node",
        "size",
        F.size("shared").cast("long").alias("tokens"),
        prefix.alias("prefix"),
    ).join(classes.select("node", "copies"), "node")


def _assign_chunks(heads: DataFrame, tokens_per_chunk: int) -> DataFrame:
    """Add a `family` that near copies mostly have in common, and a bounded `part` of it."""
    level = shiftright(element_at("prefix", -1), LEVEL_SHIFT)
    commonest = F.filter(
        "prefix", lambda token: shiftright(token, LEVEL_SHIFT) == level
    )
    families = heads.withColumn("family", commonest[0])
    weight = col("tokens") + TOKENS_PER_SET
    queued = with_prefix_sum(families, weight, key=["node"], by=["family"])
    part = floor(col("total_before") / tokens_per_chunk)
    return queued.select(*heads.columns, "family", part.alias("part"))


def _find_candidate_chunks(heads: DataFrame, bar: Fraction) -> DataFrame:
    """For each set, the chunks that may hold a similar set that is smaller, or earlier in a tie."""
    # The size of the largest set with which enough overlap is left from this position on.
    reach = f"(tokens - position) * {bar.numerator + bar.denominator} div {bar.numerator} - size"
    entries = heads.select(
        "node",
        "size",
        *CHUNK_KEYS,
        "tokens",
        posexplode("prefix").alias("position", "token"),
    ).withColumn("reach", expr(reach))
    blocks = (
        entries.filter("reach >= size")
        .groupBy("token", *CHUNK_KEYS)
        .agg(
            F.min("size").alias("smallest"),
            F.min("node").alias("earliest"),
            F.max("reach").alias("furthest"),
        )
    )
    return (
        entries.drop(*CHUNK_KEYS)
        .join(blocks, "token")
        .filter("smallest <= reach AND size <= furthest")
        .filter("smallest < size OR (smallest = size AND earliest < node)")
        .select("node", *CHUNK_KEYS)
        .distinct()
    )


def _route_sets(heads: DataFrame, visits: DataFrame, probes_per_lane: int) -> DataFrame:
    """Where each set is needed. A chunk's visitors are spread over lanes that each get a copy."""
    lanes = visits.groupBy(*CHUNK_KEYS).agg(
        ceil(count("*") / probes_per_lane).alias("lanes")
    )
    described = heads.select(
        "node", "size", "copies", col("family").alias("kin"), *CHUNK_KEYS
    )
    members = lookup_join(described, lanes, CHUNK_KEYS, "inner").withColumns(
        {"lane": explode(sequence(lit(0), col("lanes") - 1)), "probing": lit(False)}
    )
    probes = lookup_join(
        visits.join(described.drop(*CHUNK_KEYS), "node"), lanes, CHUNK_KEYS, "inner"
    ).withColumns({"lane": pmod(xxhash64("node"), "lanes"), "probing": lit(True)})
    return members.unionByName(probes).drop("lanes")


def _summarise_components(classes: DataFrame, found: DataFrame) -> DataFrame:
    """The `component_id` and `n_links` of the rows of each `digest` that has links."""
    outer = found.groupBy("node").agg(F.sum("links").alias("outer_links"))
    components = connected_components(found.select("node", "other"))
    linked = materialise(
        classes.join(outer, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            "first_id",
            coalesce("component", "node").alias("component"),
            (col("inner_links") + coalesce("outer_links", lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(linked, names, ["component"])


class _TokenSet(NamedTuple):
    lane: tuple[int, int, int]
    probing: bool
    node: int
    size: int
    copies: int
    tokens: np.ndarray


class _OverlapIndex:
    """The index lists of a chunk, and the overlaps of its sets with the last probe."""

    def __init__(self, members: list[np.ndarray]):
        tokens = np.concatenate(members)
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._holders = segment_ids(list(map(len, members)))[order]
        self._last = tokens[:0]
        self._overlaps = np.zeros(len(members), np.int64)

    def of(self, probe: np.ndarray) -> np.ndarray:
        """How many tokens each set shares with `probe`, by whichever way reads fewer lists."""
        gained = np.setdiff1d(probe, self._last, assume_unique=True)
        lost = np.setdiff1d(self._last, probe, assume_unique=True)
        if len(gained) + len(lost) < len(probe):
            self._overlaps = (
                self._overlaps + self._holding(gained) - self._holding(lost)
            )
        else:
            self._overlaps = self._holding(probe)
        self._last = probe
        return self._overlaps

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._tokens, tokens)
        lengths = np.searchsorted(self._tokens, tokens, "right") - starts
        return np.bincount(
            self._holders[concat_ranges(starts, lengths)], minlength=len(self._overlaps)
        )


def _probe_chunks(
    batches: Iterable[pa.RecordBatch], bar: Fraction
) -> Iterator[pa.RecordBatch]:
    """Answer the probes of one lane after the other. Each lane brings its chunk's sets first."""

    def findings() -> Iterator[tuple[int, int, int]]:
        for (_, probing), sets in groupby(
            _read_sets(batches), lambda s: (s.lane, s.probing)
        ):
            if not probing:
                members = list(sets)
            else:
                yield from _link_similar_sets(members, sets, bar)

    rows = findings()
    while some := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(some, np.int64).T), ["node", "other", "links"]
        )


def _read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenSet]:
    for batch in batches:
        lanes = zip(*(batch[name].to_pylist() for name in [*CHUNK_KEYS, "lane"]))
        fields = (
            batch[name].to_pylist() for name in ["probing", "node", "size", "copies"]
        )
        bounds = lengths_to_offsets(batch["shared"].value_lengths().to_numpy())
        tokens = np.split(batch["shared"].flatten().to_numpy(), bounds[1:-1])
        yield from map(_TokenSet, lanes, *fields, tokens)


def _link_similar_sets(
    members: list[_TokenSet], probes: Iterable[_TokenSet], bar: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Rows of a node, a node that it is connected to, and a number of links to credit it with."""
    nodes, sizes, copies = np.array([(m.node, m.size, m.copies) for m in members]).T
    overlaps = _OverlapIndex([member.tokens for member in members])
    groups, links = nodes.copy(), np.zeros_like(nodes)
    for probe in probes:
        earlier = (sizes < probe.size) | ((sizes == probe.size) & (nodes < probe.node))
        matches = earlier & _meets_threshold(
            overlaps.of(probe.tokens), sizes, probe.size, bar
        )
        if matches.any():
            joined = np.unique(groups[matches])
            if len(joined) > 1:
                groups[np.isin(groups, joined)] = joined[0]
            links[matches] += probe.copies
            yield probe.node, joined[0], copies[matches].sum()
    yield from zip(nodes[links > 0], groups[links > 0], links[links > 0])
