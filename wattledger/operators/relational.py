"""Skew-tolerant join, ranking and window helpers."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    try_element_at,
    xxhash64,
)

from wattledger.functions.sketches import (
    frequency_sketch,
    get_frequent_items,
    task_group,
)
from wattledger.session import is_broadcastable

COPIES_PER_CHUNK = 10_000

# At most this many keys can each account for 0.1% of the rows.
MAX_HOT_KEYS = 1000
TASKS_PER_CORE = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup_df` aggregated by `keys`, allowing Spark to split skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the aggregate's partitioning and process a very large site or cluster
    in a single task. Recomputing one join key forces a separate shuffle of `lookup_df`. It is
    still broadcast if it turns out to be small.
    """
    first_key = keys[0]
    return df.join(
        lookup_df.withColumn(first_key, greatest(first_key, first_key)), list(keys), how
    )


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup_join` with null-safe equality on the join keys."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no match in `other_df`, whose keys are deduplicated before any shuffle."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def join_one_to_many(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `parents` to `children`, tolerating skew in `children`.

    Spark can split a hot key on the right side of an inner join but not of a left join, so this
    unions an inner join with an anti join for the unmatched parents. Both inputs are read twice.
    """
    matched = lookup_join(children, parents, keys, "inner")
    return matched.unionByName(
        anti_join(parents, children, keys), allowMissingColumns=True
    )


def join_with_duplicates(
    df: DataFrame, lookup_df: DataFrame, on: Column | Sequence[str]
) -> DataFrame:
    """Left join to a `lookup_df` that may contain heavily duplicated rows.

    Spark cannot split a hot key on the right side of a left join, so duplicates are collapsed to
    counts before the shuffle, joined once, and exploded again afterwards. A broadcastable
    `lookup_df` is not shuffled by key and is joined directly.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, on, "left")
    row_counts = lookup_df.groupBy(*lookup_df.columns).agg(
        F.count("*").alias("_copies")
    )
    joined = df.join(row_counts, on, "left").fillna({"_copies": 1})
    return _explode_chunks(_split_into_chunks(joined, "_copies"), "_copies")


def compute_shard_count(df: DataFrame, key: Column) -> Column:
    """Return the number of shards each `key` needs for its share of `df`; 1 unless it is hot.

    Hot keys are detected eagerly, in one pass that collects a single row of at most
    `MAX_HOT_KEYS` keys.
    """
    num_tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    sketch = frequency_sketch(key, 10 * MAX_HOT_KEYS)
    partial_sketches = df.groupBy(task_group()).agg(
        sketch.alias("sketch"), F.count("*").alias("rows")
    )
    # Group by a constant so that empty input yields no row rather than an empty sketch.
    summary = partial_sketches.groupBy(lit(True)).agg(
        get_frequent_items("sketch", MAX_HOT_KEYS), F.sum("rows")
    )
    hot_key_shards = {
        value: ceil(num_tasks * count / total_rows)
        for _, frequent_items, total_rows in summary.collect()
        for value, count in frequent_items
        if num_tasks * count > total_rows
    }
    if not hot_key_shards:
        return lit(1)
    shard_map = map_from_arrays(
        lit(list(hot_key_shards)), lit(list(hot_key_shards.values()))
    )
    return coalesce(try_element_at(shard_map, key), lit(1))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `position`.

    Spark also applies the limit before the shuffle, so each input task sends at most `n` rows
    for a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def with_prefix_sum(
    df: DataFrame,
    weight: Column,
    key: Sequence[str],
    by: Sequence[str] = (),
    tiers: Sequence[Column] = (),
    buckets: int = 512,
) -> DataFrame:
    """Add `total_before`, the exclusive prefix sum of `weight` within each non-null `by` group.

    Rows are ordered by `tiers`, which should have low cardinality, and then by a hash of `key`.
    Each tier is split into `buckets` hash buckets that are summed in parallel, so only the bucket
    totals pass through a single task.
    """

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_exprs = [*tiers, pmod(xxhash64(*key), lit(buckets))]
    bucket_columns = {
        f"_bucket{index}": expr for index, expr in enumerate(bucket_exprs)
    }
    bucket_key = [*by, *bucket_columns]
    bucketed = df.withColumns(bucket_columns)
    bucket_offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *bucket_key,
            exclusive_sum(col("_weight"), by, list(bucket_columns)).alias("_start"),
        )
    )
    return (
        bucketed.join(bucket_offsets, bucket_key)
        .withColumn(
            "total_before", col("_start") + exclusive_sum(weight, bucket_key, key)
        )
        .drop("_start", *bucket_columns)
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, then drop that column.

    Large counts are split into chunks and repartitioned across the cluster before being exploded.
    """
    chunks = _split_into_chunks(df.filter(col(count_column) > 0), count_column)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return _explode_chunks(
        chunks.repartition(num_partitions, *chunks.columns), count_column
    )


def _split_into_chunks(df: DataFrame, count_column: str) -> DataFrame:
    offsets = sequence(lit(0), col(count_column) - 1, lit(COPIES_PER_CHUNK))
    return df.withColumn("_made", explode_outer(offsets))


def _explode_chunks(chunks: DataFrame, count_column: str) -> DataFrame:
    copy_indices = sequence(
        lit(1), least(col(count_column) - col("_made"), lit(COPIES_PER_CHUNK))
    )
    return chunks.withColumn("_copy", explode_outer(copy_indices)).drop(
        count_column, "_made", "_copy"
    )
