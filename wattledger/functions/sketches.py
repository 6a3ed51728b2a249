"""Two-stage aggregation of sketches.

Every input task emits one sketch per group. With a million tasks, that would overload the single
reducer for the group, so sketches from adjacent partitions are merged first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, floor, lit, spark_partition_id

TASKS_PER_MERGE = 1000


def task_group() -> Column:
    """Return the extra grouping key for the first stage, derived from the partition ID."""
    return floor(spark_partition_id() / TASKS_PER_MERGE).alias("task_group")


def frequency_sketch(item: Column, counters: int) -> Column:
    """Build a partial top-k sketch that tracks up to `counters` items (first stage)."""
    return call_function("approx_top_k_accumulate", item, lit(counters))


def get_frequent_items(sketch_column: str, count: int) -> Column:
    """Merge partial sketches and return up to `count` most frequent items (second stage).

    Each element is a struct of an `item` and its estimated `count`.
    """
    merged_sketch = call_function("approx_top_k_combine", col(sketch_column))
    return call_function("approx_top_k_estimate", merged_sketch, lit(count))
