"""Spark session configuration, shared scratch space, and materialisation and caching helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattledger.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings that the plans rely on. Applied to every session unless the user has already set them.
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a cached result to match its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has min/max statistics that let scans skip other days.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid sorting by partition column when a task writes only a few day partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Listing a few months of partitions sequentially is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Accept JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches are held off-heap in both the JVM and Python, in pools that never shrink.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Settings for sessions created by this library. They only affect performance.
STARTUP_SETTINGS = {
    # A job has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The scratch folders created so far in the innermost active `scratch_scope`.
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def create_session_builder(name: str) -> SparkSession.Builder:
    """Return a builder with the startup settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(name).config(map=STARTUP_SETTINGS)


def apply_defaults(spark: SparkSession) -> None:
    """Apply the settings that the plans rely on, without overriding values already set."""
    # By default, partition discovery launches one task per folder.
    listing_parallelism = max(16, spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        )
    }
    for key, value in (RUNTIME_SETTINGS | listing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for the actions inside the block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for `rows` is within the broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is not None:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    name = f"{prefix}-{uuid.uuid4().hex}"
    folder = filesystem.make_temporary_folder(spark, get_shared_folder(spark), name)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that were created inside the block."""
    created_folders: list[str] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            filesystem.remove_temporary_folder(spark, folder)


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, for reuse by multiple consumers.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    column pruning and gives the planner an actual size for choosing join strategies.
    """
    return _stage_as_parquet(rows, create_scratch_folder(rows.sparkSession, "stage"))


def materialised(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialise its result and delete its intermediate staging data."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        spark = next(
            arg.sparkSession
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame)
        )
        staging_path = create_scratch_folder(spark, "stage")
        with scratch_scope(spark):
            return _stage_as_parquet(operator(*args, **kwargs), staging_path)

    return wrapper


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    actions = (partial(materialise, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *actions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _stage_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding is not worth the write cost for data that is read only a few times.
    rows.write.mode("append").option("parquet.enable.dictionary", False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
