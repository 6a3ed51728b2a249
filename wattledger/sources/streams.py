"""Helpers for reading file streams and running streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from wattledger.sources import filesystem

# Input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes each file once. By default Spark skips files over a week old."""
    return spark.readStream.options(
        maxFileAge="36500d",
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so build a glob matching only this file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return create_file_stream_reader(spark).schema(schema).parquet(path)


def run_stream(writer: DataStreamWriter, table: str, every: str | None = None) -> None:
    """Run a streaming query from its last checkpoint until all available input is processed.

    The checkpoint is stored next to `table`. If `every` is a trigger interval such as
    "20 minutes", the query runs until it is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{table}.checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
