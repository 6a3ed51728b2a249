"""Readers for raw text files stored in a folder or in the `landed_files` table."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    sha2,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from wattledger.sources.streams import create_file_stream_reader

# Values of the `kind` column in `landed_files`.
SERVER_PAGE = "server_page"
DEVICE_LOOKUP = "device"
POWER_JSON = "power_json"
POWER_CSV = "power_csv"


def filter_by_kind(landed_files_df: DataFrame, kind: str) -> DataFrame:
    """Return the landed files of the given kind."""
    return landed_files_df.filter(col("kind") == kind)


def filter_inventory_files(landed_files_df: DataFrame) -> DataFrame:
    """Return the server pages and device lookups used to build a poll list."""
    return landed_files_df.filter(col("kind").isin(SERVER_PAGE, DEVICE_LOOKUP))


@dataclass(frozen=True)
class TextFolder:
    """A folder of text files, read recursively."""

    spark: SparkSession
    folder: str

    def read_bodies(self) -> DataFrame:
        """Read each non-empty file currently in the folder as one row of `path` and `body`."""
        return self._load(self.spark.read.option("wholetext", True)).toDF(
            "path", "body"
        )

    def read_lines(self) -> DataFrame:
        """Read the files as rows of `path` and `line`. Large files can be split across tasks."""
        return self._load(self.spark.read.option("lineSep", "\n")).toDF("path", "line")

    def stream_lines(self) -> DataFrame:
        """Stream the lines of existing and new files, processing each file once."""
        return self._load(
            create_file_stream_reader(self.spark).option("lineSep", "\n")
        ).toDF("path", "line")

    def paths_of(self, df: DataFrame) -> DataFrame:
        """Return the `path` of every input file of `df`, including empty files."""
        return self.spark.createDataFrame(
            pa.table({"path": pa.array(df.inputFiles(), "string")})
        )

    def with_origins(self, df: DataFrame) -> DataFrame:
        """Return rows read from this folder with `path` resolved to the original source path."""
        return df

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        text_df = (
            reader.format("text").option("recursiveFileLookup", True).load(self.folder)
        )
        return text_df.select(input_file_name(), "value")


@dataclass(frozen=True)
class UnpackedFolder(TextFolder):
    """A folder written by `unpack`. `paths` maps each file ID to its original landing path."""

    paths: DataFrame

    def paths_of(self, df: DataFrame) -> DataFrame:
        return self.paths.select("path")

    def with_origins(self, df: DataFrame) -> DataFrame:
        file_id = substring_index(substring_index("path", "/file_id=", -1), "/", 1)
        keyed_df = df.withColumn("file_id", file_id).drop("path")
        return keyed_df.join(self.paths, "file_id", "left").select(*df.columns)


def unpack(landed_files_df: DataFrame, folder: str) -> UnpackedFolder:
    """Write the bodies of landed files to `folder` as text files, partitioned by landing day.

    Files are stored under a hash of their path, so untrusted paths never reach the file system.
    """
    spark = landed_files_df.sparkSession
    files_df = landed_files_df.withColumn("file_id", sha2("path", 256))
    (
        files_df.select("period", "file_id", coalesce("body", lit("")))
        # File creation dominates the write cost, so spread even small loads across all cores.
        .repartition(spark.sparkContext.defaultParallelism, "file_id")
        .write.mode("overwrite")
        .partitionBy("period", "file_id")
        .text(folder)
    )
    return UnpackedFolder(spark, folder, files_df.select("file_id", "path"))
