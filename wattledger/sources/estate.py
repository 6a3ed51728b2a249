"""Access to the input tables of a data centre estate."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.days import ALL_DAYS, Days
from wattledger.session import apply_defaults
from wattledger.sources import filesystem
from wattledger.sources.schemas import (
    INPUT_SCHEMAS,
    SchemaError,
    conform_to_schema,
    declared_schema,
    find_schema_mismatches,
)
from wattledger.sources.store import read_day_partitions
from wattledger.sources.streams import read_parquet_stream

DAILY_TABLES = ("servers", "vms", "meters", "app_instances", "landed_files")
MONTHLY_TABLES = ("utilisation",)
TIME_COLUMNS = {
    "readings": "ts",
    "cpu_samples": "ts",
    "guest_samples": "ts",
    "poll_responses": "collected_at",
}

DAY_PARTITION_PATTERN = re.compile(r"period=\d{4}-\d\d-\d\d")


def read_stored_schema(spark: SparkSession, name: str, path: str) -> StructType:
    """Infer an input table's schema from its files, or use the declared schema if it has none.

    For a table partitioned by day, file listing stops at the first non-empty partition.
    """
    partition_paths = _list_day_partitions(spark, path)
    reader = spark.read.option("basePath", path) if partition_paths else spark.read
    for candidate_path in partition_paths or [path]:
        try:
            return reader.parquet(candidate_path).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return declared_schema(name)


def read_table(
    spark: SparkSession, name: str, path: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the rows of an input table needed for `days`, cast to its declared schema."""
    return _scan(spark, name, path, read_stored_schema(spark, name, path), days)


def select_period(name: str, df: DataFrame, days: Days) -> DataFrame:
    """Filter an input table to the rows needed for `days` and cast it to its declared schema.

    Reference tables have no date and are not filtered. A missing column raises a `SchemaError`.
    """
    days = _get_required_days(name, days)
    if days == ALL_DAYS:
        return conform_to_schema(name, df)
    # Filter before casting so that the predicate is pushed down and prunes day partitions.
    period_type = {column.lower(): dtype for column, dtype in df.dtypes}.get("period")
    if period_type == "timestamp":
        df = df.filter(days.cover_instant("period"))
    elif period_type == "date":
        df = df.filter(days.cover_date("period"))
    if name in TIME_COLUMNS:
        return conform_to_schema(name, df).filter(
            days.cover_instant(TIME_COLUMNS[name])
        )
    return conform_to_schema(name, df).filter(days.cover_date("period"))


@dataclass(frozen=True)
class Estate:
    """A catalog of input tables, accessed by name: `estate["readings"]`.

    Each table is read from the Parquet file or folder `<folder>/<name>.parquet`, unless it has been
    overridden with a DataFrame through `with_tables`.
    """

    spark: SparkSession
    folder: str | None = None
    days: Days = ALL_DAYS
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    _schemas: dict[str, StructType] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.tables:
            return select_period(name, self.tables[name], self.days)
        return _scan(self.spark, name, self._path(name), self._schema(name), self.days)

    def during(self, days: Days) -> Estate:
        """Return a copy of the estate with its date filter replaced by `days`."""
        return replace(self, days=days)

    def with_tables(self, **tables: DataFrame) -> Estate:
        """Return a copy with tables overridden by DataFrames, cast to their schemas on read."""
        if unknown_tables := sorted(set(tables) - set(INPUT_SCHEMAS)):
            raise KeyError(f"not input tables: {', '.join(unknown_tables)}")
        return replace(self, tables={**self.tables, **tables})

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and new files, ignoring the date filter."""
        if name in self.tables:
            return conform_to_schema(name, self.tables[name])
        return conform_to_schema(
            name, read_parquet_stream(self.spark, self._path(name), self._schema(name))
        )

    def check_schemas(self, names: Iterable[str]) -> None:
        """Validate the tables' schemas, raising a `SchemaError` for missing or mistyped columns."""
        mismatches = [
            message
            for name in names
            for message in find_schema_mismatches(name, self._schema(name))
        ]
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    def _schema(self, name: str) -> StructType:
        if name in self.tables:
            return self.tables[name].schema
        path = self._path(name)
        if path not in self._schemas:
            self._schemas[path] = read_stored_schema(self.spark, name, path)
        return self._schemas[path]

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(
                f"the estate has neither a folder nor a DataFrame for {name}"
            )
        return f"{self.folder.rstrip('/')}/{name}.parquet"


def _scan(
    spark: SparkSession, name: str, path: str, schema: StructType, days: Days
) -> DataFrame:
    """Read partitions by path where possible, because Spark lists all files before pruning."""
    required_days = _get_required_days(name, days)
    if required_days != ALL_DAYS and _list_day_partitions(spark, path):
        return select_period(
            name, read_day_partitions(spark, path, schema, required_days), days
        )
    return select_period(name, spark.read.schema(schema).parquet(path), days)


def _get_required_days(name: str, days: Days) -> Days:
    if days == ALL_DAYS or name not in (*DAILY_TABLES, *MONTHLY_TABLES, *TIME_COLUMNS):
        return ALL_DAYS
    return days.whole_months() if name in MONTHLY_TABLES else days


def _list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return a table's sorted day partition paths, or an empty list for any other layout."""
    names = sorted(filesystem.list_names(spark, path, "period=*"))
    return (
        [f"{path}/{name}" for name in names]
        if all(map(DAY_PARTITION_PATTERN.fullmatch, names))
        else []
    )
