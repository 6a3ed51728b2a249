"""Date-partitioned Parquet tables in which each run overwrites only the days it processes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wattledger.days import ALL_DAYS, Days
from wattledger.sources import filesystem


def get_distinct_days(df: DataFrame, column: str = "period") -> list[date]:
    """Return the sorted distinct dates in `column`. Low cardinality makes them safe to collect."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def list_partition_days(
    spark: SparkSession, table: str, column: str = "period"
) -> list[date]:
    """Return the sorted partition dates of a table."""
    prefix = f"{column}="
    names = filesystem.list_names(spark, table)
    return sorted(
        date.fromisoformat(n.removeprefix(prefix))
        for n in names
        if n.startswith(prefix)
    )


def read_day_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    days: Days = ALL_DAYS,
    column: str = "period",
) -> DataFrame:
    """Read the partitions for `days` without listing the files in other partitions."""
    if days == ALL_DAYS:
        return read_table_or_empty(spark, table, schema)
    return _read_partition_paths(
        spark, table, schema, _list_partition_paths(spark, table, days, column)
    )


def read_table_or_empty(
    spark: SparkSession, table: str, schema: StructType | str
) -> DataFrame:
    """Read a whole table, or return an empty DataFrame if it does not exist yet."""
    return _read_partition_paths(
        spark, table, schema, [table] if filesystem.exists(spark, table) else []
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


def replace_days(
    df: DataFrame,
    table: str,
    days: Days = ALL_DAYS,
    column: str = "period",
    subpartition_cols: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the partitions for `days` with `df` and return them as read back from storage.

    Other partitions are untouched. The write is idempotent, even after an interrupted run.
    `subpartition_cols` are additional partition columns, which must have the same set of values
    on every day.
    """
    spark = df.sparkSession
    folders = _list_partition_paths(spark, table, days, column)
    old_files = {folder: filesystem.find_any_file(spark, folder) for folder in folders}
    filtered_df = df.filter(days.cover_date(column))
    output_df = (
        filtered_df if days.is_one_day else _rebalance_by_day(filtered_df, column)
    )
    _overwrite_partitions(output_df, table, column, *subpartition_cols)
    # Dynamic overwrite skips partitions with no new rows, so clear any whose old file remains.
    for folder, old_file in old_files.items():
        if old_file and filesystem.exists(spark, old_file):
            empty_df = create_empty_df(spark, df.drop(column).schema)
            empty_df.write.mode("overwrite").partitionBy(*subpartition_cols).parquet(
                folder
            )
    return read_day_partitions(spark, table, df.schema, days, column)


def append_batch(df: DataFrame, table: str, batch_id: int | str) -> None:
    """Append a batch to a table partitioned by `period`.

    Each batch overwrites its own `batch` subpartition, so a retry does not create duplicates.
    """
    batch_df = _rebalance_by_day(df).withColumn("batch", lit(batch_id))
    _overwrite_partitions(batch_df, table, "period", "batch")


def read_previous_batches(
    spark: SparkSession, table: str, schema: StructType, days: Days, batch_id: int
) -> DataFrame:
    """Read the rows appended to `days` by micro-batches before `batch_id`."""
    df = read_day_partitions(spark, table, f"{schema.toDDL()}, batch bigint", days)
    return df.filter(col("batch") < batch_id).drop("batch")


def clear_batches(spark: SparkSession, table: str, days: Days) -> None:
    """Remove all batches from the partitions for `days` so that they can be rebuilt."""
    empty_df = create_empty_df(spark, "batch bigint, placeholder int")
    for folder in _list_partition_paths(spark, table, days, "period"):
        empty_df.write.mode("overwrite").partitionBy("batch").parquet(folder)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite an unpartitioned table with `df` and return it as read back from storage."""
    df.write.mode("overwrite").parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


@dataclass(frozen=True)
class MergedTable:
    """A table partitioned by `period` and updated by merging changes into its existing rows.

    Partition overwrites are not atomic, so a merge writes its result to a staging table before
    copying it to the target partitions. Two marker files track the progress of each change, so
    an interruption at any point neither loses stored rows nor applies a change twice.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the partitions for `days`."""
        return read_day_partitions(self.spark, self.path, self.schema, days)

    def days(self) -> list[date]:
        """Return the table's sorted partition dates."""
        return list_partition_days(self.spark, self.path)

    def add_days(self, df: DataFrame) -> None:
        """Write the rows of `df` whose date partition does not exist yet."""
        new_df = df.filter(ALL_DAYS.without(self.days()).cover_date("period"))
        _overwrite_partitions(_rebalance_by_day(new_df), self.path, "period")

    def merge(
        self, change_id: str, days: Days, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite `days` with `combine` applied to their rows, exactly once per `change_id`."""
        if filesystem.exists(self.spark, self._marker(change_id, "applied")):
            return
        if filesystem.exists(self.spark, self._marker(change_id, "staged")):
            # On a retry, the caller may have derived `days` from a partially updated table.
            days |= Days.of(get_distinct_days(self._staged_rows()))
        else:
            combine(self.read(days)).write.mode("overwrite").parquet(self._staging)
            filesystem.touch(self.spark, self._marker(change_id, "staged"))
        self._apply(change_id, days)

    def recover(self) -> None:
        """Complete a merge that was interrupted after staging and will not be retried."""
        markers = set(filesystem.list_names(self.spark, self._markers))
        for change_id in {name.rpartition(".")[0] for name in markers}:
            if f"{change_id}.applied" not in markers:
                self._apply(change_id, Days.of(get_distinct_days(self._staged_rows())))

    def _apply(self, change_id: str, days: Days) -> None:
        replace_days(self._staged_rows(), self.path, days)
        filesystem.touch(self.spark, self._marker(change_id, "applied"))

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._staging)

    @property
    def _staging(self) -> str:
        return f"{self.path}.staging/rows"

    @property
    def _markers(self) -> str:
        return f"{self.path}.staging/changes"

    def _marker(self, change_id: str, state: str) -> str:
        return f"{self._markers}/{change_id}.{state}"


def _list_partition_paths(
    spark: SparkSession, table: str, days: Days, column: str
) -> list[str]:
    return [
        f"{table}/{column}={day}"
        for day in list_partition_days(spark, table, column)
        if day in days
    ]


def _read_partition_paths(
    spark: SparkSession, table: str, schema: StructType | str, folders: list[str]
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(schema).option("basePath", table).parquet(*folders)
    return df.select(*schema.names)


def _rebalance_by_day(df: DataFrame, column: str = "period") -> DataFrame:
    """Rebalance by date so a small partition becomes one file and a large one spans many tasks."""
    return df.hint("rebalance", column)


def _overwrite_partitions(df: DataFrame, table: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(table)
