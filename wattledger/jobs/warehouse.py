"""Job that imports the calculation's input tables from a warehouse export."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wattledger.days import ALL_DAYS, Days
from wattledger.functions.times import utc_day
from wattledger.session import run_concurrently
from wattledger.sources import filesystem
from wattledger.sources.estate import Estate
from wattledger.sources.store import replace_days, replace_table

# Control total columns for each table: (name column to count distinct, measure column to sum).
CONTROL_TOTAL_COLUMNS = {
    "readings": ("servername", "averageconsumedwatts"),
    "servers": ("servername", "watts"),
    "vms": ("vm_name", "cpu_cores"),
    "utilisation": ("servername", "cpu_util"),
    "meters": ("datacenter", "it_energy"),
    "factors": ("country", "loc_m"),
}


def import_warehouse_tables(
    estate: Estate, output: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Import the six input tables into `output`, partitioned by day; return daily control totals.

    A timestamp `period` is converted to its UTC date, and `output` can then be read as an estate.
    Utilisation is imported in whole months, and the factors are always fully reloaded. If any table
    is missing a column, a `SchemaError` naming it is raised before anything is imported.
    """
    estate.check_schemas(CONTROL_TOTAL_COLUMNS)

    def import_table(name: str) -> DataFrame:
        df = estate.during(days)[name]
        table_path = f"{output}/{name}.parquet"
        if name == "factors":
            return replace_table(df, table_path).withColumn(
                "period", lit(None).cast("date")
            )
        if name == "readings":
            df = df.withColumn("period", utc_day("ts"))
        filesystem.make_folder(estate.spark, table_path)
        return replace_days(
            df, table_path, days.whole_months() if name == "utilisation" else days
        )

    imported_dfs = run_concurrently(
        estate.spark, *(partial(import_table, name) for name in CONTROL_TOTAL_COLUMNS)
    )
    return reduce(
        DataFrame.union,
        map(_compute_control_totals, CONTROL_TOTAL_COLUMNS, imported_dfs),
    )


def _compute_control_totals(table: str, rows: DataFrame) -> DataFrame:
    name_col, measure_col = CONTROL_TOTAL_COLUMNS[table]
    return rows.groupBy(lit(table).alias("table_name"), "period").agg(
        count("*").alias("row_count"),
        count_distinct(name_col).alias("name_count"),
        F.sum(measure_col).alias("control_total"),
    )
