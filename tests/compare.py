"""Helpers for order-insensitive table comparison and for running SQL definitions in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.queries.definitions import load_sql_definition
from wattledger.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str | Path, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir` and any extra Arrow `tables`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, load_sql_definition(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
        mismatches = np.flatnonzero(
            ~is_equal
            & ~pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    table = actual.toArrow()
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(table, pa.Table.from_pylist(rows, table.schema))


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_keys = [column for column in columns if not pa.types.is_floating(column.type)]
    # Sort on float32 so that rounding error does not reorder nearly equal rows.
    float_keys = [
        column.cast(pa.float32())
        for column in columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {f"key{i}": key for i, key in enumerate(exact_keys + float_keys)}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(indices)
