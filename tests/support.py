"""Test helpers for comparing query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the SQL result's schema and rows, ignoring row order. Only floats are compared with a tolerance."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(sql, data_dir))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for column in actual.schema.names:
        if not actual[column].equals(expected[column]):
            for index, (left, right) in enumerate(
                zip(actual[column].to_pylist(), expected[column].to_pylist())
            ):
                assert _values_match(left, right), (
                    column,
                    [table.slice(index, 1).to_pylist() for table in (actual, expected)],
                )
