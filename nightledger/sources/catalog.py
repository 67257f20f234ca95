"""Spark catalog views that expose a table stored at `.../layer/name` as `layer.name` in SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import StructField, StructType

from nightledger.functions.columns import quoted
from nightledger.sources.locations import Location, escape_glob


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_quoted_identifiers(table: Location) -> list[str]:
    return [quoted(name) for name in table.path.split("/")[-2:]]


def build_files_query(
    root: Location,
    partition_dirs: Mapping[str | None, Sequence[str]],
    schema: StructType,
    partition_by: str | None,
) -> str:
    """Build a SQL query over the Parquet directories under `root`, which are keyed by their `partition_by` value."""

    def cast_literal(field: StructField, literal: str) -> str:
        return f"CAST({literal} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

    def build_partition_query(partition_value: str | None) -> str:
        columns = [quoted(name) for name in schema.names]
        if partition_by:
            columns[schema.names.index(partition_by)] = cast_literal(
                schema[partition_by], _sql_string_literal(partition_value)
            )
        pattern = f"{escape_glob(root.absolute().path)}/{{{','.join(partition_dirs[partition_value])}}}"
        return f"SELECT {', '.join(columns)} FROM parquet.{quoted(pattern)}"

    empty_query = f"SELECT {', '.join(cast_literal(field, 'NULL') for field in schema)} WHERE false"
    return " UNION ALL ".join(map(build_partition_query, partition_dirs)) or empty_query


def define_view(table: Location, query: str) -> None:
    """Create or replace the table's view, creating its database if needed. The view comment stores the table URI."""
    database, view_name = _get_quoted_identifiers(table)
    database_path = (table.parent() / "_catalog").path
    table.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(database_path)}"
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{view_name} COMMENT {_sql_string_literal(table.uri())} AS {query}"
    )


def has_view(table: Location) -> bool:
    """Return whether the catalog has a view of this table, rather than of a same-named table at another location."""
    catalog = table.spark.catalog
    view_name = ".".join(_get_quoted_identifiers(table))
    return (
        catalog.tableExists(view_name)
        and catalog.getTable(view_name).description == table.uri()
    )
