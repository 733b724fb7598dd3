"""Helpers for querying a data directory with DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtrail.queries.catalog import build_duckdb_statement
from fieldtrail.schemas import INPUT_TABLES

# JSON string columns, normalized so that comparisons ignore whitespace and escaping.
JSON_COLUMNS = ("payload", "list_json", "document")


class DuckDBTables:
    """An in-memory DuckDB database loaded with the input tables from a data directory."""

    def __init__(self, data_dir: str) -> None:
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            self._connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def result(self, query_name: str) -> pa.Table:
        """Run the named query from the catalog and return its result."""
        return self.sql(build_duckdb_statement(query_name))

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement))

    def replace(self, **tables: pa.Table) -> None:
        """Replace input tables so that one query can run on the output of another."""
        for name, rows in tables.items():
            self._connection.register("replacement", rows)
            self._connection.execute(
                f"CREATE OR REPLACE TABLE {name} AS FROM replacement"
            )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    tuples = [
        tuple(row.values()) for row in collect_dicts(rows.select(*columns or "*"))
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(rows: DataFrame) -> str:
    """Return the output of ``explain``. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def _to_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


def _normalize_and_sort(rows: Iterable[dict]) -> list[dict]:
    def get_sort_key(row: dict) -> str:
        return repr(
            [row[name] for name in sorted(row) if not isinstance(row[name], float)]
        )

    normalized = [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in rows
    ]
    return sorted(normalized, key=get_sort_key)


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected
