"""Helpers for comparing Spark results against DuckDB reference queries."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from policylake.catalog import load_sql_statement
from tests.support.tables import TABLE_SCHEMAS


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc = pa.timestamp("us", "UTC")
    columns = [
        (f.name, utc if pa.types.is_timestamp(f.type) else f.type) for f in table.schema
    ]
    return table.cast(pa.schema(columns))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows, excluding floating-point values from the sort key."""
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_rows([tuple(row.values()) for row in table.to_pylist()])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _to_sorted_tuples(_cast_timestamps_to_utc(df.toArrow()))


def query_sql_table(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return _cast_timestamps_to_utc(
            pa.table(conn.sql(load_sql_statement(query_name)))
        )


def query_sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    return _to_sorted_tuples(query_sql_table(query_name, data_dir))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: pa.Table, query_name: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match ``<query_name>.sql`` run on ``data_dir``."""
    actual = _cast_timestamps_to_utc(result)
    expected = query_sql_table(query_name, data_dir)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
