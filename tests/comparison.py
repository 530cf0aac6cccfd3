"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import json
import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimsflow.schemas import SOURCE_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {name: _normalize_value(name, row[name]) for name in row}
        for row in _to_arrow(data).to_pylist()
    ]


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted((tuple(row.values()) for row in collect_records(data)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def run_queries(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run queries concurrently, as they mostly wait on small inputs. Return a future per query."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in queries.items()
        }


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(column_name: str, value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if column_name == "_raw_json" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _sort_key(row: tuple) -> list:
    return [(1,) if value is None else (0, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
