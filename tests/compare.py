"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from netweir.sources.datasets import SCHEMAS
from netweir.sql import with_views


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query with the shared views available and return its rows."""
    return as_rows(run_sql(data_dir, with_views(sql)))


def as_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    return Counter(as_rows(table))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = to_multiset(actual.drop_columns(float_cols))
    expected_rows = to_multiset(expected.drop_columns(float_cols))
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"

    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    for name in float_cols:
        for got, want in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert got == want or math.isclose(
                got, want, rel_tol=1e-9, abs_tol=1e-15
            ), f"{name}: {got} != {want}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    assert_same_table(actual, run_sql(data_dir, with_views(sql)))


def assert_non_decreasing(rows: Iterable[tuple]) -> None:
    """Given `(group, position, value)` rows, assert that values are non-decreasing by position within each group."""
    for previous, current in pairwise(sorted(rows)):
        assert (
            previous[0] != current[0] or previous[2] <= current[2]
        ), f"{previous} is followed by {current}"


def partition_sizes(messages: DataFrame) -> dict[int, int]:
    """Count messages per topic partition, asserting that offsets start at 0 with no gaps or duplicates."""
    positions = sorted(as_rows(messages.select("msg_partition", "msg_offset")))
    sizes = Counter(partition for partition, _ in positions)
    assert positions == [
        (partition, offset)
        for partition, size in sizes.items()
        for offset in range(size)
    ]
    return sizes


def is_plausible_count(count: int, expected: float) -> bool:
    """Return whether a count of random events is within about seven standard deviations of its mean."""
    return abs(count - expected) <= 7 * math.sqrt(expected) + 7
