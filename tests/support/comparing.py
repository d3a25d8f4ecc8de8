"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support.warehouses import run_sql


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, warehouse_path: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(warehouse_path, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
