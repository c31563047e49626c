"""Helpers for comparing results, as multisets of rows, with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickbook.sources.inputs import INPUT_SCHEMAS, input_path

Rows = DataFrame | pa.Table


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _to_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def to_records(rows: Rows) -> list[dict]:
    """Return rows as dictionaries with timezone-aware timestamps."""
    return _to_arrow(rows).to_pylist()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(dtype: pa.DataType) -> str:
        return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [
        (field.name, get_type_name(field.type).removeprefix("large_"))
        for field in table.schema
    ]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _sorted_rows(table: pa.Table, column_names: list[str]) -> list[tuple]:
    columns = (table[name] for name in column_names)
    normalized_columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )
    rows = zip(*(column.to_pylist() for column in normalized_columns), strict=True)
    return sorted(rows, key=lambda row: tuple(map(_sort_key, row)))


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared within ``tolerance``; all other values must match exactly.
    """
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    double_columns = {
        field.name for field in actual.schema if field.type == pa.float64()
    }
    columns = sorted(actual.column_names, key=double_columns.__contains__)
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    ):
        if actual_row == expected_row:
            continue
        for name, left, right in zip(columns, actual_row, expected_row, strict=True):
            is_close = (
                name in double_columns
                and None not in (left, right)
                and math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            )
            assert is_close or _sort_key(left) == _sort_key(
                right
            ), f"{name}: {actual_row} is not {expected_row}"
