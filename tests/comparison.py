"""Helpers for comparing query results with independently computed expected rows."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from reelkin.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run `sql` in an in-process DuckDB database with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(table) -> list[tuple]:
    """Collect a Spark DataFrame or an Arrow table as tuples of Python values."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql: str, data_dir) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `sql` on `data_dir`."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    column_types = [
        [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]
        for table in (actual, expected)
    ]
    assert column_types[0] == column_types[1]
    assert_same_rows(actual, expected)
