"""Order-insensitive result comparison, with a tolerance for floating-point sums."""

import math
from collections import namedtuple
from collections.abc import Iterable
from functools import reduce
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, tables: str) -> pa.Table:
    """Run a DuckDB statement with each table in the ``tables`` directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            matches = all(
                _values_match(*pair, tolerance)
                for pair in zip(actual_row, expected_row, strict=True)
            )
            assert (
                matches
            ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as named tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row_type = namedtuple("Row", table.column_names, rename=True)
    return list(map(row_type, *(column.to_pylist() for column in table.columns)))


def _drop_matching_rows(
    actual: pa.Table, expected: pa.Table
) -> tuple[pa.Table, list[tuple]]:
    """Drop rows that match exactly after sorting both tables. Arrow compares them much faster than Python."""
    if actual.num_rows == expected.num_rows:
        sort_keys = [(name, "ascending") for name in actual.column_names]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
        mismatch_mask = reduce(
            pc.or_, map(pc.not_equal, actual.columns, expected.columns)
        ).fill_null(True)
        actual, expected = actual.filter(mismatch_mask), expected.filter(mismatch_mask)
    return actual, collect_rows(expected)


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, tables: str
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as ``statement`` run against ``tables``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(statement, tables)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows(*_drop_matching_rows(actual_table, expected_table))
