"""Table equality assertions that ignore row order and allow a floating-point tolerance."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_key, [
        f"{cell + 0.0:.6e}" for cell in row if isinstance(cell, float)
    ]


def _cells_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def collect_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns (all columns by default)."""
    table = _to_arrow(table)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _cells_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected))
