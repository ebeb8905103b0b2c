"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import inspect
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.plans.catalog import PLANS

# Maps each plan name to the reference SQL defined in the plan's module, if any.
REFERENCE_QUERIES = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats, repr(row)


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. NaN equals NaN; floats use a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the query result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows
