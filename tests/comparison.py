"""Helpers for comparing DataFrames with DuckDB query results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from coldlane.sources.schemas import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(statement).to_arrow_table()


def run_in_background(
    request: pytest.FixtureRequest, query: Callable[..., DataFrame]
) -> Iterator[dict[tuple, Future[pa.Table]]]:
    """Submit ``query`` to a thread pool for each selected parametrized test in the module.

    Query planning dominates on tiny tables, so running queries serially leaves cores idle.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        tuple(item.callspec.params.values())
        for item in module_tests
        if hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(lambda case=case: query(*case).toArrow())
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows

    double_columns = [
        name for name, dtype in _column_types(actual) if dtype == "double"
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            assert actual_value == expected_value or _is_close(
                actual_value, expected_value
            ), (
                f"{name} differs:\n{actual.slice(row_index, 1).to_pylist()}\n"
                f"{expected.slice(row_index, 1).to_pylist()}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(actual: object, expected: object) -> bool:
    both_doubles = isinstance(actual, float) and isinstance(expected, float)
    return both_doubles and math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
