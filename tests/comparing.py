"""Order-independent comparison of query results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from platemap.queries.crosscheck import render_sql
from platemap.schemas import INPUT_TABLES


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            # Read through Arrow: DuckDB's reader relies on Parquet statistics, which ignore NaN.
            relation = connection.from_arrow(
                pq.read_table(f"{data_dir}/{table}.parquet")
            )
            relation.create(table)
        return connection.sql(render_sql(name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that types and values match for every column in ``expected``."""
    actual = actual.select(expected.column_names)
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert_same_rows(
        *(zip(*(c.to_pylist() for c in t.columns)) for t in (actual, expected))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=2e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
