"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.sources.tables import TABLE_TYPES


def run_sql(sql: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``. Use ``tables`` to add or override tables."""
    with duckdb.connect() as conn:
        for name in TABLE_TYPES.keys() - tables.keys() if data_dir else ():
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert that column names, types and rows match, up to float summation error, and return the row count."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            _values_match(row[name], expected_row[name]) for name in expected_row
        ), f"{row} is not {expected_row}"
    return actual.num_rows


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
