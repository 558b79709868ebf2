"""Helpers for comparing job output with reference results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.plain_sql import load_sql_statements

SQL_STATEMENTS = load_sql_statements()


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(SQL_STATEMENTS[job_name]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and tiny float differences."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                1e-9,
                1e-9,
                False,
                field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {mismatch[0]} is not {mismatch[1]}"
            )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
