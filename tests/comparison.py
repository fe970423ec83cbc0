"""Helpers for comparing job output with a DuckDB reference query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_rows(result_df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for floats."""
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _describe_schema(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that floating-point error cannot reorder rows."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 9)
        elif not pa.types.is_list(column.type):
            exact_keys[name] = column
    sort_keys = pa.table({**exact_keys, **float_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
