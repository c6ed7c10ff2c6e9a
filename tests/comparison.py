"""Helpers for running DuckDB SQL on a data directory and comparing the result with job output."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Execute ``statement`` with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'").fetchall()
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows

    non_float_columns = [
        field.name
        for field in actual_table.schema
        if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        if name not in non_float_columns:
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-13,
                err_msg=name,
            )
        elif not actual_table[name].equals(expected_table[name]):
            row_pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def query_sorted_bars(data_dir: str, subquery: str) -> pd.DataFrame:
    """Return the bars from a SQL subquery, sorted by ``symbol``, ``ts`` and ``seq``."""
    return run_sql(data_dir, f"FROM {subquery} ORDER BY symbol, ts, seq").to_pandas()
