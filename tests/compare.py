"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot misalign the compared rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = {
        f.name: (
            pc.round(table[f.name], 7)
            if pa.types.is_floating(f.type)
            else table[f.name]
        )
        for f in fields
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a 1e-9 relative tolerance for floats."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"columns {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            is_equal = pa.array(
                np.isclose(
                    actual_col.to_numpy(),
                    expected_col.to_numpy(),
                    rtol=1e-9,
                    atol=1e-12,
                )
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False)
        mismatch_index = pc.index(
            pc.or_(is_equal, pc.and_(actual_col.is_null(), expected_col.is_null())),
            False,
        ).as_py()
        assert (
            mismatch_index < 0
        ), f"{name}: {actual.slice(mismatch_index, 1).to_pylist()}, expected {expected.slice(mismatch_index, 1).to_pylist()}"
