"""Helpers for comparing results against DuckDB queries and explicit expected rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.sources.schemas import SHOP_TABLE_SCHEMAS


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = SHOP_TABLE_SCHEMAS
) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def collect_vectors(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect ``(key, features)`` rows into a dictionary of NumPy arrays."""
    return {key: np.array(features) for key, features in collect_rows(df)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual_rows, expected = collect_rows(actual), sorted(expected, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected)
        if not _values_match(left, right)
    ]
    assert not mismatches and len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} for {len(expected)} rows: {mismatches[:3]}"


def assert_matches_sql(
    actual_df: DataFrame,
    sql: str,
    data_dir: str,
    tables: Iterable[str] = SHOP_TABLE_SCHEMAS,
) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir, tables)
    actual = actual_df.toArrow()
    assert _schema_string(actual) == _schema_string(
        expected
    ), f"{_schema_string(actual)} for {_schema_string(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return (
            math.isnan(right)
            if math.isnan(left)
            else math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        )
    return left == right
