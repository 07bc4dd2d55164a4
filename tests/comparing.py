"""Assertions that compare results with DuckDB output or Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "3GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = _normalize_table(connection.sql(query).to_arrow_table())
    actual = _normalize_table(result.toArrow())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, within float tolerance. NaN equals NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        matches = found == wanted or (
            len(found) == len(wanted) and all(map(_is_close, found, wanted))
        )
        assert matches, f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = (
        _to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else map(tuple, rows)
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1, value) if value == value else (2,)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
