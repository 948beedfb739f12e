"""Helpers for comparing job output with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quayside.functions.columns import METADATA_COLUMNS, POSITION_COL


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def collect_in_arrival_order(df: DataFrame) -> list[tuple]:
    """Collect a reader's rows in arrival order, dropping the metadata columns."""
    return [
        tuple(row) for row in df.orderBy(POSITION_COL).drop(*METADATA_COLUMNS).collect()
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb_query(query: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def _row_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [None if isinstance(value, float) else value for value in values]
    return _sort_key(exact_values), _sort_key(values)


def _sort_key(value) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)
