"""Compare Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass

import duckdb
from pyspark.sql import DataFrame

from haulhouse.model.source import FEED, SOURCE_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@dataclass
class Result:
    """A query result: (column name, Spark type) pairs and rows."""

    columns: list[tuple[str, str]]
    rows: list[tuple]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, nulls first. Floats only break ties, so rounding errors do not reorder rows."""

    def sort_key(row: Sequence) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def spark_result(df: DataFrame) -> Result:
    return Result(df.dtypes, rows(df))


def sql_result(folder: str, sql: str) -> Result:
    """Run ``sql`` in DuckDB against the extract tables in ``folder``."""
    with closing(duckdb.connect()) as connection:
        for table in (*SOURCE_TABLES, FEED):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{folder}/{table.name}.parquet')"
            )
        relation = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return Result(list(zip(relation.columns, spark_types)), relation.fetchall())


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sql_result(folder, sql).rows


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sort_rows(rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _rows_match(*pair)]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def assert_same_result(actual: Result, expected: Result) -> None:
    assert actual.columns == expected.columns
    assert_same_rows(actual.rows, expected.rows)


def _rows_match(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(map(_values_match, one, other))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
