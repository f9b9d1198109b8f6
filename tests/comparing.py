"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, tables_dir: str | Path, **arrow_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over a directory's Parquet tables and any named Arrow tables."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        for name, table in arrow_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def run_queries(
    spark: SparkSession,
    queries: Mapping[str, Callable[..., DataFrame]],
    tables_dir: str | Path,
) -> dict[str, Future[pa.Table]]:
    """Run queries to completion in parallel, since scheduling overhead dominates small ones."""

    def run_query(query: Callable[..., DataFrame]) -> pa.Table:
        return query(spark, str(tables_dir)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_sql_checks(
    result: pa.Table, checks: Iterable[str], tables_dir: str | Path
) -> None:
    """Assert that each SQL check over the tables and `result` returns one row of true values."""
    for check in checks:
        (outcomes,) = to_sorted_rows(run_sql(check, tables_dir, result=result))
        assert all(outcome is True for outcome in outcomes), f"{outcomes} from {check}"


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within a small floating-point tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, tables_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the result of `sql`."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(sql, tables_dir)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} are not {_column_types(expected_table)}"
    assert_rows_equal(actual_table, to_sorted_rows(expected_table))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
