"""Helpers for collecting Spark results and comparing them with DuckDB."""

from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from lanemart.queries.definitions import prepend_ctes
from lanemart.session import run_each


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, statement: str, *cte_names: str) -> list[tuple]:
    """Run ``statement`` in DuckDB with the named CTEs prepended and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_ctes(statement, *cte_names)).fetchall()


def collect_query_results(
    spark: SparkSession, query: Callable[..., DataFrame], data_dirs: Sequence[str]
) -> Iterable[tuple[str, list[Row]]]:
    """Run ``query`` on each directory and return ``(data_dir, rows)`` pairs."""
    results = run_each(
        spark, lambda data_dir: query(spark, data_dir).collect(), data_dirs
    )
    return zip(data_dirs, results, strict=True)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in values(df, name)]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable, context: str = "") -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{context}: {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{context}: {actual_row} is not {expected_row}"


def list_data_files(directory: str) -> set[str]:
    """Return relative paths of all Parquet files under ``directory``. Each write uses new file names."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
