"""Helpers for comparing query results against reference SQL executed in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import Query
from starmart.expected import load_expected_sql

# Columns that the reference SQL cannot compute. The sketch, graph and model tests check their values.
_ESTIMATED_COLUMNS = {
    "business_id",
    "community_id",
    "elite_score",
    "estimate",
    "forecast_visits",
    "positive_score",
    "predicted_stars",
    "reviewer_estimate",
    "score",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run ``sql`` against the Parquet tables in ``data_dir`` and return the column types and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        column_types = {
            name: _SPARK_TYPES.get(str(dtype), str(dtype))
            for name, dtype, *_ in result.description
        }
        return column_types, result.fetchall()


def check_query(spark: SparkSession, query: Query, data_dir: str) -> None:
    """Run the query and compare it with its reference SQL, if any. Extra columns must be keys or estimates."""
    result_df = query(spark.newSession(), data_dir)
    if sql := load_expected_sql(query):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        result_df.collect()


def submit_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict]:
    """Run ``check(name, export)`` concurrently for the module's selected tests and yield the futures.

    A single query on such a small dataset leaves most cores idle.
    """
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [
        (spec.params["name"], spec.params["export"])
        for spec in callspecs
        if spec and "export" in spec.params
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns returned by ``sql`` have the same types and rows in ``result_df``."""
    expected_types, expected_rows = run_sql(sql, data_dir)
    assert {
        name: dict(result_df.dtypes).get(name) for name in expected_types
    } == expected_types
    actual_rows = result_df.collect()
    assert_same_rows(
        ([row[name] for name in expected_types] for row in actual_rows), expected_rows
    )
    assert all(
        name.endswith("_key") or name in _ESTIMATED_COLUMNS
        for name in result_df.columns
        if name not in expected_types
    )


def assert_rows(result_df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.4f}" for value in row if isinstance(value, float)
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
