"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

RELATIVE_TOLERANCE = 1e-8

# Z-scores and correlations can be near 0, where only an absolute tolerance is meaningful. Scores that
# sum to 1 converge to within 1e-13, and window statistics use no absolute tolerance.
ABSOLUTE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE_BY_COLUMN = {
    "influence_score": 1e-13,
    "authority": 0,
    "hub": 0,
    "rescaled_mean_pr": 0,
    "rescaled_std_pr": 0,
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the (column, Spark type) pairs and the rows."""
    # Disable spilling so that a query exceeding the memory limit fails instead of filling the disk.
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        result = conn.sql(sql)
        return [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the SQL result, ignoring row order."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows(result_df, expected)


def assert_rows(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``result_df`` matches the expected rows within floating-point tolerance, ignoring row order."""
    actual = result_df.collect()
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    tolerances = [
        ABSOLUTE_TOLERANCE_BY_COLUMN.get(name, ABSOLUTE_TOLERANCE)
        for name in result_df.columns
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted, allowance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=allowance)
    return got == wanted
