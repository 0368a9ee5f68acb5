"""Helpers for quoting, aliasing and validating caller-supplied column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from citegraph.errors import MissingColumnError


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, so that dots, spaces and keywords are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def sql_array(values: Iterable, element_type: str) -> str:
    """Build a SQL array literal from numbers or nested lists of numbers."""

    def to_literal(value) -> str:
        return (
            f"array({', '.join(map(to_literal, value))})"
            if isinstance(value, Iterable)
            else f"'{value}'"
        )

    return f"CAST({to_literal(values)} AS ARRAY<{element_type}>)"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Fail fast with `MissingColumnError` if ``df`` is missing any required column."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {missing_cols}; it has {actual_cols}"
        )
