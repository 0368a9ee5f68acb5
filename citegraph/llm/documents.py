"""Helpers for evaluating documents on a narrow projection and joining the results back to the full rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import MaterialisedTable


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text`` and any other columns the result depends on."""
    return struct("doc_id", xxhash64("text", *extra_cols).alias("content")).alias(
        "row_key"
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select the key and nest all input columns in a ``row`` struct to avoid collisions with temporary columns."""
    return docs.select(key, struct("*").alias("row"))


def drop_rejected_rows(
    docs: DataFrame, key: Column, rejected: DataFrame | MaterialisedTable
) -> DataFrame:
    """Anti-join the documents against ``rejected`` on ``row_key``, preserving all document columns."""
    return lookup_join(
        wrap_with_key(docs, key), rejected.select("row_key"), "row_key", "anti"
    ).select("row.*")
