"""Reliable checkpoints for intermediate results that must survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``. Table statistics
are collected during the write, so later steps know a table's size without another scan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

from citegraph.functions.columns import quote_identifier

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class MaterialisedTable:
    """A table on shared storage, with its row count, estimated in-memory size and any requested aggregates."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    totals: Mapping[str, Any]

    def select(self, *expressions: str) -> MaterialisedTable:
        """Select or rename columns with SQL expressions; the recorded size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: str | Column) -> MaterialisedTable:
        """Filter rows; the recorded row count and size remain upper bounds."""
        return replace(self, frame=self.frame.where(condition))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, setting it on first use.

    Falls back to a temporary folder only on a local master, where all executors share one disk.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="citegraph-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage for files that need not outlive the application."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(
    table: DataFrame | MaterialisedTable, **totals: str
) -> MaterialisedTable:
    """Checkpoint a table, computing the given SQL aggregates in the same pass."""
    if isinstance(table, MaterialisedTable):
        return table
    get_checkpoint_folder(table.sparkSession)
    observed_df, observation = _observe_metrics(table, totals)
    return _build_materialised_table(observed_df.checkpoint(), observation, totals)


def materialise_as_parquet(table: DataFrame, **totals: str) -> MaterialisedTable:
    """Like `materialise`, but write the table to Parquet and read it back.

    A checkpoint inherits the optimiser's size estimate, which is squared by every self-join. Use this
    in loops that self-join their state, since reading the files back resets the estimate.
    """
    spark = table.sparkSession
    path = new_scratch_folder(spark, "table")
    observed_df, observation = _observe_metrics(table, totals)
    observed_df.write.parquet(path)
    return _build_materialised_table(
        spark.read.schema(table.schema).parquet(path), observation, totals
    )


def measure_stored_table(table: DataFrame) -> MaterialisedTable:
    """Compute the row count and size of a table read directly from durable storage, without copying it."""
    row_count, size_in_bytes = table.selectExpr(
        "count(1)", _table_bytes_sql(table)
    ).first()
    return MaterialisedTable(table, row_count, size_in_bytes, {})


def truncate_lineage(table: DataFrame) -> DataFrame:
    """Truncate the logical plan of ``table`` with a lazy checkpoint.

    Several loop iterations then run as one Spark job, each planned once. Until the loop next
    materialises its state, a lost partition is recomputed from the last checkpoint.
    """
    return table.checkpoint(eager=False)


def _observe_metrics(
    table: DataFrame, totals: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    aggregates = {"_rows": "count(1)", "_bytes": _table_bytes_sql(table), **totals}
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return table.observe(observation, *metrics), observation


def _build_materialised_table(
    stored_df: DataFrame, observation: Observation, totals: Mapping[str, str]
) -> MaterialisedTable:
    metrics = observation.get
    return MaterialisedTable(
        stored_df,
        metrics["_rows"],
        metrics["_bytes"],
        {name: metrics[name] for name in totals},
    )


def _table_bytes_sql(table: DataFrame) -> str:
    return f"coalesce(sum({_row_bytes_sql(table.schema)}), 0)"


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    return " + ".join(
        [
            "8L",
            *(
                _value_bytes_sql(prefix + quote_identifier(field.name), field.dataType)
                for field in schema
            ),
        ]
    )


def _value_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in a row: an 8-byte word plus any variable-length content.

    Casting to string is slow and overestimates the size, so it is only used as a fallback.
    """
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType) and len(
        {name.lower() for name in data_type.names}
    ) == len(data_type):
        content_bytes_sql = _row_bytes_sql(data_type, f"{value_sql}.")
    elif isinstance(data_type, ArrayType) and (
        element_bytes := _fixed_element_bytes(data_type.elementType)
    ):
        content_bytes_sql = f"{element_bytes}L * array_size({value_sql})"
    elif isinstance(data_type, (ArrayType, MapType, StructType, UserDefinedType)):
        content_bytes_sql = f"4L * octet_length(CAST({value_sql} AS STRING))"
    else:
        return "8"
    return f"16 + coalesce({content_bytes_sql}, 0)"


def _fixed_element_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width array element (numeric or all-numeric struct), otherwise None."""
    if isinstance(data_type, StructType) and all(
        isinstance(field.dataType, NumericType) for field in data_type
    ):
        return 16 + 8 * len(data_type)
    return 8 if isinstance(data_type, NumericType) else None
