"""Row numbering over a whole table or very large groups, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from citegraph.functions.columns import sql_array
from citegraph.operators.joins import with_group_aggregates
from citegraph.runtime.checkpoints import MaterialisedTable, materialise

# monotonically_increasing_id stores the row number in this many low bits, with the partition id above them.
ROW_BITS = 33


def with_global_position(
    df: DataFrame, sort_cols: Sequence[str | Column]
) -> MaterialisedTable:
    """Add ``position``, a zero-based row number ordered by ``sort_cols``. Ties are broken arbitrarily.

    Rows are range-partitioned, numbered within each partition, then offset by the row counts of the
    preceding partitions. The numbers are checkpointed so that task retries cannot change them. The input
    partition id is the last range key, which spreads a skewed sort key across several tasks.
    """
    partitioned = materialise(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
        .withColumn("position", monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(position, {ROW_BITS}) AS INT)"
    # Only one count per partition is collected to the driver.
    partition_sizes = dict(
        partitioned.frame.groupBy(expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset_sql = f"{sql_array(offsets, 'BIGINT')}[{partition_id_sql}]"
    positioned_df = partitioned.frame.withColumn(
        "position", expr(f"{offset_sql} + position % {2**ROW_BITS}")
    )
    return MaterialisedTable(
        positioned_df, partitioned.rows, partitioned.size_in_bytes, {}
    )


def assign_batches(
    df: DataFrame, sort_cols: Sequence[str], batch_size: int
) -> tuple[MaterialisedTable, list[int]]:
    """Assign each row a ``batch`` and a ``slot`` within it. Also returns the batch sizes, ``[0]`` for empty input."""
    ordered = with_global_position(df, sort_cols)
    batched = ordered.select(
        "*",
        f"position DIV {batch_size} AS batch",
        f"CAST(position % {batch_size} AS INT) AS slot",
    )
    return batched, [
        min(batch_size, ordered.rows - start)
        for start in range(0, max(ordered.rows, 1), batch_size)
    ]


def with_group_position(
    df: DataFrame, by: Sequence[str], sort_cols: Sequence[str | Column]
) -> DataFrame:
    """Add the zero-based ``position`` within each group and the group's row count, ``group_rows``."""
    ordered_df = with_global_position(df, [*by, *sort_cols]).frame
    group_stats_df = with_group_aggregates(
        ordered_df, by, _first="min(position)", group_rows="count(1)"
    )
    return group_stats_df.withColumn("position", expr("position - _first")).drop(
        "_first"
    )
