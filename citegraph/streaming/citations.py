"""Streaming jobs that process raw citations without needing publication records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, current_timestamp, desc, row_number
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citegraph.functions.columns import aliased_exprs
from citegraph.sources.versions import VersionedTable
from citegraph.streaming.inbox import CITATIONS_SCHEMA, StreamConfig, read_input_stream
from citegraph.streaming.sinks import append_idempotent, update_idempotent


def deduplicate_citations(
    spark: SparkSession, input_dir: str, output_dir: str, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate raw id pairs across batches and append each new pair to a Parquet table."""
    pairs_df = (
        read_input_stream(spark, input_dir, CITATIONS_SCHEMA)
        .select("pub_id", "cited_id")
        .dropna()
    )
    return config.start(
        spark,
        _foreach_deduplicated_batch(
            pairs_df,
            lambda batch_df, batch_id: append_idempotent(
                batch_df, batch_id, output_dir
            ),
        ),
    )


def track_trending_works(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: StreamConfig,
    top_n: int = 10,
) -> StreamingQuery:
    """Maintain the top works by ``new_citers`` per indexing quarter in the `VersionedTable` at ``output_dir``.

    Each batch appends its counts to a table in the checkpoint directory and reads back only the affected quarters.
    """
    rank = row_number().over(
        Window.partitionBy("quarter_start").orderBy(desc("new_citers"), "cited_id")
    )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("quarter_start", "cited_id").count()
        increments_df = append_idempotent(
            counts_df,
            batch_id,
            f"{config.checkpoint}/gains",
            partition_by="quarter_start",
        )
        quarters = (
            increments_df.where(f"batch = {batch_id}")
            .select("quarter_start")
            .distinct()
            .collect()
        )
        is_affected = col("quarter_start").isin([quarter for (quarter,) in quarters])
        totals_df = (
            increments_df.where(is_affected)
            .groupBy("quarter_start", "cited_id")
            .agg(*aliased_exprs(new_citers="sum(count)"))
        )
        ranked_df = totals_df.select(
            "quarter_start", rank.alias("place"), "cited_id", "new_citers"
        )
        top_works_df = ranked_df.where(f"place <= {top_n:d}")
        table = VersionedTable(batch_df.sparkSession, output_dir)
        update_idempotent(
            table,
            batch_id,
            lambda current_df: (
                top_works_df
                if current_df is None
                else top_works_df.union(current_df.where(~is_affected))
            ),
        )

    citations_df = read_input_stream(spark, input_dir, CITATIONS_SCHEMA)
    valid_df = citations_df.where(
        "pub_id != cited_id AND cited_id != '' AND indexed_at IS NOT NULL"
    )
    citers_df = valid_df.selectExpr(
        "trunc(CAST(indexed_at AS DATE), 'quarter') AS quarter_start",
        "cited_id",
        "pub_id",
    )
    return config.start(spark, _foreach_deduplicated_batch(citers_df, update_rankings))


def _foreach_deduplicated_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with the distinct rows not seen in any earlier batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily repeated row
    does not cause skew. All rows in a batch get the same timestamp, even when the batch is replayed.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        *aliased_exprs(_is_new="min(_batch_time) = max(_batch_time)")
    )
    return flagged_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: process_batch(
            batch_df.where("_is_new").drop("_is_new"), batch_id
        )
    )
