"""Streaming jobs that ingest and update publication records."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from citegraph.functions.dates import DEFAULT_SEED
from citegraph.operators.prepare import build_dated_publications, select_articles
from citegraph.operators.updates import latest_changes, record_changes
from citegraph.streaming.inbox import (
    PUBLICATIONS_SCHEMA,
    UPDATES_SCHEMA,
    StreamConfig,
    read_input_stream,
)
from citegraph.streaming.sinks import upsert_idempotent


def prepare_publications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: StreamConfig,
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Clean incoming articles and append them to a table from which an impact run can resume."""
    prepared_df = build_dated_publications(
        select_articles(read_input_stream(spark, input_dir, PUBLICATIONS_SCHEMA)), seed
    )
    return config.start(
        spark, prepared_df.writeStream.format("parquet").option("path", output_dir)
    )


def track_updates(
    spark: SparkSession, input_dir: str, output_dir: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest change for each updated record into the `VersionedTable` at ``output_dir``.

    Deletes are retained as tombstones so that an older, late-arriving change cannot restore the record.
    """
    changes_df = record_changes(read_input_stream(spark, input_dir, UPDATES_SCHEMA))
    num_buckets = config.bucket_count(spark)

    def upsert_latest_changes(batch_df: DataFrame, batch_id: int) -> None:
        upsert_idempotent(batch_df, batch_id, output_dir, latest_changes, num_buckets)

    return config.start(
        spark, changes_df.writeStream.foreachBatch(upsert_latest_changes)
    )
