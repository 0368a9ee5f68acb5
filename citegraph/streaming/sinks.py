"""Idempotent sinks for ``foreachBatch``, which replays a batch if the job stopped before committing it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from citegraph.runtime.checkpoints import materialise
from citegraph.sources import files
from citegraph.sources.versions import VersionedTable


def get_bucket_id(key: str, num_buckets: int) -> Column:
    """Return a ``bucket`` column that assigns each row to a hash bucket by ``key``."""
    return pmod(xxhash64(key), lit(num_buckets)).alias("bucket")


def collect_bucket_ids(df: DataFrame, key: str, num_buckets: int) -> set[int]:
    """Collect the distinct bucket ids for the ``key`` values in ``df``."""
    return {
        row.bucket
        for row in df.select(get_bucket_id(key, num_buckets)).distinct().collect()
    }


def append_idempotent(
    df: DataFrame, batch_id: int, table_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Append ``df`` to a Parquet table as a ``batch`` partition, unless that partition already exists.

    Returns the full table. The partition is written to a hidden staging path and then renamed, so it
    appears atomically. Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    partition_path = f"{table_dir}/batch={batch_id}"
    if files.exists(spark, partition_path):
        # A replayed batch must still be fully consumed for its state to be committed.
        df.write.format("noop").mode("append").save()
    else:
        staging_path = f"{table_dir}/_draft-{uuid.uuid4().hex}"
        output_df = df if partition_by is None else df.hint("rebalance", partition_by)
        output_df.write.parquet(staging_path, partitionBy=partition_by)
        files.move(spark, staging_path, partition_path)
    return (
        spark.read.schema(f"{df.schema.toDDL()}, batch BIGINT")
        .parquet(table_dir)
        .select(*df.columns, "batch")
    )


def update_idempotent(
    table: VersionedTable,
    batch_id: int,
    update_fn: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Publish ``update_fn(current version or None)``, unless this batch has already been published."""
    version = table.latest()
    if version is None or table.note(version)["batch"] < batch_id:
        table.publish(
            update_fn(None if version is None else table.read(version)),
            {"batch": batch_id},
        )


def upsert_idempotent(
    changes_df: DataFrame,
    batch_id: int,
    table_dir: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    num_buckets: int,
) -> None:
    """Upsert ``changes_df`` into the `VersionedTable` at ``table_dir``, unless this batch has already been published.

    ``merge_fn`` reduces existing and new rows to one row per ``id``. Only buckets containing a changed id
    are read and rewritten.
    """
    table = VersionedTable(changes_df.sparkSession, table_dir)
    version = table.latest()
    if version is not None and table.note(version)["batch"] >= batch_id:
        return
    merged_df = merge_fn(changes_df)
    if version is not None:
        updates_df = materialise(merged_df).frame
        merged_df = merge_fn(
            table.read(
                version, collect_bucket_ids(updates_df, "id", num_buckets)
            ).unionByName(updates_df)
        )
    table.publish_parts(
        merged_df, get_bucket_id("id", num_buckets), {"batch": batch_id}
    )
