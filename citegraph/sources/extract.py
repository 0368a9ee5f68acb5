"""The folder layout of a bulk extract: ``<root>/<shard>/<table folder>/*.parquet``."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citegraph.functions.columns import require_columns
from citegraph.runtime.session import run_concurrently, override_session_settings
from citegraph.sources import files

# Folder names of the two tables within each shard.
PUBLICATIONS_FOLDER = "publications"
CITATIONS_FOLDER = "pubs_references"

# Use concurrent output writers to avoid a sort, and disable dictionary encoding because ids are nearly unique.
BULK_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Extract:
    """Glob patterns or plain paths for the two input tables of a run."""

    publications: str
    citations: str

    @classmethod
    def sharded(cls, root: str, shard: int | str = "*") -> Extract:
        """Build the glob patterns for one or all shards of an extract in the standard layout."""
        return cls(
            shard_pattern(root, PUBLICATIONS_FOLDER, shard),
            shard_pattern(root, CITATIONS_FOLDER, shard),
        )


def shard_pattern(root: str, folder: str, shard: int | str = "*") -> str:
    """Return the glob pattern that matches a table's files in one or all shards."""
    return f"{root}/{shard}/{folder}/*.parquet"


def write_extract(
    root: str, tables: Mapping[str, DataFrame], *, one_file_per_shard: bool = False
) -> None:
    """Write tables with a ``shard`` column to a new extract, each under its folder name, preserving column types.

    Shard 0 always has a file for every table, even if empty, so that glob patterns match. Without
    ``one_file_per_shard`` there is no shuffle, and a large shard is written by many tasks.
    """
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(_write_shards, table, root, name, one_file_per_shard)
        for name, table in tables.items()
    ]
    with override_session_settings(spark, BULK_COPY_SETTINGS):
        run_concurrently(spark, write_actions)


def _write_shards(
    table: DataFrame, root: str, folder: str, one_file_per_shard: bool
) -> None:
    """Stage all shards in one pass, then move Spark's ``key=value`` partition folders into the extract layout."""
    require_columns(table, ["shard"], folder)
    spark = table.sparkSession
    staging_path = f"{root}/_drafts/{uuid.uuid4().hex}"
    df = table.repartition("shard") if one_file_per_shard else table
    df.withColumn("shard_folder", col("shard")).write.partitionBy(
        "shard_folder"
    ).parquet(staging_path)

    shards = [
        name.removeprefix("shard_folder=")
        for name in files.list_folder(spark, staging_path)
        if "=" in name
    ]
    for shard in shards:
        files.move(
            spark, f"{staging_path}/shard_folder={shard}", f"{root}/{shard}/{folder}"
        )
    if "0" not in shards:
        table.limit(0).write.parquet(f"{root}/0/{folder}")
