"""Load tables from a data directory in the formats the jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.operators.prepare import DEFAULT_COLUMNS
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources.extract import (
    CITATIONS_FOLDER,
    PUBLICATIONS_FOLDER,
    Extract,
    write_extract,
)
from citegraph.sources.tables import read_table, get_table_path

GRAPH_KEYS = ("graph_name",)


def export_shards(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    one_file_per_shard: bool = False,
) -> str:
    """Write the named tables as a new sharded extract and return its root directory."""
    root = new_scratch_folder(spark, "extract")
    tables_by_folder = {
        CITATIONS_FOLDER if name == "citations" else name: read_table(
            spark, data_dir, name
        )
        for name in table_names
    }
    write_extract(root, tables_by_folder, one_file_per_shard=one_file_per_shard)
    return root


def create_sharded_extract(
    spark: SparkSession, data_dir: str, shard: int | str = "*"
) -> Extract:
    """Export the publication and citation columns required by a run as a sharded extract."""
    root = new_scratch_folder(spark, "extract")
    columns = DEFAULT_COLUMNS
    publications = read_table(spark, data_dir, "publications").select(
        columns.id, columns.date, columns.type, "shard"
    )
    citations = read_table(spark, data_dir, "citations").select(
        columns.citing, columns.cited, "shard"
    )
    write_extract(
        root, {PUBLICATIONS_FOLDER: publications, CITATIONS_FOLDER: citations}
    )
    return Extract.sharded(root, shard)


def get_flat_extract(data_dir: str) -> Extract:
    """Return an extract that reads the publications and citations tables in place."""
    return Extract(
        get_table_path(data_dir, "publications"), get_table_path(data_dir, "citations")
    )


def read_edge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user-supplied edge lists, with each graph identified by `GRAPH_KEYS`."""
    return read_table(spark, data_dir, "graph_edges").selectExpr(
        "graph_name", "source_id AS source", "target_id AS target"
    )
