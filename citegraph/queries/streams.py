"""Streaming jobs backfilled by replaying stored tables in batches, with a restart after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citegraph.operators.prepare import build_article_index, select_articles
from citegraph.runtime.checkpoints import MaterialisedTable, new_scratch_folder
from citegraph.sources.tables import read_table
from citegraph.sources.versions import VersionedTable
from citegraph.streaming import citations, graph, records
from citegraph.streaming.inbox import (
    CITATIONS_SCHEMA,
    PUBLICATIONS_SCHEMA,
    UPDATES_SCHEMA,
    StreamConfig,
)
from citegraph.streaming.replay import ReplaySource, replay

# Maps each table to its stream schema and arrival timestamp column.
STREAMS = {
    "publications": (PUBLICATIONS_SCHEMA, "indexed_at"),
    "citations": (CITATIONS_SCHEMA, "indexed_at"),
    "publication_updates": (UPDATES_SCHEMA, "received_at"),
}


def stream_prepare_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare publications incrementally as their files arrive."""
    source, output_dir, config = _prepare_backfill(spark, data_dir, "publications")
    replay(
        [source],
        lambda: records.prepare_publications(spark, source.inbox, output_dir, config),
    )
    return spark.read.parquet(output_dir)


def stream_publication_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each updated record, handling late, duplicate and out-of-order events."""
    source, output_dir, config = _prepare_backfill(
        spark, data_dir, "publication_updates"
    )
    replay(
        [source], lambda: records.track_updates(spark, source.inbox, output_dir, config)
    )
    return VersionedTable(spark, output_dir).read()


def stream_prepare_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges incrementally from the publication and citation streams."""
    citation_source, output_dir, config = _prepare_backfill(
        spark, data_dir, "citations"
    )
    pub_source = _create_backlog(spark, data_dir, "publications")
    replay(
        [pub_source, citation_source],
        lambda: graph.build_graph(
            spark, pub_source.inbox, citation_source.inbox, output_dir, config
        ),
    )
    return spark.read.parquet(output_dir).drop("batch")


def stream_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running citation and reference counts for known articles."""
    source, output_dir, config = _prepare_backfill(spark, data_dir, "citations")
    article_index = _load_article_index(spark, data_dir)
    replay(
        [source],
        lambda: graph.count_citations(article_index, source.inbox, output_dir, config),
    )
    return VersionedTable(spark, output_dir).read()


def stream_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and publish influence scores after each batch of citations."""
    source, output_dir, config = _prepare_backfill(spark, data_dir, "citations")
    article_index = _load_article_index(spark, data_dir)
    edges_dir = new_scratch_folder(spark, "edges")
    replay(
        [source],
        lambda: graph.rerank(
            article_index, source.inbox, edges_dir, output_dir, config
        ),
    )
    return VersionedTable(spark, output_dir).read()


def stream_distinct_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate citations, regardless of how often or how late duplicates arrive."""
    source, output_dir, config = _prepare_backfill(spark, data_dir, "citations")
    replay(
        [source],
        lambda: citations.deduplicate_citations(
            spark, source.inbox, output_dir, config
        ),
    )
    return spark.read.parquet(output_dir).drop("batch")


def stream_trending_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten works by number of distinct citing works in each quarter of ``indexed_at``."""
    source, output_dir, config = _prepare_backfill(spark, data_dir, "citations")
    replay(
        [source],
        lambda: citations.track_trending_works(spark, source.inbox, output_dir, config),
    )
    return VersionedTable(spark, output_dir).read()


def _load_article_index(spark: SparkSession, data_dir: str) -> MaterialisedTable:
    return build_article_index(
        select_articles(read_table(spark, data_dir, "publications"))
    )


def _create_backlog(spark: SparkSession, data_dir: str, table: str) -> ReplaySource:
    schema, arrival_col = STREAMS[table]
    df = read_table(spark, data_dir, table).select(StructType.fromDDL(schema).names)
    return ReplaySource(df, arrival_col, new_scratch_folder(spark, "inbox"))


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[ReplaySource, str, StreamConfig]:
    """Return the table's replay source, a new output directory and a stream config with one bucket per core."""
    config = StreamConfig(
        new_scratch_folder(spark, "stream"),
        buckets=spark.sparkContext.defaultParallelism,
    )
    return (
        _create_backlog(spark, data_dir, table),
        new_scratch_folder(spark, "output"),
        config,
    )
