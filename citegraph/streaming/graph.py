"""Streaming jobs that maintain the citation graph, citation counts and PageRank scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from citegraph.functions.columns import aliased_exprs
from citegraph.graph.ranking import DEFAULT_RANK_SETTINGS, RankSettings, pagerank
from citegraph.operators.joins import fits_broadcast, lookup_join
from citegraph.operators.prepare import (
    select_citation_columns,
    build_dated_edges,
    build_article_index,
    select_articles,
)
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    measure_stored_table,
    materialise,
)
from citegraph.sources.versions import VersionedTable
from citegraph.streaming.inbox import (
    CITATIONS_SCHEMA,
    PUBLICATIONS_SCHEMA,
    StreamConfig,
    read_input_stream,
)
from citegraph.streaming.sinks import (
    append_idempotent,
    get_bucket_id,
    collect_bucket_ids,
    update_idempotent,
    upsert_idempotent,
)


def build_graph(
    spark: SparkSession,
    publications_dir: str,
    citations_dir: str,
    output_dir: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Append each edge to a Parquet table once its citation and both endpoint records have arrived.

    ``ready_at`` is the latest ``indexed_at`` of the three. All input is retained in tables in the checkpoint
    directory, since a later record for either endpoint may add more edges. A stream-stream join would also
    retain it, but would put all citations of a highly cited work under a single state store key.

    Records are bucketed by id, and citations once by each endpoint. A batch reads only the citations that
    could match its new records, and only the records in the buckets of those citations' endpoints.
    """
    articles_stream = select_articles(
        read_input_stream(spark, publications_dir, PUBLICATIONS_SCHEMA),
        keep=["indexed_at"],
    )
    citations_stream = select_citation_columns(
        read_input_stream(spark, citations_dir, CITATIONS_SCHEMA), keep=["indexed_at"]
    )
    combined_stream = articles_stream.unionByName(
        citations_stream, allowMissingColumns=True
    )
    num_buckets = config.bucket_count(spark)

    def append_edges(batch_df: DataFrame, batch_id: int) -> None:
        def append_bucketed(df: DataFrame, key: str) -> DataFrame:
            return append_idempotent(
                df.select("*", get_bucket_id(key, num_buckets)),
                batch_id,
                f"{config.checkpoint}/{key}",
                "bucket",
            )

        articles_df = append_bucketed(
            batch_df.select("pub_id", "floor_date", "indexed_at").where(
                "floor_date IS NOT NULL"
            ),
            "pub_id",
        )
        new_citations_df = batch_df.select(
            "citing_id", "cited_id", "indexed_at"
        ).dropna(subset=["citing_id", "cited_id"])
        citations_by_endpoint = {
            endpoint: append_bucketed(new_citations_df, endpoint)
            for endpoint in ("citing_id", "cited_id")
        }

        previous_citations = {
            endpoint: stored_df.where(f"batch < {batch_id}")
            for endpoint, stored_df in citations_by_endpoint.items()
        }
        affected_df = _get_affected_citations(
            previous_citations, articles_df.where(f"batch = {batch_id}"), num_buckets
        )
        candidates_df = materialise(
            citations_by_endpoint["citing_id"]
            .where(f"batch = {batch_id}")
            .unionByName(affected_df)
        ).frame

        required_buckets = collect_bucket_ids(
            candidates_df.selectExpr("explode(array(citing_id, cited_id)) AS pub_id"),
            "pub_id",
            num_buckets,
        )
        index = build_article_index(
            articles_df.where(col("bucket").isin(required_buckets)),
            keep=["indexed_at", "batch"],
        )
        resolved_df = build_dated_edges(candidates_df, index).where(
            f"greatest(batch, source_batch, target_batch) = {batch_id}"
        )
        edges_df = resolved_df.selectExpr(
            "source",
            "target",
            "greatest(indexed_at, source_indexed_at, target_indexed_at) AS ready_at",
        )
        append_idempotent(edges_df, batch_id, output_dir)

    return config.start(spark, combined_stream.writeStream.foreachBatch(append_edges))


def _get_affected_citations(
    citations_by_endpoint: Mapping[str, DataFrame],
    new_articles_df: DataFrame,
    num_buckets: int,
) -> DataFrame:
    """Return a superset of the stored citations with an endpoint in ``new_articles_df``, each stored row once.

    Id hashes are used as the join key because they are smaller. If even the hashes are too large to broadcast
    and no bucket can be pruned, filtering costs more than joining every citation, so all are returned.
    """
    id_hashes = materialise(
        new_articles_df.select(xxhash64("pub_id").alias("hash")).distinct()
    )
    affected_buckets = collect_bucket_ids(new_articles_df, "pub_id", num_buckets)
    if len(affected_buckets) == num_buckets and not fits_broadcast(id_hashes):
        return citations_by_endpoint["citing_id"]

    def filter_by_endpoint(
        citations_df: DataFrame, endpoint: str, how: str
    ) -> DataFrame:
        return lookup_join(
            citations_df.withColumn("hash", xxhash64(endpoint)), id_hashes, "hash", how
        ).drop("hash")

    citing_matches_df, cited_matches_df = (
        filter_by_endpoint(
            citations_by_endpoint[endpoint].where(col("bucket").isin(affected_buckets)),
            endpoint,
            "semi",
        )
        for endpoint in ("citing_id", "cited_id")
    )
    return citing_matches_df.unionByName(
        filter_by_endpoint(cited_matches_df, "citing_id", "anti")
    )


def count_citations(
    index: MaterialisedTable, input_dir: str, output_dir: str, config: StreamConfig
) -> StreamingQuery:
    """Maintain each article's degrees and ``last_cited_at`` in the `VersionedTable` at ``output_dir``.

    Incoming citations are filtered against ``index``, the known articles from `build_article_index`.
    """
    spark = index.frame.sparkSession
    num_buckets = config.bucket_count(spark)

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("id").agg(
            *aliased_exprs(
                in_degree="sum(in_degree)",
                out_degree="sum(out_degree)",
                last_cited_at="max(last_cited_at)",
            )
        )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        endpoints_df = build_dated_edges(
            select_citation_columns(batch_df, keep=["indexed_at"]), index
        ).selectExpr(
            "stack(2, source, 0L, 1L, NULL, target, 1L, 0L, indexed_at) AS (id, in_degree, out_degree, last_cited_at)"
        )
        upsert_idempotent(
            endpoints_df, batch_id, output_dir, aggregate_counts, num_buckets
        )

    return config.start(
        spark,
        read_input_stream(spark, input_dir, CITATIONS_SCHEMA).writeStream.foreachBatch(
            upsert_counts
        ),
    )


def rerank(
    index: MaterialisedTable,
    input_dir: str,
    edges_dir: str,
    output_dir: str,
    config: StreamConfig,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> StreamingQuery:
    """Append each batch's edges to ``edges_dir`` and publish PageRank scores for the full graph to ``output_dir``."""
    spark = index.frame.sparkSession

    def publish_scores(batch_df: DataFrame, batch_id: int) -> None:
        new_edges_df = build_dated_edges(
            select_citation_columns(batch_df), index
        ).select("source", "target")
        all_edges = measure_stored_table(
            append_idempotent(new_edges_df, batch_id, edges_dir).drop("batch")
        )
        update_idempotent(
            VersionedTable(batch_df.sparkSession, output_dir),
            batch_id,
            lambda _: pagerank(all_edges, settings).scores,
        )

    return config.start(
        spark,
        read_input_stream(spark, input_dir, CITATIONS_SCHEMA).writeStream.foreachBatch(
            publish_scores
        ),
    )
