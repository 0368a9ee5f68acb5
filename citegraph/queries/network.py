"""Citation counts, rankings and structural analysis of the article citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.graph import (
    components,
    hits,
    lineage,
    main_path,
    overlap,
    ranking,
    sweeps,
)
from citegraph.graph.layout import materialize_edges
from citegraph.graph.restart import restartable_pagerank
from citegraph.operators.joins import join_edge_endpoints
from citegraph.plans import perspectives
from citegraph.plans.corpus import Corpus
from citegraph.reports import citations
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources.tables import read_table


def citation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's in-degree and out-degree without the cost of running PageRank."""
    return citations.citation_degrees(Corpus.read(spark, data_dir).edges)


def citation_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the citation lag distribution per cited year, showing the age bias that normalisation removes."""
    return citations.citation_lag_profile(Corpus.read(spark, data_dir).edges)


def early_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations in each article's first two and five years, for fixed-window comparison across ages."""
    return citations.early_citations(Corpus.read(spark, data_dir).edges)


def pagerank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with damping 0.85, stopping after five iterations and then resuming from the checkpoint."""
    edges = materialize_edges(Corpus.read(spark, data_dir).edges)
    checkpoint_dir = new_scratch_folder(spark, "progress")
    settings = ranking.RankSettings(damping=0.85)
    restartable_pagerank(edges, checkpoint_dir, settings, stop_after=5)
    return restartable_pagerank(edges, checkpoint_dir, settings).ranking.scores.select(
        "id", "influence_score"
    )


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's influence with damping factors 0.3, 0.5 and 0.85."""
    sweep_scores = sweeps.damping_sweep(
        Corpus.read(spark, data_dir).edges, dampings=(0.3, 0.5, 0.85)
    )
    return sweep_scores.selectExpr(
        "CAST(round(100 * damping) AS INT) AS damping_percent",
        "id",
        "influence_score",
        "ratio_to_default",
    )


def approx_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PageRank so that, on any graph, at least 99% of scores are within 5% of their converged values."""
    estimate = ranking.pagerank(
        Corpus.read(spark, data_dir).edges, ranking.RankSettings.approximate(0.05, 0.99)
    )
    return estimate.scores.select("id", "influence_score")


def sector_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the prior work that each funding sector builds on, using personalised PageRank."""
    return perspectives.rank_by_sector(
        Corpus.read(spark, data_dir), *_read_funding_tables(spark, data_dir)
    )


def recency_weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's recency-weighted PageRank as of 2025-01-01."""
    return perspectives.rank_with_recency_weights(
        Corpus.read(spark, data_dir), today="2025-01-01"
    )


def journal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank journals by PageRank on the journal-to-journal citation graph."""
    return perspectives.rank_journals(Corpus.read(spark, data_dir))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weakly connected components to identify articles disconnected from the main component."""
    return components.weak_components(Corpus.read(spark, data_dir).edges)


def citation_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of the longest reference chain starting from each article."""
    return lineage.citation_depth(Corpus.read(spark, data_dir).edges)


def funder_downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles downstream of each funder's outputs by citation generation."""
    grant_outputs, funders = _read_funding_tables(spark, data_dir)
    seeds = perspectives.get_funded_works(grant_outputs, funders.select("funder_id"))
    return lineage.downstream_generations(
        Corpus.read(spark, data_dir).edges, seeds, ["funder_id"]
    )


def approx_indirect_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many later articles cite each article directly or transitively."""
    return lineage.approximate_reach(Corpus.read(spark, data_dir).edges)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS scores to identify authoritative articles and the hub articles that cite them."""
    return hits.compute_hits(Corpus.read(spark, data_dir).edges)


def disruption_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disruption scores, which measure whether later articles cite a work with or without its references."""
    return overlap.disruption_scores(Corpus.read(spark, data_dir).edges)


def co_citation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of articles co-cited by at least three works."""
    return overlap.co_citation_pairs(Corpus.read(spark, data_dir).edges)


def citation_main_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths through each citation and find the main path, including late-arriving data.

    To guarantee a DAG, keep only citations whose target's earliest date precedes the source's earliest date.
    """
    corpus = Corpus.read_with_supplement(spark, data_dir)
    dated_edges = join_edge_endpoints(
        materialize_edges(corpus.edges).frame, corpus.earliest_dates
    )
    return main_path.main_path(dated_edges.where("target_date < source_date"))


def _read_funding_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "grant_outputs"), read_table(
        spark, data_dir, "funders"
    )
