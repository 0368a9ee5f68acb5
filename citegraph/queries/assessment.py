"""Reports on age-adjusted scores by article, funder and journal, and evaluations of the metrics themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.graph.layout import materialize_edges
from citegraph.graph.ranking import DEFAULT_RANK_SETTINGS, pagerank
from citegraph.plans.corpus import Corpus
from citegraph.reports import evaluation, portfolios, standings
from citegraph.sources.tables import read_table


def impact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's rank and percentile across the corpus."""
    return standings.percentiles(Corpus.read(spark, data_dir).article_scores)


def top_articles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 articles per year by age-adjusted influence, with their titles."""
    corpus = Corpus.read(spark, data_dir)
    return standings.top_by_year(corpus.article_scores, corpus.article_details("title"))


def influence_beyond_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose age-adjusted influence is much higher than their citation counts suggest."""
    return standings.influence_beyond_citations(Corpus.read(spark, data_dir).ranked)


def influence_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sources of each cited article's influence, including its top contributor's share."""
    edges = materialize_edges(Corpus.read(spark, data_dir).edges)
    return standings.influence_sources(
        edges.frame, pagerank(edges).scores, DEFAULT_RANK_SETTINGS.damping
    )


def log_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of the non-negative score for each year."""
    return standings.log_score_histogram(Corpus.read(spark, data_dir).normalised)


def age_bias_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each metric's top 1% across 40 equal-sized age groups."""
    return evaluation.age_bias_profile(Corpus.read(spark, data_dir).adjusted)


def milestone_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's recall of expert-labelled milestone articles."""
    return evaluation.milestone_recall(
        Corpus.read(spark, data_dir).article_scores,
        read_table(spark, data_dir, "expert_labels"),
    )


def metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of raw and age-adjusted influence with citation counts for each year."""
    return evaluation.metric_agreement(Corpus.read(spark, data_dir).adjusted)


def funder_portfolio_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare funders by the age-adjusted influence of the articles they funded."""
    grant_outputs = read_table(spark, data_dir, "grant_outputs")
    funders = read_table(spark, data_dir, "funders")
    return portfolios.funder_portfolios(
        impact_percentiles(spark, data_dir), grant_outputs, funders
    )


def funder_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each funder's mean score, since a few articles dominate small portfolios."""
    grant_outputs = read_table(spark, data_dir, "grant_outputs")
    funders = read_table(spark, data_dir, "funders")
    return portfolios.funder_score_intervals(
        Corpus.read(spark, data_dir).article_scores, grant_outputs, funders
    )


def funded_versus_unfunded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each funder's article scores with same-journal, same-year controls that have no reported funding."""
    corpus = Corpus.read(spark, data_dir)
    grant_outputs = read_table(spark, data_dir, "grant_outputs")
    funders = read_table(spark, data_dir, "funders")
    return portfolios.funded_versus_unfunded(
        corpus.article_scores.join(corpus.journals, "id"), grant_outputs, funders
    )


def grant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each grant's outputs and identify the most influential one."""
    return portfolios.grant_summaries(
        impact_percentiles(spark, data_dir),
        read_table(spark, data_dir, "grant_outputs"),
    )


def journal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate age-adjusted influence and raw citation counts by journal and year."""
    corpus = Corpus.read(spark, data_dir)
    return portfolios.journal_impact(corpus.article_scores, corpus.journals)
