"""PageRank variants for a corpus: personalised by funding sector, recency-weighted and journal-level."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.functions.dates import parse_day
from citegraph.functions.ids import parse_canonical_id
from citegraph.graph.ranking import pagerank
from citegraph.graph.sweeps import personalised_views
from citegraph.operators.joins import lookup_join
from citegraph.operators.prepare import select_citation_columns, build_dated_edges
from citegraph.plans.corpus import Corpus
from citegraph.runtime.checkpoints import MaterialisedTable, materialise


def get_funded_works(grant_outputs: DataFrame, funders: DataFrame) -> DataFrame:
    """Return the numeric ``id`` of every grant output with a known funder, joined to that funder's columns."""
    valid_outputs = grant_outputs.select(
        "funder_id", parse_canonical_id("pub_id").alias("id")
    ).where("id IS NOT NULL")
    return lookup_join(valid_outputs, funders, "funder_id")


def rank_by_sector(
    corpus: Corpus, grant_outputs: DataFrame, funders: DataFrame
) -> DataFrame:
    """Compute personalised PageRank for each ``sector``, seeded with the articles it ``funded``."""
    funded_works = get_funded_works(
        grant_outputs, funders.select("funder_id", "sector")
    )
    seeds = funded_works.selectExpr("sector", "id", "1D AS weight").distinct()
    scores = personalised_views(corpus.edges, seeds, "sector", corpus.settings)
    return scores.selectExpr("sector", "id", "weight > 0 AS funded", "influence_score")


def rank_with_recency_weights(
    corpus: Corpus, today: str | datetime.date, half_life_days: int = 730
) -> DataFrame:
    """Compute PageRank with age-decayed teleport weights, as in Walker, Xie, Yan and Maslov's CiteRank (2007)."""
    age_days_sql = f"greatest(datediff(DATE '{parse_day(today)}', min(date)), 0)"
    weights = corpus.index.frame.groupBy(*aliased_exprs(id="number")).agg(
        *aliased_exprs(weight=f"pow(0.5, {age_days_sql} / {half_life_days})")
    )
    return pagerank(corpus.edges, corpus.settings, teleport=weights).scores.select(
        "id", "influence_score"
    )


def rank_journals(corpus: Corpus) -> DataFrame:
    """Rank journals by the citations between them, excluding journal self-citations."""
    return pagerank(
        build_journal_edges(corpus), corpus.settings
    ).scores.withColumnRenamed("id", "journal_id")


def build_journal_edges(corpus: Corpus) -> MaterialisedTable:
    """Count the citations (``copies``) between each pair of distinct ``source`` and ``target`` journals.

    Journal ids are added to the article index, so one lookup returns both an endpoint's date and its journal.
    """
    index = materialise(
        lookup_join(
            corpus.index.frame,
            corpus.journals.withColumnRenamed("id", "number"),
            "number",
            "left",
        )
    )
    edges = build_dated_edges(select_citation_columns(corpus.citations), index)
    # Comparing the endpoints forces id parsing, so a non-numeric id fails the job as it does for any other use of the edges.
    citation_counts = edges.groupBy("source_journal_id", "target_journal_id").agg(
        *aliased_exprs(copies="count_if(source != target)")
    )
    return materialise(citation_counts.toDF("source", "target", "copies")).where(
        "source != target"
    )
