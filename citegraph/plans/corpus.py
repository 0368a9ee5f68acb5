"""The stages of the impact pipeline as tables, for analyses that need its intermediate results."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citegraph.functions.columns import aliased_exprs
from citegraph.functions.ids import try_parse_numeric_id
from citegraph.graph.ranking import DEFAULT_RANK_SETTINGS, RankSettings, pagerank
from citegraph.operators.normalise import scaled_to_unit, compute_z_scores
from citegraph.operators.prepare import (
    select_citation_columns,
    build_dated_edges,
    build_dated_publications,
    build_article_index,
    select_articles,
)
from citegraph.plans.impact import with_publication_dates
from citegraph.runtime.checkpoints import MaterialisedTable, materialise
from citegraph.sources.tables import read_table


@dataclass(frozen=True)
class Corpus:
    """Raw publications and citations with the standard column names.

    Each stage is computed lazily and cached, so several reports can share one ranking.
    Unlike the impact pipeline, a corpus is ranked even if its graph has cycles.
    """

    publications: DataFrame
    citations: DataFrame
    settings: RankSettings = DEFAULT_RANK_SETTINGS

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Corpus:
        """Read publications and citations from a directory of flat tables."""
        return cls(
            read_table(spark, data_dir, "publications"),
            read_table(spark, data_dir, "citations"),
        )

    @classmethod
    def read_with_supplement(cls, spark: SparkSession, data_dir: str) -> Corpus:
        """Read both tables and union each with its late-arriving records from ``<table>_supplement``."""

        def read_and_union(table_name: str) -> DataFrame:
            supplement_df = read_table(spark, data_dir, f"{table_name}_supplement")
            return read_table(spark, data_dir, table_name).unionByName(
                supplement_df, allowMissingColumns=True
            )

        return cls(read_and_union("publications"), read_and_union("citations"))

    @cached_property
    def articles(self) -> DataFrame:
        """The article records: ``pub_id``, ``date_text`` and ``floor_date``."""
        return select_articles(self.publications)

    @cached_property
    def index(self) -> MaterialisedTable:
        """The dated article records: ``pub_id``, the numeric id ``number`` and the floor ``date``."""
        return build_article_index(self.articles)

    @cached_property
    def earliest_dates(self) -> MaterialisedTable:
        """The earliest floor ``date`` for each dated article ``id``."""
        return materialise(
            self.index.frame.groupBy(*aliased_exprs(id="number")).agg(
                *aliased_exprs(date="min(date)")
            )
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The chronologically valid citations: ``source``, ``target``, ``source_date`` and ``target_date``."""
        return build_dated_edges(select_citation_columns(self.citations), self.index)

    @cached_property
    def scores(self) -> DataFrame:
        """One row per vertex: ``id``, ``influence_score``, ``in_degree`` and ``out_degree``."""
        return pagerank(self.edges, self.settings).scores

    @cached_property
    def ranked(self) -> DataFrame:
        """`scores` with the ``publication_date`` and ``_min_date`` of each record."""
        return materialise(
            with_publication_dates(self.scores, build_dated_publications(self.articles))
        ).frame

    @cached_property
    def adjusted(self) -> DataFrame:
        """The rows of `ranked` that get an age-adjusted score, ``rescaled_pr``."""
        return compute_z_scores(self.ranked, "influence_score").rows

    @cached_property
    def normalised(self) -> DataFrame:
        """`adjusted` with the non-negative score ``nn_rescaled_pr``."""
        return scaled_to_unit(self.adjusted, "rescaled_pr", "nn_rescaled_pr")

    @cached_property
    def article_scores(self) -> DataFrame:
        """`adjusted` aggregated to one row per id by `aggregate_article_scores`."""
        return aggregate_article_scores(self.adjusted)

    @cached_property
    def journals(self) -> DataFrame:
        """The minimum ``journal_id`` for each article ``id`` that has a journal."""
        article_journals = self.article_details("journal_id").where(
            "journal_id IS NOT NULL"
        )
        return article_journals.groupBy("id").agg(
            *aliased_exprs(journal_id="min(journal_id)")
        )

    def article_details(self, *columns: str) -> DataFrame:
        """Select the numeric ``id`` and the given columns from the article records."""
        records = select_articles(self.publications, keep=columns)
        return records.select(try_parse_numeric_id("pub_id").alias("id"), *columns)


def aggregate_article_scores(
    adjusted_df: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate each id to its earliest ``pub_year`` and maximum ``score``, ``influence_score`` and ``in_degree``."""
    return adjusted_df.groupBy(*by, "id").agg(
        *aliased_exprs(
            pub_year="year(min(publication_date))",
            score="max(rescaled_pr)",
            influence_score="max(influence_score)",
            in_degree="max(in_degree)",
        )
    )
