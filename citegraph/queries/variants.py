"""Variants of the age-normalised score under alternative assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.operators.normalise import compute_z_scores_all_ages
from citegraph.plans import variants
from citegraph.plans.corpus import Corpus
from citegraph.runtime.checkpoints import new_scratch_folder

HISTORY_CUTOFFS = ("2010-01-01", "2015-01-01", "2020-01-01", "2025-01-01")


def impact_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each article's score against peers of similar age in the same research field."""
    return variants.impact_by_field(Corpus.read(spark, data_dir))


def impact_all_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ranked articles, flagging the oldest and newest as provisional."""
    ranked = Corpus.read(spark, data_dir).ranked.select(
        "id", "publication_date", "influence_score"
    )
    return compute_z_scores_all_ages(ranked, "influence_score")


def impact_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores after deduplicating publications by id and citations by (citing, cited) pair."""
    corpus = Corpus.read(spark, data_dir)
    return variants.impact_without_repeats(corpus.publications, corpus.citations)


def impact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's score at each of `HISTORY_CUTOFFS`, along with its score at the previous cutoff."""
    output_dir = new_scratch_folder(spark, "history")
    variants.write_history(Corpus.read(spark, data_dir), HISTORY_CUTOFFS, output_dir)
    return variants.read_history(spark, output_dir)


def imputation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each article's score varies across five date imputation seeds."""
    return variants.imputation_sensitivity(
        Corpus.read(spark, data_dir), seeds=range(1, 6)
    )
