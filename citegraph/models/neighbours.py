"""Imputing an article's missing year or research field from its neighbours in the citation graph.

Both use the same naive Bayes model. Each labelled neighbour contributes a feature (``kind``, ``clue``), such as
"cites a work from 2011", and the model estimates the likelihood of each feature given each label. Only observed
feature-label pairs are stored, so training and prediction reduce to grouped counts and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, median, xxhash64

from citegraph.functions.columns import aliased_exprs
from citegraph.models.outcome import Predictions, reported
from citegraph.operators.joins import lookup_join, with_group_aggregates
from citegraph.operators.prepare import (
    select_citation_columns,
    join_citation_endpoints,
    select_articles,
)
from citegraph.runtime.checkpoints import materialise

HOLDOUT_PREDICATE = "endswith(pub_id, '0')"

# Interpolation weight of a label's own feature frequencies relative to the overall frequencies.
TRUST_ODDS = 20

# Added to each label's total feature count to shrink the estimates for labels with few observations.
PRIOR_PSEUDO_COUNT = 50


def estimate_years(publications: DataFrame, citations: DataFrame) -> Predictions:
    """Predict ``estimated_year`` for article ids without a ``known_year``, and for a 10% holdout set."""
    works = (
        select_articles(publications)
        .groupBy("pub_id")
        .agg(*aliased_exprs(known="year(min(floor_date))"))
    )
    works = _with_training_labels(works)
    odds = _compute_log_posteriors(works, citations).selectExpr(
        "*",
        "exp(log_posterior - max(log_posterior) OVER (PARTITION BY pub_id)) AS odds",
    )
    cdf = odds.selectExpr(
        "*",
        "sum(odds) OVER (PARTITION BY pub_id ORDER BY label) / sum(odds) OVER (PARTITION BY pub_id) AS quantile",
    )
    medians = (
        cdf.where("round(quantile, 9) >= 0.5")
        .groupBy("pub_id")
        .agg(*aliased_exprs(predicted="min(label)"))
    )
    (median_year,) = works.selectExpr("CAST(percentile(label, 0.5) AS INT)").first()
    predictions = _fill_missing_predictions(works, medians, median_year)

    metrics = predictions.select(
        expr("count(known) AS held_out"),
        expr("median(abs(predicted - known)) AS median_error"),
        median(F.abs(col("known") - lit(median_year).cast("double"))).alias(
            "median_year_median_error"
        ),
    ).first()
    return reported(
        "year estimate",
        predictions.toDF("pub_id", "known_year", "estimated_year"),
        metrics.asDict(),
    )


def infer_fields(publications: DataFrame, citations: DataFrame) -> Predictions:
    """Infer ``predicted_field`` for article ids without a primary ``known_field``, and for a 10% holdout set."""
    articles = select_articles(publications, keep=["research_fields", "journal_id"])
    works = _with_training_labels(
        articles.groupBy("pub_id").agg(
            *aliased_exprs(
                known="min(get(research_fields, 0))", journal="min(journal_id)"
            )
        )
    )
    journal_features = works.where("journal IS NOT NULL").selectExpr(
        "pub_id", "label", "'journal' AS kind", "xxhash64(journal) AS clue"
    )
    top_labels = (
        _compute_log_posteriors(works, citations, journal_features)
        .groupBy("pub_id")
        .agg(
            *aliased_exprs(
                predicted="max(struct(round(log_posterior, 9), label)).label"
            )
        )
    )
    (most_common_field,) = works.selectExpr("mode(label, true)").first()
    predictions = _fill_missing_predictions(works, top_labels, most_common_field)

    metrics = predictions.select(
        expr("count(known) AS held_out"),
        expr("avg(CAST(predicted = known AS INT)) AS accuracy"),
        avg((col("known") == lit(most_common_field)).cast("int")).alias(
            "commonest_field_accuracy"
        ),
    ).first()
    return reported(
        "field inference",
        predictions.toDF("pub_id", "known_field", "predicted_field"),
        metrics.asDict(),
    )


def _with_training_labels(works: DataFrame) -> DataFrame:
    """Add ``label``, a copy of ``known`` that is null for holdout ids. The model only sees ``label``."""
    return materialise(
        works.selectExpr("*", f"IF({HOLDOUT_PREDICATE}, NULL, known) AS label")
    ).frame


def _fill_missing_predictions(
    works: DataFrame, predictions: DataFrame, default_label: int | str | None
) -> DataFrame:
    """Join unlabelled works to their predictions, falling back to ``default_label`` for those without features."""
    joined = (
        works.where("label IS NULL")
        .select("pub_id", "known")
        .join(predictions, "pub_id", "left")
    )
    return materialise(
        joined.withColumn("predicted", coalesce("predicted", lit(default_label)))
    ).frame


def _compute_log_posteriors(
    works: DataFrame, citations: DataFrame, extra_features: DataFrame | None = None
) -> DataFrame:
    """Compute the unnormalised ``log_posterior`` of each label that shares a feature with an unlabelled work."""
    edges = select_citation_columns(citations).where("citing_id != cited_id")
    labelled_edges = join_citation_endpoints(edges, works.select("pub_id", "label"))
    neighbours = labelled_edges.selectExpr(
        """stack(2, citing_id, source_label, 'cites', target_label, cited_id, target_label, 'cited by', source_label)
           AS (pub_id, label, kind, clue)"""
    )
    features = neighbours.where("clue IS NOT NULL").withColumn("clue", xxhash64("clue"))
    if extra_features is not None:
        features = features.unionByName(extra_features)

    # A single aggregation counts features per label for training and per work for prediction.
    unlabelled_id = aliased_exprs(pub_id="IF(label IS NULL, pub_id, NULL)")
    counts = materialise(
        features.groupBy(*unlabelled_id, "label", "kind", "clue").count()
    ).frame
    weighted_features = lookup_join(
        counts.where("label IS NULL").drop("label"),
        _compute_feature_log_likelihoods(counts.where("label IS NOT NULL")),
        ["kind", "clue"],
    )
    candidates = weighted_features.groupBy("pub_id", "label").agg(
        *aliased_exprs(likelihood="sum(count * weight)")
    )
    priors = works.groupBy("label").agg(*aliased_exprs(prior="ln(count(1))"))
    with_priors = lookup_join(candidates, priors, "label", key_source=works)
    return with_priors.selectExpr(
        "pub_id", "label", "prior + likelihood AS log_posterior"
    )


def _compute_feature_log_likelihoods(counts: DataFrame) -> DataFrame:
    """Compute each feature's log-likelihood contribution per label, smoothed towards its overall frequency."""
    counts = with_group_aggregates(counts, ["kind", "clue"], of_clue="sum(count)")
    label_totals = counts.groupBy("kind", "label").agg(
        *aliased_exprs(of_label="sum(count)")
    )
    counts = lookup_join(
        counts,
        label_totals.selectExpr(
            "*", "sum(of_label) OVER (PARTITION BY kind) AS of_kind"
        ),
        ["kind", "label"],
    )
    lift = f"count / (of_label + {PRIOR_PSEUDO_COUNT}) / (of_clue / of_kind)"
    return counts.selectExpr(
        "kind", "clue", "label", f"log1p({TRUST_ODDS} * {lift}) AS weight"
    )
