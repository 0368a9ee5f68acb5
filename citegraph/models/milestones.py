"""A classifier, trained on expert labels, for the probability that an article is a milestone."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.models.outcome import Predictions, reported
from citegraph.operators.joins import with_group_aggregates
from citegraph.operators.ordering import with_global_position
from citegraph.reports.evaluation import get_milestone_labels
from citegraph.runtime.checkpoints import materialise
from citegraph.runtime.session import run_concurrently

HOLDOUT_PREDICATE = "id % 5 = 0"

FEATURES = ["log_citations", "above_year", "log_age", "uncited"]

# Just enough to keep the weights finite when a small training set happens to be separable.
REGULARISATION = 1e-3


def milestone_features(dated_edges: DataFrame) -> DataFrame:
    """Build per-vertex features: log citations (raw and centred by publication year), log age and an uncited flag."""
    endpoints = dated_edges.selectExpr(
        "stack(2, source, source_date, 0, target, target_date, 1) AS (id, date, cited)"
    )
    counts = endpoints.groupBy("id").agg(
        *aliased_exprs(pub_year="year(min(date))", log_citations="log1p(sum(cited))")
    )
    vertices = materialise(counts, last_year="coalesce(max(pub_year), 0)")
    return with_group_aggregates(
        vertices.frame, ["pub_year"], year_mean="avg(log_citations)"
    ).selectExpr(
        "id",
        "log_citations",
        "log_citations - year_mean AS above_year",
        f"log1p({vertices.totals['last_year']} - pub_year) AS log_age",
        "CAST(log_citations = 0 AS DOUBLE) AS uncited",
    )


def classify_milestones(
    dated_edges: DataFrame, expert_labels: DataFrame, model_path: str
) -> Predictions:
    """Fit a logistic regression, save it to ``model_path``, and predict a ``probability`` for every vertex.

    A fifth of the ids are ``held_out`` from training. On those the model is compared with two baselines:
    ranking by citation count (ROC AUC) and always predicting the training base rate (mean squared error).
    """
    labels = get_milestone_labels(expert_labels).selectExpr(
        "id", "CAST(is_milestone AS DOUBLE) AS label"
    )
    joined = (
        milestone_features(dated_edges)
        .join(labels, "id", "left")
        .selectExpr("*", f"{HOLDOUT_PREDICATE} AS held_out")
    )
    examples = materialise(joined, share="avg(IF(held_out, NULL, label))")
    base_rate = examples.totals["share"] or 0.0

    model = _build_pipeline(base_rate).fit(
        examples.frame.where("NOT held_out AND label IS NOT NULL")
    )
    scored = model.transform(examples.frame)
    _, metrics = run_concurrently(
        scored.sparkSession,
        [
            lambda: model.save(model_path),
            lambda: _evaluate_holdout(
                scored.where("held_out AND label IS NOT NULL"), base_rate
            ),
        ],
    )
    return reported(
        "milestone classifier", scored.select("id", "held_out", "probability"), metrics
    )


def score_milestones(dated_edges: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to the vertices of a later extract."""
    return (
        PipelineModel.load(model_path)
        .transform(milestone_features(dated_edges))
        .select("id", "probability")
    )


def _build_pipeline(base_rate: float) -> Pipeline:
    if base_rate in (0, 1):
        # With a single class or no labels there is nothing to fit, so predict a constant.
        return Pipeline(
            stages=[
                SQLTransformer(
                    statement=f"SELECT *, {base_rate}D AS probability FROM __THIS__"
                )
            ]
        )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARISATION, predictionCol="probability"
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    )


def _evaluate_holdout(
    holdout_df: DataFrame, base_rate: float
) -> dict[str, float | None]:
    scores = materialise(
        holdout_df.selectExpr(
            "label", "probability AS auc", "log_citations AS citation_count_auc"
        ),
        milestones="count_if(label = 1)",
        squared_error="avg(pow(auc - label, 2))",
        training_share_squared_error=f"avg(pow({base_rate!r}D - label, 2))",
    )
    metrics = {
        "held_out_labels": scores.rows,
        **scores.totals,
        "auc": None,
        "citation_count_auc": None,
    }
    positives = scores.totals["milestones"]
    if 0 < positives < scores.rows:
        # Compute AUC from the rank sum of the positives (Mann-Whitney U), giving ties their average rank.
        ranked = with_global_position(
            scores.frame.unpivot("label", None, "ranker", "value"), ["ranker", "value"]
        ).frame
        rank_sums = ranked.groupBy("ranker", "value").agg(
            *aliased_exprs(rank_sum=f"avg(position % {scores.rows}) * sum(label)")
        )
        auc_expr = f"(sum(rank_sum) / {positives} - {(positives - 1) / 2}D) / {scores.rows - positives}"
        metrics.update(
            rank_sums.groupBy("ranker").agg(*aliased_exprs(area=auc_expr)).collect()
        )
    return metrics
