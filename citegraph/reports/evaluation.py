"""Evaluation of the three ranking metrics: age bias, milestone recall and rank correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from citegraph.functions.columns import aliased_exprs
from citegraph.functions.ids import parse_canonical_id
from citegraph.operators.joins import lookup_join
from citegraph.operators.ordering import with_global_position
from citegraph.reports.standings import INFLUENCE_DECIMALS, SCORE_DECIMALS
from citegraph.runtime.checkpoints import materialise

METRICS = {
    "in_degree": "CAST(in_degree AS DOUBLE)",
    "influence_score": f"round(influence_score, {INFLUENCE_DECIMALS})",
    "rescaled_pr": f"round(rescaled_pr, {SCORE_DECIMALS})",
}


def get_milestone_labels(expert_labels: DataFrame) -> DataFrame:
    """Return the non-null labels as ``(id, is_milestone)`` for works whose id is in canonical format."""
    return expert_labels.select(
        parse_canonical_id("pub_id").alias("id"), "is_milestone"
    ).dropna()


def age_bias_profile(
    adjusted_scores: DataFrame, age_groups: int = 40, top_percent: int = 1
) -> DataFrame:
    """Count each metric's top-ranked rows per equal-sized age group, numbered oldest first.

    An unbiased metric has a uniform distribution across the groups.
    """
    by_age = with_global_position(
        adjusted_scores.select("publication_date", "id", *METRICS),
        ["publication_date", "id", "rescaled_pr"],
    )
    age_ranked = by_age.frame.withColumnRenamed("position", "age_place")
    ranked = _rank_by_metric(age_ranked, "age_place")
    row_count = max(by_age.rows, 1)
    return ranked.groupBy(
        "metric",
        *aliased_exprs(
            age_group=f"CAST({age_groups:d} * age_place DIV {row_count} AS INT)"
        ),
    ).agg(
        *aliased_exprs(
            group_rows="count(1)",
            top_rows=f"count_if(100 * place < {top_percent * row_count:d})",
        )
    )


def milestone_recall(
    article_scores: DataFrame,
    expert_labels: DataFrame,
    top_percents: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute each metric's recall of expert-labelled milestones at each ``top_percent`` cutoff."""
    labelled = article_scores.withColumnRenamed("score", "rescaled_pr").join(
        get_milestone_labels(expert_labels), "id", "left"
    )
    ranked = _rank_by_metric(labelled, "id", keep=["is_milestone"])
    count_structs_sql = ", ".join(
        f"""struct('{metric}' AS metric, {percent:d} AS top_percent,
                   count_if(metric = '{metric}' AND 100 * place < {percent:d} * places) AS selected,
                   count_if(metric = '{metric}' AND is_milestone) AS milestones,
                   count_if(metric = '{metric}' AND is_milestone AND 100 * place < {percent:d} * places) AS found)"""
        for metric in METRICS
        for percent in top_percents
    )
    counts = ranked.selectExpr(f"array({count_structs_sql}) AS cases").selectExpr(
        "inline(cases)"
    )
    return counts.selectExpr("*", "try_divide(found, milestones) AS recall")


def metric_agreement(adjusted_scores: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of citation counts with raw and age-adjusted influence per year."""
    metric_values = materialise(
        adjusted_scores.select(
            *aliased_exprs(pub_year="year(publication_date)", **METRICS)
        )
    ).frame
    ordered = with_global_position(
        metric_values.unpivot("pub_year", list(METRICS), "metric", "value"),
        ["metric", "pub_year", "value"],
    )
    # Ranks are not reset for each year, because a constant offset does not affect the correlation.
    ranks = materialise(
        ordered.frame.groupBy("metric", "pub_year", "value").agg(
            *aliased_exprs(rank="(min(position) + max(position)) / 2")
        )
    )
    ranked = metric_values
    for metric in METRICS:
        metric_ranks = ranks.where(f"metric = '{metric}'").select(
            "pub_year", f"value AS {metric}", f"rank AS {metric}_rank"
        )
        ranked = lookup_join(
            ranked, metric_ranks, ["pub_year", metric], key_source=metric_values
        )
    return ranked.groupBy("pub_year").agg(
        *aliased_exprs(
            article_rows="count(1)",
            raw_correlation=_correlation_sql("in_degree_rank", "influence_score_rank"),
            adjusted_correlation=_correlation_sql("in_degree_rank", "rescaled_pr_rank"),
        )
    )


def _rank_by_metric(
    df: DataFrame, tie_breaker: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and ``metric``, with its zero-based descending rank (``place``) out of ``places``."""
    unpivoted = df.select(tie_breaker, *keep, *aliased_exprs(**METRICS)).unpivot(
        [tie_breaker, *keep], list(METRICS), "metric", "value"
    )
    ordered = with_global_position(unpivoted, ["metric", desc("value"), tie_breaker])
    rows_per_metric = max(ordered.rows // len(METRICS), 1)
    return ordered.frame.selectExpr(
        "metric",
        tie_breaker,
        *keep,
        f"position % {rows_per_metric} AS place",
        f"{rows_per_metric}L AS places",
    )


def _correlation_sql(x: str, y: str) -> str:
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN {has_variance} THEN greatest(-1D, least(1D, {pearson})) END"
