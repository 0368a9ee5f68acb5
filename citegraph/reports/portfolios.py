"""Article scores aggregated by funder, grant and journal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.functions.ids import format_raw_id
from citegraph.operators.bootstrap import bootstrap_mean_intervals
from citegraph.operators.joins import lookup_join, with_group_aggregates
from citegraph.operators.ordering import with_group_position
from citegraph.reports.standings import SCORE_DECIMALS
from citegraph.runtime.checkpoints import materialise

TOP_DECILE_THRESHOLD = 0.9


def funder_portfolios(
    score_percentiles: DataFrame, grant_outputs: DataFrame, funders: DataFrame
) -> DataFrame:
    """Count each funder's distinct outputs and compute the mean, exact median and top-decile share of the scored ones.

    ``score_percentiles`` is the result of `citegraph.reports.standings.percentiles`.
    """
    outputs = materialise(
        _join_outputs_to_scores(
            score_percentiles.select("id", "score", "percentile"),
            grant_outputs,
            "funder_id",
        )
    ).frame
    funder_stats = outputs.groupBy("funder_id").agg(
        *aliased_exprs(
            outputs="count(pub_id)",
            scored_outputs="count(score)",
            mean_score="avg(score)",
            top_tenth_share=f"avg(CAST(percentile > {TOP_DECILE_THRESHOLD}D AS DOUBLE))",
        )
    )
    ranked = with_group_position(
        outputs.select("funder_id", "score").dropna(), ["funder_id"], ["score"]
    )
    median_rows = ranked.where("position IN ((group_rows - 1) DIV 2, group_rows DIV 2)")
    medians = median_rows.groupBy("funder_id").agg(
        *aliased_exprs(median_score="avg(score)")
    )
    report = funders.join(funder_stats, "funder_id", "left").join(
        medians, "funder_id", "left"
    )
    return report.fillna(0, ["outputs", "scored_outputs"]).select(
        "funder_id",
        "funder_name",
        "outputs",
        "scored_outputs",
        "mean_score",
        "median_score",
        "top_tenth_share",
    )


def funder_score_intervals(
    article_scores: DataFrame, grant_outputs: DataFrame, funders: DataFrame
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean score of each funder with scored outputs."""
    known_funder_outputs = lookup_join(
        grant_outputs.select("funder_id", "pub_id"),
        funders.select("funder_id"),
        "funder_id",
        "semi",
    )
    scores = _join_outputs_to_scores(
        article_scores.select("id", "score"), known_funder_outputs, "funder_id"
    ).where("score IS NOT NULL")
    intervals = bootstrap_mean_intervals(
        scores.withColumnRenamed("score", "value"), ["funder_id"]
    )
    return intervals.withColumnsRenamed(
        {"size": "scored_outputs", "mean": "mean_score"}
    )


def funded_versus_unfunded(
    articles: DataFrame, grant_outputs: DataFrame, funders: DataFrame
) -> DataFrame:
    """Compare each funder's outputs with their controls: articles from the same journal and year with no linked grant.

    ``articles`` has ``id``, ``journal_id``, ``pub_year`` and ``score``. For outputs with at least one control
    (``matched_outputs``), the result gives their ``mean_score``, their controls' ``control_score``, and the
    fraction of controls they outscore (``win_share``), counting ties as half. To avoid a pairwise join, the number
    of controls an output outscores is computed as its mean rank among all articles minus that among funded ones.
    """
    match_keys = ["journal_id", "pub_year"]
    funded_ids = grant_outputs.selectExpr("pub_id", "true AS funded").distinct()
    flagged = articles.select(
        "id", *match_keys, "score", format_raw_id("id").alias("pub_id")
    ).join(funded_ids, "pub_id", "left")
    scored = materialise(
        flagged.selectExpr(
            "* EXCEPT (pub_id)", f"round(score, {SCORE_DECIMALS}) + 0 AS level"
        )
    ).frame

    def get_funded_mean_ranks(df: DataFrame, rank_column: str) -> DataFrame:
        ranked = with_group_aggregates(
            with_group_position(df, match_keys, ["level"]),
            [*match_keys, "level"],
            **{rank_column: "avg(position)"},
        )
        return materialise(ranked.where("funded").drop("position", "group_rows")).frame

    controls = (
        scored.where("funded IS NULL")
        .groupBy(*match_keys)
        .agg(*aliased_exprs(controls="count(1)", control="avg(score)"))
    )
    matched = lookup_join(
        get_funded_mean_ranks(
            get_funded_mean_ranks(scored, "among_all"), "among_funded"
        ),
        controls,
        match_keys,
    )
    outcomes = matched.selectExpr(
        "id", "score", "control", "(among_all - among_funded) / controls AS wins"
    )
    mean_exprs = aliased_exprs(
        mean_score="avg(score)", control_score="avg(control)", win_share="avg(wins)"
    )
    outputs = _join_outputs_to_scores(outcomes, grant_outputs, "funder_id")
    funder_stats = outputs.groupBy("funder_id").agg(
        *aliased_exprs(matched_outputs="count(score)"), *mean_exprs
    )
    return (
        funders.select("funder_id")
        .join(funder_stats, "funder_id", "left")
        .fillna(0, ["matched_outputs"])
    )


def grant_summaries(
    score_percentiles: DataFrame, grant_outputs: DataFrame
) -> DataFrame:
    """Return each grant's distinct output counts, mean percentile and top-ranked output."""
    outputs = _join_outputs_to_scores(
        score_percentiles.drop("pub_year"), grant_outputs, "grant_id"
    )
    grant_stats = outputs.groupBy("grant_id").agg(
        *aliased_exprs(
            outputs="count(pub_id)",
            scored_outputs="count(id)",
            mean_percentile="avg(percentile)",
            best="min(struct(place, id, score)) FILTER (WHERE id IS NOT NULL)",
        )
    )
    return grant_stats.selectExpr(
        "* EXCEPT (best)", "best.id AS best_id", "best.score AS best_score"
    )


def journal_impact(article_scores: DataFrame, journals: DataFrame) -> DataFrame:
    """Compute mean citations, mean score and the number of articles above their peer baseline per journal and year."""
    return (
        article_scores.join(journals, "id")
        .groupBy("journal_id", "pub_year")
        .agg(
            *aliased_exprs(
                articles="count(1)",
                mean_citations="avg(in_degree)",
                mean_score="avg(score)",
                above_peers=f"count_if(round(score, {SCORE_DECIMALS}) > 0)",
            )
        )
    )


def _join_outputs_to_scores(
    scores: DataFrame, grant_outputs: DataFrame, group_key: str
) -> DataFrame:
    """Left-join the distinct ``(group_key, pub_id)`` pairs in ``grant_outputs`` to ``scores``."""
    outputs = grant_outputs.select(group_key, "pub_id").distinct()
    return lookup_join(
        outputs, scores.withColumn("pub_id", format_raw_id("id")), "pub_id", "left"
    )
