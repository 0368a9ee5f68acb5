"""Normalise user-supplied metrics so they are comparable across publication ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.operators.normalise import Peers, normalise, with_peer_baselines
from citegraph.operators.prepare import before_cutoff
from citegraph.reports.estimates import estimate_score_thresholds
from citegraph.sources.tables import read_table


def normalise_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention z-scores over a quarter-sized peer window, handling missing values and zero variance."""
    return normalise(
        _read_attention_scores(spark, data_dir, "attention"), "attention"
    ).rows


def normalise_custom_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention z-scores for works with references, sizing the window by a custom period column."""
    attention_scores = _read_attention_scores(
        spark, data_dir, "out_degree", "attention", "minimum_valid"
    )
    return normalise(
        attention_scores, "attention", Peers("minimum_valid", citing_only=True)
    ).rows


def dated_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-adjusted attention as of 2015-07-01, using only works published before that date."""
    normalised = normalise(
        before_cutoff(
            _read_attention_scores(spark, data_dir, "attention"), "2015-07-01"
        ),
        "attention",
    )
    window_size_expr = f"{normalised.window_size}L AS window_size"
    return normalised.rows.selectExpr(
        "id",
        "publication_date",
        "attention",
        window_size_expr,
        "rescaled_pr",
        "nn_rescaled_pr",
    )


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's position by date, with the usage mean and standard deviation over a year-sized peer window."""
    baselines = with_peer_baselines(
        _read_attention_scores(spark, data_dir, "usage_share"),
        {"usage": "usage_share"},
        Peers("year"),
    ).rows
    return baselines.selectExpr(
        "id",
        "publication_date",
        "position AS row_position",
        "usage_mean AS rescaled_mean_pr",
        "usage_std AS rescaled_std_pr",
    )


def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of attention for each year."""
    return estimate_score_thresholds(
        _read_attention_scores(spark, data_dir, "attention"),
        "attention",
        percents=(50, 90, 99),
    )


def _read_attention_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "attention_scores").select(
        "id", "publication_date", *columns
    )
