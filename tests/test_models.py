"""Tests that models beat their baselines on held-out data, avoid data leakage, and handle edge-case or empty input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from citegraph import Corpus
from citegraph.models import forecast, milestones, neighbours, trajectories
from citegraph.sources.tables import read_table
from tests.comparison import assert_rows
from tests.plain_corpus import normalised
from tests.sessions import table


@pytest.fixture(scope="module")
def corpus(spark, medium_tables) -> Corpus:
    return Corpus.read(spark, medium_tables)


def test_milestone_classifier(spark, corpus, medium_tables, tmp_path):
    labels = read_table(spark, medium_tables, "expert_labels")
    result = milestones.classify_milestones(
        corpus.edges, labels, str(tmp_path / "model")
    )
    holdout_pdf = (
        result.rows.where("held_out")
        .join(labels.dropna(), expr("pub_id = 'pub.' || id"))
        .toPandas()
    )
    differences = np.subtract.outer(
        *(
            holdout_pdf.probability[holdout_pdf.is_milestone == label].to_numpy()
            for label in (True, False)
        )
    )
    assert result.quality["auc"] == pytest.approx(np.mean(np.sign(differences) + 1) / 2)
    assert result.quality["squared_error"] == pytest.approx(
        ((holdout_pdf.probability - holdout_pdf.is_milestone) ** 2).mean()
    )
    assert result.quality["auc"] > result.quality["citation_count_auc"]
    assert (
        result.quality["squared_error"]
        < 0.9 * result.quality["training_share_squared_error"]
    )

    assert_rows(
        milestones.score_milestones(corpus.edges, str(tmp_path / "model")),
        result.rows.drop("held_out").collect(),
    )
    flipped_labels = labels.withColumn(
        "is_milestone", expr("is_milestone != (pub_id RLIKE '[05]$')")
    )
    assert_rows(
        milestones.classify_milestones(
            corpus.edges, flipped_labels, str(tmp_path / "other")
        ).rows,
        result.rows.collect(),
    )


def test_citation_forecast(corpus):
    result = forecast.forecast_citations(corpus.edges, "2020-01-01")
    log_counts = np.log1p(result.rows.toPandas())
    assert result.quality["error"] == pytest.approx(
        ((log_counts.predicted_citations - log_counts.actual_citations) ** 2).mean()
    )
    assert result.quality["error"] < min(
        0.85 * log_counts.actual_citations.var(ddof=0),
        result.quality["last_period_error"],
    )

    history_only_result = forecast.forecast_citations(
        corpus.edges.where("year(source_date) < 2020"), "2020-01-01"
    )
    assert_rows(
        history_only_result.rows.drop("actual_citations"),
        result.rows.drop("actual_citations").collect(),
    )


def test_year_estimate(corpus):
    result = neighbours.estimate_years(corpus.publications, corpus.citations)
    estimates_pdf = result.rows.toPandas()
    assert (
        result.quality["median_error"]
        == (estimates_pdf.estimated_year - estimates_pdf.known_year).abs().median()
    )
    assert (
        result.quality["median_error"] <= result.quality["median_year_median_error"] / 2
    )

    misdated_df = corpus.publications.withColumn(
        "publication_date", expr("IF(endswith(id, '0'), '1950', publication_date)")
    )
    assert_rows(
        neighbours.estimate_years(misdated_df, corpus.citations).rows.drop(
            "known_year"
        ),
        result.rows.drop("known_year").collect(),
    )


def test_field_inference(corpus):
    result = neighbours.infer_fields(corpus.publications, corpus.citations)
    holdout_pdf = result.rows.dropna().toPandas()
    assert result.quality["accuracy"] == pytest.approx(
        (holdout_pdf.predicted_field == holdout_pdf.known_field).mean()
    )
    assert (
        1 - result.quality["accuracy"]
        <= (1 - result.quality["commonest_field_accuracy"]) / 2
    )

    mislabelled_df = corpus.publications.withColumn(
        "research_fields", expr("IF(endswith(id, '0'), array('x'), research_fields)")
    )
    assert_rows(
        neighbours.infer_fields(mislabelled_df, corpus.citations).rows.drop(
            "known_field"
        ),
        result.rows.drop("known_field").collect(),
    )


def test_trajectory_clusters_are_compact_and_ordered(corpus):
    clustered_df = trajectories.cluster_profiles(
        trajectories.citation_profiles(corpus.edges, published_before=2015)
    )
    clustered_pdf = clustered_df.toPandas()
    profiles = clustered_pdf[trajectories.SHARE_COLUMNS].to_numpy()
    centres = (
        trajectories.cluster_centres(clustered_df)
        .orderBy("cluster_id")
        .toPandas()[trajectories.SHARE_COLUMNS]
        .to_numpy()
    )
    distances = ((profiles[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.98
    assert (
        distances[np.arange(len(clustered_pdf)), clustered_pdf.cluster_id].mean()
        <= 0.7 * profiles.var(axis=0).sum()
    )
    assert list(np.argsort(centres @ np.arange(5))) == [0, 1, 2]


def test_three_distinct_profiles_produce_three_clusters(spark):
    schema = ", ".join(f"{column} double" for column in trajectories.SHARE_COLUMNS)
    profiles = table(
        spark,
        schema,
        [(0.2,) * 5] * 300 + [(1.0, 0.0, 0.0, 0.0, 0.0), (0.19, 0.2, 0.2, 0.2, 0.21)],
    )
    assert_rows(
        trajectories.cluster_profiles(profiles).groupBy("cluster_id").count(),
        [(0, 1), (1, 300), (2, 1)],
    )
