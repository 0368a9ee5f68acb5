"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest

from citegraph.operators.bootstrap import bootstrap_mean_intervals
from citegraph.queries import assessment, measures, network, runs_sql, steps_sql
from citegraph.queries.stages_sql import build_impact_ctes
from citegraph.reports.estimates import estimate_most_cited
from tests import brute_force
from tests.comparison import assert_rows, run_sql
from tests.sessions import table


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_rows(sql: str, tables_dir: str) -> list[tuple]:
    return run_sql(sql, tables_dir)[1]


def assert_bounds_match_bootstrap(values, lower: float, upper: float) -> None:
    means = np.random.default_rng(0).choice(values, (8000, len(values))).mean(axis=1)
    limits = np.quantile(means, [0.005, 0.06, 0.94, 0.995]) + [-1e-9, 1e-9, -1e-9, 1e-9]
    assert limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]


def test_approx_pagerank_is_within_tolerance(spark, tables):
    exact_scores = {
        row[0]: row[1] for row in get_exact_rows(steps_sql.PAGERANK, tables)
    }
    estimates = dict(network.approx_pagerank(spark, tables).collect())
    assert estimates == pytest.approx(exact_scores, rel=0.05)
    assert (
        sum(abs(estimates[vertex] - score) for vertex, score in exact_scores.items())
        <= 0.01
    )
    assert sum(estimates.values()) == pytest.approx(sum(exact_scores.values()))


def test_approx_indirect_reach_is_within_tolerance(spark, tables):
    edges = get_exact_rows(runs_sql.PREPARE_GRAPH, tables)
    cited_by = brute_force.get_predecessors(edges)
    expected = {
        vertex: len(brute_force.find_reachable_vertices(cited_by, vertex) - {vertex})
        for vertex in brute_force.get_vertices(edges)
    }
    assert dict(
        network.approx_indirect_reach(spark, tables).collect()
    ) == pytest.approx(expected, rel=0.2)


def test_approx_score_thresholds_are_within_one_rank(spark, tables):
    valid_filter = "isfinite(attention) AND publication_date IS NOT NULL"
    scores_by_year = dict(
        get_exact_rows(
            f"SELECT year(publication_date), list(attention) FROM attention_scores WHERE {valid_filter} GROUP BY 1",
            tables,
        )
    )
    rows = measures.approx_score_thresholds(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (year, percentile)
        for year in sorted(scores_by_year)
        for percentile in (50, 90, 99)
    ]
    for year, percentile, count, threshold in rows:
        values = np.array(scores_by_year[year])
        assert count == len(values) and threshold in values
        assert (
            (values < threshold).sum() - 1
            <= percentile / 100 * count
            <= (values <= threshold).sum() + 1
        )


def test_estimate_most_cited_with_far_more_ids_than_counters(spark):
    cited_id_expr = """CASE WHEN id < 2000 THEN 'early' WHEN id % 90 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare'
               ELSE CAST(id AS STRING) END"""
    estimates = dict(
        estimate_most_cited(
            spark.range(0, 200_000, 1, 7).selectExpr(f"{cited_id_expr} AS cited_id"),
            share=0.01,
        ).collect()
    )
    assert estimates == pytest.approx({"early": 2000, "": 2200}, abs=500)


def test_funder_intervals_match_reference_bootstrap(spark, tables):
    funder_scores_sql = f"""{build_impact_ctes()}
        SELECT funder_id, list(score ORDER BY id) FROM (SELECT DISTINCT funder_id, pub_id FROM grant_outputs)
        SEMI JOIN funders USING (funder_id) JOIN best ON pub_id = 'pub.' || id GROUP BY 1"""
    scores = dict(get_exact_rows(funder_scores_sql, tables))
    rows = assessment.funder_score_intervals(spark, tables).collect()
    assert sorted(row.funder_id for row in rows) == sorted(scores)
    for funder, size, mean, lower, upper in rows:
        assert (size, mean) == pytest.approx(
            (len(scores[funder]), np.mean(scores[funder]))
        )
        assert_bounds_match_bootstrap(scores[funder], lower, upper)


def test_bootstrap_is_accurate_and_deterministic_for_small_and_skewed_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "one": [2.5],
        "four": [0.0, 1.0, 3.0, 20.0],
        "outlier": [*rng.normal(size=1500).tolist(), 900.0],
    }
    values_df = table(
        spark,
        "name string, id bigint, value double",
        [(name, *row) for name in groups for row in enumerate(groups[name])],
    )
    rows = bootstrap_mean_intervals(values_df, ["name"]).collect()
    for name, _, _, lower, upper in rows:
        assert_bounds_match_bootstrap(groups[name], lower, upper)
    assert_rows(bootstrap_mean_intervals(values_df.repartition(5), ["name"]), rows)
