"""Test that ranking all stages of a growing graph in one PageRank run matches ranking each stage separately."""

import random

import pytest

from citegraph import pagerank
from citegraph.graph import ranking
from citegraph.graph.ranking import RankSettings
from tests.comparison import assert_rows
from tests.sessions import table

SCHEMA = "stage int, source bigint, target bigint"


def assert_matches_per_stage_ranking(
    spark, edges, stages, settings=ranking.DEFAULT_RANK_SETTINGS
):
    per_stage_edges = [
        (stage, *endpoints)
        for first_stage, *endpoints in edges
        for stage in stages
        if stage >= first_stage
    ]
    actual = pagerank(
        table(spark, SCHEMA, edges), settings, by=["stage"], stages=stages
    )
    expected = pagerank(table(spark, SCHEMA, per_stage_edges), settings, by=["stage"])
    assert (actual.scores.dtypes, actual.converged) == (
        expected.scores.dtypes,
        expected.converged,
    )
    assert_rows(actual.scores, expected.scores.collect())


@pytest.mark.parametrize(
    "settings", [RankSettings(damping=0.1), RankSettings(max_iterations=2)]
)
def test_stages_with_cycles_duplicates_or_no_edges(spark, monkeypatch, settings):
    monkeypatch.setattr(ranking, "STAGES_PER_WALK", 3)
    rng = random.Random(0)
    edges = [
        (rng.randint(1, 4), rng.randrange(20), rng.randrange(20)) for _ in range(60)
    ]
    assert_matches_per_stage_ranking(
        spark, [*edges, *edges[:9], (1, 5, 5), (2, 5, 5)], [2, 0, 3, 1], settings
    )


def test_stages_with_high_degree_vertex(strained):
    edges = [(n % 3, 0, 1 + n % 500) for n in range(1200)] + [
        (1, n, n + 1) for n in range(1, 40, 2)
    ]
    assert_matches_per_stage_ranking(strained, edges, [0, 1, 2])
