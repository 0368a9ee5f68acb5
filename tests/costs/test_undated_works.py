"""The date-based acyclicity check must stay cheap when saved tables are missing dates for some works."""

import random

import pytest

from citegraph.graph.chronology import find_cycle_candidate_edges, require_acyclic
from citegraph.graph.layout import materialize_edges
from tests import brute_force
from tests.costs.conftest import CITATIONS
from tests.sessions import make_edges_df, track_shuffles, table
from tests.test_chronology import day


def test_undated_works_do_not_reshuffle_edges(session, corpus):
    edges = materialize_edges(corpus.edges)
    dates = corpus.earliest_dates.frame.where("unix_date(date) % 100 > 0")
    with track_shuffles(session) as shuffle_metrics:
        require_acyclic(edges, dates)
    assert shuffle_metrics.rows < 1.5 * CITATIONS


@pytest.mark.parametrize("name", ["spark", "strained"])
def test_chain_of_undated_works_has_no_cycle_candidates(request, name):
    spark = request.getfixturevalue(name)
    edges = [(n + 1, n) for n in range(99)] + [
        (99, 200),
        (200, 201),
        (201, 202),
        (202, 90),
    ]
    dates = table(spark, "id bigint, date date", [(n, day(n)) for n in range(100)])
    assert find_cycle_candidate_edges(make_edges_df(spark, edges), dates).rows == 0


@pytest.mark.parametrize("name", ["spark", "strained"])
def test_candidate_edges_preserve_all_cycles(request, name):
    spark = request.getfixturevalue(name)
    rng = random.Random(name)
    edges = [
        (n, n - rng.choice([1, 1, 2, 3, 9] * 3 + [-1, -4, -30]))
        for n in rng.choices(range(200), k=400)
    ]
    dates = [(n, day(n // 2)) for n in rng.choices(range(200), k=400)]
    candidates = find_cycle_candidate_edges(
        make_edges_df(spark, edges), table(spark, "id bigint, date date", dates)
    ).frame.collect()
    assert (
        brute_force.find_cycle_members(candidates)
        == brute_force.find_cycle_members(edges)
        != []
    )
