"""Test that cycle detection needs few passes, regardless of how many cycles a chain contains."""

import pytest

from citegraph import CyclicGraphError, cycle_members, prepare
from citegraph.graph import chronology, cycles
from citegraph.graph.layout import materialize_edges
from tests import brute_force
from tests.comparison import assert_rows
from tests.costs.conftest import CITATIONS
from tests.sessions import make_edges_df, track_shuffles
from tests.test_chronology import make_citation_chain_tables


def make_cycle_chain(length: int) -> list[tuple[int, int]]:
    return [(n + 1, n) for n in range(length)] + [
        (n, n + 2) for n in range(0, length, 4)
    ]


def test_small_subgraphs_are_not_split_again(spark, monkeypatch):
    calls, original_fn = [], cycles._lowest_relatives
    monkeypatch.setattr(
        cycles,
        "_lowest_relatives",
        lambda *args, seed: calls.append(seed) or original_fn(*args, seed=seed),
    )
    edges = make_cycle_chain(40)
    assert_rows(
        cycle_members(make_edges_df(spark, edges)),
        brute_force.find_cycle_members(edges),
    )
    assert len(calls) == 1


def test_subgraphs_too_large_for_one_task_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(cycles, "LANES_PER_PIECE", 0)
    edges = make_cycle_chain(8)
    assert_rows(
        cycle_members(make_edges_df(spark, edges)),
        brute_force.find_cycle_members(edges),
    )


def test_self_loop_raises_without_graph_search(spark, monkeypatch):
    monkeypatch.setattr(
        chronology, "is_acyclic", lambda _: pytest.fail("the graph was searched")
    )
    prepared = prepare(
        *make_citation_chain_tables(spark, 20, {5: 195}, [(5, 5), (5, 15)])
    )
    with pytest.raises(CyclicGraphError):
        chronology.require_acyclic(prepared.edges, prepared.floor_dates)


def test_edges_are_joined_to_dates_once(session, corpus):
    reversed_edge_df = corpus.edges.select("target", "source").limit(1)
    edges = materialize_edges(
        corpus.edges.select("source", "target").union(reversed_edge_df)
    )
    dates = corpus.earliest_dates
    with track_shuffles(session) as shuffle_metrics:
        assert chronology.find_cycle_candidate_edges(edges, dates.frame).rows >= 2
    assert shuffle_metrics.rows < 2.5 * CITATIONS
