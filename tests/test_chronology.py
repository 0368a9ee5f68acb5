"""Test that date-based pruning never misses a cycle and that its cost does not grow with graph depth."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from citegraph import (
    CyclicGraphError,
    ImpactJob,
    PreparedPaths,
    pagerank,
    prepare,
    run_impact,
)
from citegraph.graph.chronology import find_cycle_candidate_edges, require_acyclic
from citegraph.graph.layout import materialize_edges
from citegraph.plans import impact
from tests import brute_force
from tests.sessions import track_jobs, make_edges_df, table
from tests.test_jobs import write_extract


def day(offset: int) -> date:
    return date(2000, 1, 1) + timedelta(days=offset)


def make_citation_chain_tables(
    spark,
    depth: int,
    conflicting_days: dict[int, int],
    extra_edges: list[tuple[int, int]],
):
    """Build raw tables in which work n is published on day 10 * n and cites the previous two works."""
    days = [*enumerate(range(0, 10 * depth, 10)), *conflicting_days.items()]
    edges = [(n, n - offset) for n in range(depth) for offset in (1, 2)] + extra_edges
    records = [(f"pub.{n}", str(day(day_offset)), "article") for n, day_offset in days]
    pairs = [(f"pub.{source}", f"pub.{target}") for source, target in edges]
    return (
        table(
            spark,
            "id string, publication_date string, publication_type string",
            records,
        ),
        table(spark, "pub_id string, cited_id string", pairs),
    )


@pytest.mark.parametrize("seed", range(3))
def test_pruning_preserves_cycles_for_arbitrary_dates(spark, seed):
    rng = random.Random(seed)
    edges = [
        (n, n - rng.choice([1, 1, 2, 3, 9] * 4 + [0, -1, -4]))
        for n in rng.choices(range(200), k=400)
    ]
    dates = [
        (n, rng.choice([day(n // 2)] * 9 + [None]))
        for n in rng.choices(range(200), k=600)
    ]
    candidate_edges = find_cycle_candidate_edges(
        make_edges_df(spark, edges), table(spark, "id bigint, date date", dates)
    ).frame.collect()
    assert (
        brute_force.find_cycle_members(candidate_edges)
        == brute_force.find_cycle_members(edges)
        != []
    )


def test_pruning_keeps_only_date_range_spanned_by_forward_edge(spark):
    prepared = prepare(
        *make_citation_chain_tables(spark, 400, {100: 1025}, [(100, 102)])
    )
    candidates_df = find_cycle_candidate_edges(
        prepared.edges, prepared.floor_dates
    ).frame
    assert brute_force.get_vertices(candidates_df.collect()) == [100, 101, 102]


def test_acyclicity_check_is_much_cheaper_than_pagerank_on_deep_graph(spark):
    prepared = prepare(
        *make_citation_chain_tables(spark, 400, {50: 503, 200: 2999, 300: 2995}, [])
    )
    edges = materialize_edges(prepared.edges)
    with track_jobs(spark) as check_metrics:
        require_acyclic(edges, prepared.floor_dates)
    with track_jobs(spark) as pagerank_metrics:
        pagerank(edges)
    assert (
        check_metrics.jobs <= 5 and check_metrics.stages < pagerank_metrics.stages / 5
    )


def test_long_cycle_fails_fresh_and_resumed_runs_before_pagerank(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        impact, "pagerank", lambda *_: pytest.fail("a cyclic graph was ranked")
    )
    extract = write_extract(
        tmp_path, *make_citation_chain_tables(spark, 400, {3: 9999}, [(3, 390)])
    )
    job = ImpactJob(
        str(tmp_path / "results"),
        extract,
        prepared=PreparedPaths.under(str(tmp_path / "saved")),
    )
    for attempt in (job, replace(job, extract=None, resume=True)):
        with pytest.raises(CyclicGraphError):
            run_impact(spark, attempt)
