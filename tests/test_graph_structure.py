"""Compare cycles, components, lineage and overlap with brute force on graphs with loops, hubs and long paths."""

from itertools import combinations

import pytest

from citegraph import cycle_members, is_acyclic
from citegraph.graph import cycles
from citegraph.graph.components import weak_components
from citegraph.graph.overlap import co_citation_pairs, disruption_scores
from tests import brute_force
from tests.comparison import assert_rows
from tests.sessions import make_edges_df, table

# Two cycles with a bridge between them, a self-loop, a diamond and a hub with high in-degree.
MIXED_EDGES = [
    (1, 2),
    (2, 1),
    (2, 3),
    (3, 4),
    (4, 5),
    (5, 6),
    (6, 4),
    (6, 10),
    (7, 7),
    (8, 7),
    (9, 1),
    (9, 1),
]
MIXED_EDGES += [(13, 11), (13, 12), (11, 10), (12, 10), (13, 10)] + [
    (n, 13) for n in range(20, 480)
]

DENSE_EDGES = (
    brute_force.generate_random_edges(3, 40, 260)
    + [(0, n) for n in range(60)]
    + [(n, 1) for n in range(60)]
)


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([], True),
        ([(1, 1)], False),
        ([(4, 2), (4, 3), (2, 1), (3, 1), (3, 1)], True),
        ([(1, 2), (2, 3), (3, 1), (4, 1)], False),
    ],
)
def test_is_acyclic(spark, edges, expected):
    assert is_acyclic(make_edges_df(spark, edges)) == expected


@pytest.mark.parametrize("closing_edges", [[], [(149, 151)]])
def test_is_acyclic_on_chain_exceeding_trim_limit(spark, monkeypatch, closing_edges):
    monkeypatch.setattr(cycles, "TRIM_STEPS", 4)
    chain = [(n + 1, n) for n in range(300)]
    assert is_acyclic(make_edges_df(spark, chain + closing_edges)) == (
        not closing_edges
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_cycle_members(request, session):
    cycle_edges = [(1000 + n, 1000 + (n + 1) % 150) for n in range(150)]
    random_edges = [
        (source + 500, target + 500)
        for source, target in brute_force.generate_random_edges(2, 80, 110)
    ]
    edges = MIXED_EDGES + cycle_edges + random_edges
    assert_rows(
        cycle_members(make_edges_df(request.getfixturevalue(session), edges)),
        brute_force.find_cycle_members(edges),
    )


def test_cycle_members_with_string_ids(spark):
    edges = [
        (f"work {source}", f"work {target}")
        for source, target in MIXED_EDGES + [(10, 6)]
    ]
    assert_rows(
        cycle_members(table(spark, "source string, target string", edges)),
        brute_force.find_cycle_members(edges),
    )


def test_weak_components_on_graph_with_long_path(spark):
    edges = MIXED_EDGES + [(n, n + 1) for n in range(-200, -1)]
    neighbours = brute_force.get_successors(edges + [edge[::-1] for edge in edges])
    components = {
        vertex: brute_force.find_reachable_vertices(neighbours, vertex)
        for vertex in brute_force.get_vertices(edges)
    }
    assert_rows(
        weak_components(make_edges_df(spark, edges)),
        [(n, min(component), len(component)) for n, component in components.items()],
    )


def test_disruption_scores_with_multi_chunk_adjacency_lists(strained):
    non_loop_edges = [edge for edge in DENSE_EDGES if edge[0] != edge[1]]
    cites = brute_force.get_successors(non_loop_edges)
    cited_by = brute_force.get_predecessors(non_loop_edges)
    expected = []
    for work in cites.keys() & cited_by.keys():
        consolidating = sum(
            bool(cites[citer] & cites[work]) for citer in cited_by[work]
        )
        disruptive = len(cited_by[work]) - consolidating
        expected.append(
            (
                work,
                disruptive,
                consolidating,
                (disruptive - consolidating) / (disruptive + consolidating),
            )
        )
    assert_rows(
        disruption_scores(make_edges_df(strained, DENSE_EDGES), chunk_size=3), expected
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_co_citation_with_multi_chunk_adjacency_lists(spark, min_shared):
    citers = brute_force.get_predecessors(DENSE_EDGES)
    shared_counts = {
        (a, b): len(citers[a] & citers[b]) for a, b in combinations(sorted(citers), 2)
    }
    expected = [
        (a, b, n, n / (len(citers[a]) * len(citers[b])) ** 0.5)
        for (a, b), n in shared_counts.items()
        if n >= min_shared
    ]
    assert_rows(
        co_citation_pairs(make_edges_df(spark, DENSE_EDGES), min_shared, chunk_size=4),
        expected,
    )


def test_co_citation_avoids_pair_explosion_on_large_reference_lists(spark):
    # Each of the two large reference lists would yield 1.25 billion pairs. Only neighbouring targets share a third citer.
    targets = spark.range(50_000)
    edges = targets.selectExpr(
        "explode(array(-1L, -2L, 100000 + id DIV 2)) AS source", "id AS target"
    )
    summary = co_citation_pairs(edges).selectExpr(
        "count(1)", "max(id_b - id_a)", "min(shared_citers)", "min(similarity)"
    )
    assert_rows(summary, [(25_000, 1, 3, 1.0)])
