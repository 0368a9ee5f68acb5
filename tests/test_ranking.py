"""Compare PageRank influence scores with exact solutions."""

from pathlib import Path

import pytest

from citegraph import CyclicGraphError, RankSettings, as_edges, pagerank
from citegraph.errors import InvalidTeleportError, CheckpointMismatchError
from citegraph.graph import power
from citegraph.graph.ranking import (
    convergence_report,
    rank_acyclic_graphs,
    rank_personalised_graphs,
)
from citegraph.graph.restart import restartable_pagerank
from citegraph.graph.sweeps import damping_sweep
from tests import brute_force
from tests import worked_example as example
from tests.comparison import assert_rows
from tests.sessions import make_edges_df, table

GRAPHS_SCHEMA = "name string, source bigint, target bigint"
TRIANGLE_EDGES = [(1, 2), (2, 3), (3, 1), (4, 1)]


def assert_scores(ranking, expected):
    assert_rows(ranking.scores.select("id", "influence_score"), list(expected.items()))


def test_scores_and_degrees_match_worked_example(spark):
    ranking = pagerank(make_edges_df(spark, example.EDGES), require_acyclic=True)
    assert_rows(ranking.scores, example.SCORES)
    assert ranking.converged


def test_pagerank_handles_cycles_duplicate_edges_and_hubs(strained):
    edges = (
        brute_force.generate_random_edges(1, 150, 200)
        + [(0, n) for n in range(450)]
        + [(n, 1) for n in range(2, 450)]
    )
    ranking = pagerank(
        make_edges_df(strained, [*edges, (None, 3), (3, None)]),
        RankSettings(damping=0.3),
    )
    assert_scores(ranking, brute_force.pagerank(edges, 0.3))


def test_copies_column_is_equivalent_to_duplicate_edges(spark):
    weighted_edges = (
        make_edges_df(spark, example.EDGES)
        .groupBy("source", "target")
        .count()
        .withColumnRenamed("count", "copies")
    )
    assert_rows(pagerank(weighted_edges).scores, example.SCORES)


def test_zero_damping_gives_uniform_scores(spark):
    assert_scores(
        pagerank(make_edges_df(spark, TRIANGLE_EDGES), RankSettings(damping=0)),
        dict.fromkeys([1, 2, 3, 4], 0.25),
    )


@pytest.mark.parametrize(
    "settings",
    [RankSettings(epsilon=0.1), RankSettings(max_iterations=1)],
    ids=["sum", "power"],
)
def test_require_acyclic_rejects_cycles(spark, settings):
    with pytest.raises(CyclicGraphError):
        pagerank(
            make_edges_df(spark, [*example.EDGES, (1, 2)]),
            settings,
            require_acyclic=True,
        )


def test_require_acyclic_accepts_chain_longer_than_iteration_count(spark):
    chain = make_edges_df(spark, [(n + 1, n) for n in range(20)])
    assert pagerank(chain, RankSettings(epsilon=0.1), require_acyclic=True).converged


def test_returns_last_iterate_when_max_iterations_is_reached(spark, caplog):
    ranking = pagerank(
        make_edges_df(spark, example.EDGES), RankSettings(max_iterations=1)
    )
    assert_scores(
        ranking,
        {
            n + 1: numerator / 1176
            for n, numerator in enumerate([250, 138, 194, 222, 138, 138, 96])
        },
    )
    assert (ranking.iterations, ranking.converged) == (1, False)
    assert "has not converged" in caplog.text


def test_reports_convergence_on_last_allowed_iteration(spark):
    iterates = [
        brute_force.pagerank(example.EDGES, 0.5, iterations=iteration)
        for iteration in range(12)
    ]
    l1_deltas = [
        sum(abs(new[n] - old[n]) for n in new)
        for old, new in zip(iterates, iterates[1:])
    ]
    required_iterations = next(
        iteration for iteration, delta in enumerate(l1_deltas, 1) if delta < 1e-3
    )
    settings_by_name = {
        name: RankSettings(0.5, 1e-3, limit)
        for name, limit in [
            ("ample", 99),
            ("just", required_iterations),
            ("short", required_iterations - 1),
        ]
    }
    expected = [
        ("ample", required_iterations, True),
        ("just", required_iterations, True),
        ("short", required_iterations - 1, False),
    ]
    assert_rows(
        convergence_report(make_edges_df(spark, example.EDGES), settings_by_name),
        expected,
    )


def test_ranks_multiple_graphs_in_batches(spark, monkeypatch):
    monkeypatch.setattr(power, "GRAPHS_PER_BATCH", 10)
    graphs = {
        f"graph {seed}": brute_force.generate_random_edges(seed, 6, 9)
        for seed in range(13)
    }
    edges = table(
        spark,
        GRAPHS_SCHEMA,
        [(name, *edge) for name in graphs for edge in graphs[name]],
    )
    expected = [
        (name, *row)
        for name in graphs
        for row in brute_force.pagerank(graphs[name], 0.5, iterations=2).items()
    ]
    assert_rows(
        pagerank(edges, RankSettings(max_iterations=2), by=["name"]).scores.drop(
            "in_degree", "out_degree"
        ),
        expected,
    )


@pytest.mark.parametrize("limit", [2, 1000])
def test_personalised_scores(spark, limit):
    weights = table(
        spark,
        "id bigint, weight double",
        [(5, 1.0), (5, 2.0), (3, 1.0), (2, None), (77, 9.0)],
    )
    ranking = pagerank(
        make_edges_df(spark, example.EDGES),
        RankSettings(max_iterations=limit),
        teleport=weights,
    )
    assert_scores(
        ranking,
        brute_force.pagerank(
            example.EDGES, 0.5, {5: 3, 3: 1}, None if ranking.converged else limit
        ),
    )
    assert ranking.converged == (limit == 1000)


@pytest.mark.parametrize(
    "weights",
    [
        [(1, 1.0), (77, -1.0)],
        [(1, float("nan"))],
        [(1, float("inf"))],
        [(1, 0.0), (77, 1.0)],
        [],
    ],
)
def test_rejects_invalid_teleport_weights(spark, weights):
    with pytest.raises(InvalidTeleportError):
        pagerank(
            make_edges_df(spark, example.EDGES),
            teleport=table(spark, "id bigint, weight double", weights),
        )


def test_reports_rejected_graphs_and_ranks_valid_graphs(spark):
    edges = table(spark, GRAPHS_SCHEMA, [("line", 2, 1), ("loop", 1, 1)])
    acyclic = rank_acyclic_graphs(edges, ["name"])
    assert_rows(acyclic.refused, [("loop", "the graph has a directed cycle")])
    assert_rows(acyclic.scores, [("line", 1, 0.6, 1, 0), ("line", 2, 0.4, 0, 1)])

    weights = table(spark, "name string, id bigint, weight double", [("line", 1, 5.0)])
    personalised = rank_personalised_graphs(edges, weights, ["name"])
    assert_rows(
        personalised.refused, [("loop", "the weights of the vertices sum to 0")]
    )
    assert_rows(personalised.scores, [("line", 1, 1.0, 1, 0), ("line", 2, 0.0, 0, 1)])

    capped = rank_personalised_graphs(
        edges, weights, ["name"], RankSettings(max_iterations=1)
    )
    assert_rows(capped.scores, personalised.scores.collect())
    assert_rows(rank_personalised_graphs(edges, weights.limit(0), ["name"]).scores, [])


@pytest.mark.parametrize(
    "bad",
    [
        {"damping": 1},
        {"damping": -0.1},
        {"damping": float("nan")},
        {"epsilon": 0},
        {"max_iterations": 0},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        RankSettings(**bad)


def test_pagerank_leaves_session_config_and_cache_unchanged(spark):
    session = spark.newSession()
    initial_conf = session.conf.getAll
    initial_rdd_count = len(session.sparkContext._jsc.getPersistentRDDs())
    pagerank(make_edges_df(session, example.EDGES))
    assert (
        session.conf.getAll,
        len(session.sparkContext._jsc.getPersistentRDDs()),
    ) == (initial_conf, initial_rdd_count)


def test_pagerank_resumes_from_last_complete_checkpoint(spark, tmp_path: Path):
    edges = make_edges_df(spark, example.EDGES)
    checkpoint_dir = str(tmp_path)
    first = restartable_pagerank(edges, checkpoint_dir, stop_after=2)
    assert (first.continued_from, first.ranking.converged) == (0, False)

    # Simulate a partially written checkpoint.
    (tmp_path / "v000002-cutoff").mkdir()
    (tmp_path / "v000002-cutoff" / "part-00000.parquet").write_text("PAR")
    (tmp_path / "_versions" / "000002.json.draft").write_text("{")
    second = restartable_pagerank(edges.repartition(3), checkpoint_dir)
    assert (second.continued_from, second.ranking.converged) == (2, True)
    assert_rows(second.ranking.scores, example.SCORES)
    assert_rows(
        restartable_pagerank(edges, checkpoint_dir).ranking.scores, example.SCORES
    )

    with pytest.raises(CheckpointMismatchError):
        restartable_pagerank(edges, checkpoint_dir, RankSettings(damping=0.85))
    with pytest.raises(CheckpointMismatchError):
        restartable_pagerank(
            make_edges_df(spark, [*example.EDGES[1:], (7, 1)]), checkpoint_dir
        )


def test_every_rejected_graph_is_reported(spark, tmp_path, caplog):
    edges = table(spark, GRAPHS_SCHEMA, [(f"loop {n}", 1, 1) for n in range(150)])
    weights = table(spark, "name string, id bigint, weight double", [])
    rank_acyclic_graphs(edges, ["name"])
    rank_personalised_graphs(
        edges, weights, ["name"], refusals=str(tmp_path / "refused")
    )
    reports = [
        record.args for record in caplog.records if "not ranked" in record.message
    ]
    assert [
        (count, spark.read.parquet(path).distinct().count()) for count, path in reports
    ] == [(150, 150)] * 2


def test_stops_at_first_iteration_with_no_change(spark):
    assert pagerank(make_edges_df(spark, [(2, 1)])).iterations == 2
    assert (
        pagerank(make_edges_df(spark, [(n + 1, n) for n in range(10)])).iterations == 11
    )


def test_restartable_pagerank_and_damping_sweep_reject_insufficient_max_iterations(
    spark, tmp_path
):
    edges = make_edges_df(spark, example.EDGES)
    with pytest.raises(ValueError, match="max_iterations"):
        restartable_pagerank(edges, str(tmp_path), RankSettings(max_iterations=2))
    with pytest.raises(ValueError, match="max_iterations"):
        damping_sweep(edges, [0.3, 0.9], RankSettings(max_iterations=60))


def test_approximate_scores_meet_error_bound_on_bottleneck_graph(spark):
    bottleneck_edges = (
        [(n, 1) for n in range(1000, 10_700)]
        + [(n, n + 1) for n in range(1, 8)]
        + [(8, n) for n in range(9, 259)]
    )
    edges = make_edges_df(spark, bottleneck_edges)
    exact, estimated = (
        dict(pagerank(edges, settings).scores.select("id", "influence_score").collect())
        for settings in (RankSettings(), RankSettings.approximate(0.05, 0.99))
    )
    assert sum(
        abs(estimated[n] - exact[n]) <= 0.05 * exact[n] for n in exact
    ) >= 0.99 * len(exact)


@pytest.mark.parametrize(
    "names",
    [("target", "source", "copies"), ("select", "a.b c", "`"), ("x", "x", "graph")],
)
def test_as_edges_selects_columns_by_position(spark, names):
    input_df = table(
        spark, "a string, b string, c int", [("B ", "", 5), (None, "", 5)]
    ).toDF(*names)
    ranking = pagerank(as_edges(input_df, graph=names[2]), by=["graph"])
    assert as_edges(input_df).columns == ["source", "target"]
    assert_rows(ranking.scores, [(5, "", 0.6, 1, 0), (5, "B ", 0.4, 0, 1)])
