"""String IDs are hashed to bigints for ranking, without ever merging distinct IDs."""

import pytest

from citegraph.graph import ranking
from tests import worked_example as example
from tests.comparison import assert_rows
from tests.sessions import table


@pytest.mark.parametrize(("collide", "id_type"), [(False, "bigint"), (True, "string")])
def test_pagerank_uses_hashed_ids_unless_hashes_collide(
    spark, monkeypatch, collide, id_type
):
    graphs, original_solve = [], ranking._solve
    monkeypatch.setattr(
        ranking,
        "_solve",
        lambda graph, *args: graphs.append(graph) or original_solve(graph, *args),
    )
    if collide:
        monkeypatch.setattr(ranking, "NAME_HASH", "pmod(xxhash64({}), 3)")
    string_ids = [None, "", " ", "a", "A", "a ", "7", "007"]
    edges = [
        (string_ids[source], string_ids[target])
        for source, target in [*example.EDGES, (0, 1), (2, 0)]
    ]
    scores = ranking.pagerank(
        table(spark, "source string, target string", edges)
    ).scores
    assert_rows(
        scores, [(string_ids[vertex], *metrics) for vertex, *metrics in example.SCORES]
    )
    assert [dict(graph.vertices.frame.dtypes)["id"] for graph in graphs] == [id_type]
