"""Test that disruption scoring shuffles each edge only a few times."""

from citegraph.graph.overlap import disruption_scores
from tests.comparison import assert_rows
from tests.sessions import track_shuffles


def test_short_adjacency_lists_need_few_shuffles(session):
    works_df = session.range(0, 2000, 1, 2)
    edges_df = works_df.selectExpr(
        "id AS source",
        "explode(array(id - 1, id - 2, id - 10, id - 30, id - 70)) AS target",
    )
    with track_shuffles(session) as shuffle_metrics:
        scores = {row.id: row for row in disruption_scores(edges_df).collect()}
    assert all(tuple(scores[n]) == (n, 4, 1, 0.6) for n in range(1900))
    assert shuffle_metrics.rows < 5 * 10_000


def test_duplicate_edges_are_counted_once(spark):
    edges_df = spark.range(50).selectExpr(
        "stack(4, 3L, 2L, 3L, 1L, 2L, 1L, 4L, 2L) AS (source, target)"
    )
    assert_rows(disruption_scores(edges_df, chunk_size=4), [(2, 1, 1, 0.0)])
