"""Test that rejected co-citation candidate pairs are not reshuffled."""

from citegraph.graph.overlap import co_citation_pairs
from tests.sessions import track_shuffles


def test_rejected_candidates_are_not_reshuffled(session):
    # Each cell of a grid is cited by its row, its column and its diagonal, so no two cells share two citers.
    cells_df, grid_size = session.range(23 * 23), 23
    citer_exprs = f"id DIV {grid_size}, 100 + id % {grid_size}, 200 + (id DIV {grid_size} + id) % {grid_size}"
    pairs_df = co_citation_pairs(
        cells_df.selectExpr(
            f"explode(array({citer_exprs})) AS source", "1000 + id AS target"
        ),
        2,
    )
    with track_shuffles(session) as shuffle_metrics:
        assert pairs_df.collect() == []
    num_candidates = grid_size * grid_size * (grid_size - 1)
    assert shuffle_metrics.rows < 1.5 * num_candidates
