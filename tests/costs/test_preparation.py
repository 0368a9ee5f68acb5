"""Test that preparing and saving a graph shuffles numeric ids rather than strings."""

from citegraph import PreparedPaths, prepare
from citegraph.operators.joins import join_edge_endpoints
from citegraph.operators.prepare import select_citation_columns
from citegraph.runtime.checkpoints import materialise
from tests.costs.conftest import CITATIONS
from tests.sessions import track_shuffles


def measure_string_join_shuffle_bytes(session, corpus) -> int:
    pairs_df = select_citation_columns(corpus.citations)
    with track_shuffles(session) as shuffle_metrics:
        materialise(
            join_edge_endpoints(
                pairs_df, corpus.index, key="pub_id", ends=("citing_id", "cited_id")
            )
        )
    return shuffle_metrics.bytes


def test_saving_graph_shuffles_less_than_string_id_join(session, corpus, tmp_path):
    with track_shuffles(session) as shuffle_metrics:
        saved = PreparedPaths.under(str(tmp_path)).save(
            prepare(corpus.publications, corpus.citations)
        )
    assert saved.edges.count() == CITATIONS
    assert shuffle_metrics.bytes < 0.85 * measure_string_join_shuffle_bytes(
        session, corpus
    )
