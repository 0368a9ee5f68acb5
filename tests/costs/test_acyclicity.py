"""Test that the acyclicity check shuffles little more data than building the edges."""

from citegraph.queries import steps
from tests.comparison import assert_rows
from tests.costs.conftest import CITATIONS, NUM_WORKS
from tests.costs.test_preparation import measure_string_join_shuffle_bytes
from tests.sessions import track_shuffles


def test_dag_check_shuffles_little_more_than_string_id_join(session, corpus, tmp_path):
    corpus.publications.write.parquet(str(tmp_path / "publications.parquet"))
    corpus.citations.write.parquet(str(tmp_path / "citations.parquet"))
    with track_shuffles(session) as shuffle_metrics:
        assert_rows(
            steps.is_dag(session, str(tmp_path)),
            [("articles", NUM_WORKS, CITATIONS, 0, True)],
        )
    assert shuffle_metrics.bytes < 1.5 * measure_string_join_shuffle_bytes(
        session, corpus
    )
