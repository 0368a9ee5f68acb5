"""Test that journal ranking looks up journals and dates in the same citation join."""

import pytest

from citegraph import Corpus
from citegraph.plans.perspectives import rank_journals
from tests.costs.conftest import CITATIONS
from tests.sessions import track_shuffles, table


def test_citations_are_shuffled_once_per_endpoint(session, corpus):
    with track_shuffles(session) as shuffle_metrics:
        assert rank_journals(corpus).count() == 4
    assert shuffle_metrics.rows < 2.5 * CITATIONS


def test_edge_with_non_numeric_id_raises(spark):
    records = [("pub.1", "2000", "article", 1), ("pub.x", "2001", "article", 2)]
    works_df = table(
        spark,
        "id string, publication_date string, publication_type string, journal_id bigint",
        records,
    )
    with pytest.raises(Exception, match="publication id is not numeric: pub.x"):
        rank_journals(
            Corpus(
                works_df,
                table(spark, "pub_id string, cited_id string", [("pub.x", "pub.1")]),
            )
        )
