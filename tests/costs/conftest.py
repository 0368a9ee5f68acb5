"""Fixtures for a synthetic corpus with far more citations than works, and a session that cannot broadcast the works."""

import pytest

from citegraph import Corpus
from tests.sessions import make_low_broadcast_threshold_session

NUM_WORKS = 1000
CITATIONS = 30_000


def build_raw_id_sql(index_expr: str) -> str:
    return f"'pub.' || pmod(xxhash64(CAST({index_expr} AS BIGINT)), 9000000000)"


@pytest.fixture
def session(spark):
    return make_low_broadcast_threshold_session(spark)


@pytest.fixture
def corpus(session) -> Corpus:
    """Build a corpus in which every citation points to an older work."""
    publications_df = session.range(0, NUM_WORKS, 1, 2).selectExpr(
        "CAST(date_add(DATE '2000-01-01', CAST(id AS INT)) AS STRING) AS publication_date",
        "'article' AS publication_type",
        "id DIV 250 AS journal_id",
        f"{build_raw_id_sql('id')} AS id",
    )
    citing_expr = f"(1 + id * {NUM_WORKS - 1} DIV {CITATIONS})"
    citations_df = session.range(0, CITATIONS, 1, 2).selectExpr(
        f"{build_raw_id_sql(citing_expr)} AS pub_id",
        f"{build_raw_id_sql(f'pmod(xxhash64(id, 1), {citing_expr})')} AS cited_id",
    )
    return Corpus(publications_df, citations_df)
