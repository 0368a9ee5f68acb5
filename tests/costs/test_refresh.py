"""Test that refreshing the saved graph shuffles few citations and matches ids exactly under any join key encoding."""

from datetime import datetime

import pytest

from citegraph import prepare
from citegraph.operators.prepare import join_citation_endpoints
from tests.comparison import assert_rows
from tests.sessions import table

MAY_TIMESTAMP = datetime(2025, 5, 1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_packed_ids_require_exact_string_match(spark, strained, how):
    # Synthetic malformed and non-canonical ids.
    ids = [
        "pub.7",
        "pub.007",
        "pub.+7",
        "pub.-7",
        "7",
        "PUB.7",
        "pub.7 ",
        "pub.0",
        "pub.",
        "",
        "=",
        None,
    ]
    ids += [f"pub.{2**63 - 1}", f"pub.{2**63}"]
    numeric_ids = [
        7,
        7,
        7,
        -7,
        7,
        None,
        None,
        0,
        None,
        None,
        None,
        None,
        2**63 - 1,
        None,
    ]

    def run_join(session):
        pairs_df = table(
            session,
            "citing_id string, cited_id string",
            [(a, b) for a in ids for b in [*ids, "pub.8"]],
        )
        joined_df = join_citation_endpoints(
            pairs_df,
            table(session, "pub_id string, number bigint", zip(ids, numeric_ids)),
            how,
        )
        return joined_df.select(
            "citing_id", "cited_id", "source_number", "target_number"
        )

    assert_rows(run_join(strained), run_join(spark).collect())
