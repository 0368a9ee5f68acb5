"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citegraph.llm import gray_index, simhash
from tests import brute_force
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import table


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def generate_clustered_values(count: int) -> list[int]:
    """Generate a mix of random values, chains of values a few bits apart, and a dense cluster around zero."""
    rng = random.Random(1)
    values = [
        2**64 - 1,
        *(1 << a | 1 << b for a, b in combinations(range(0, 64, 6), 2)),
    ]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        values.append(rng.choice([rng.getrandbits(64), rng.choice(values) ^ flip_mask]))
    return values


@given(
    st.text(
        st.sampled_from("aAbÉé \t\n\x0b\x1c\xa0") | st.characters(codec="utf-8"),
        max_size=30,
    )
)
@settings(deadline=None, database=None)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) == to_signed_int64(
        plain.compute_simhash(text)
    )


@pytest.mark.parametrize("size", [1, 2, 5, 300])
def test_tree_finds_exactly_the_keys_within_hamming_distance(size, monkeypatch):
    monkeypatch.setattr(gray_index, "VISITS_PER_STEP", 50)
    queries = np.array(generate_clustered_values(300), np.uint64)
    keys = np.sort(queries[-size:])
    actual = [
        pair
        for batch in gray_index.GrayTree(keys).near(queries, 3, exact_bits=0)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ keys) <= 3))
    )


@pytest.mark.parametrize("fingerprints", [0, 10**4, 10**8, 10**10, 10**11])
def test_blocking_limits_prefix_collisions_at_any_scale(fingerprints):
    blocking = gray_index.BlockingScheme.cheapest(3, fingerprints)
    assert fingerprints / 2**blocking.leading_bits < 500 and len(blocking.layouts) <= 20


@pytest.mark.parametrize("leading", [1, 2, 3])
def test_any_three_bit_difference_is_outside_prefix_in_some_layout(spark, leading):
    blocking = gray_index.BlockingScheme(3, leading)
    diff_masks = sorted(
        to_signed_int64(sum(1 << bit for bit in bits))
        for bits in combinations(range(64), 3)
    )
    keys_pdf = (
        blocking.keys(
            table(spark, "fingerprint bigint", [(value,) for value in diff_masks])
        )
        .toArrow()
        .to_pandas()
    )
    covered_masks = set()
    for layout, group in keys_pdf.groupby("layout"):
        keys = group.key.to_numpy().view(np.uint64)
        restored = blocking.fingerprints(keys, layout)
        assert np.sort(restored).tolist() == diff_masks
        covered_masks.update(restored[keys >> 64 - blocking.leading_bits == 0].tolist())
    assert covered_masks == set(diff_masks)


@pytest.mark.parametrize(
    ("max_distance", "tile_size", "leading"),
    [(3, 2, None), (4, 50, None), (0, 50, None), (3, 50, 2), (3, 50, 3)],
)
def test_spanning_edges_preserve_connected_components(
    spark, max_distance, tile_size, leading
):
    values = list(map(to_signed_int64, generate_clustered_values(700)))
    df = table(spark, "fingerprint bigint", [(value,) for value in values])
    edges = [
        tuple(edge)
        for edge in gray_index.find_spanning_edges(
            df, max_distance, tile_size, leading
        ).collect()
    ]
    neighbours = brute_force.get_successors(edges + [edge[::-1] for edge in edges])
    components = {
        value: brute_force.find_reachable_vertices(neighbours, value) | {value}
        for value in values
    }
    assert components == plain.find_hamming_clusters(values, max_distance)


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs(spark):
    # Each of these 4,096 values is within Hamming distance 3 of 298 others.
    assert (
        gray_index.find_spanning_edges(spark.range(4096).toDF("fingerprint"), 3).count()
        == 4095
    )


def test_groups_match_reference_on_edge_cases(odd_docs):
    rows = [
        (doc_id, plain.compute_simhash(text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    clusters = plain.find_hamming_clusters((fingerprint for _, fingerprint in rows), 3)
    expected = []
    for doc_id, fingerprint in rows:
        members = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in clusters[fingerprint]
        ]
        min_doc_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append(
            (doc_id, to_signed_int64(fingerprint), min_doc_id, len(members))
        )
    assert_rows(simhash.near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group(strained):
    long_text = generate_text(1, 3000)
    unique_rows = [
        (1, long_text),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (None, generate_text(4)),
        (5, None),
    ]
    duplicates = [(n, long_text + f" page {n % 3}") for n in range(10, 110)] + [
        (None, long_text),
        (1, long_text),
        (6, ""),
        *unique_rows[3:],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(strained, duplicates + unique_rows))
    )
    assert_rows(
        deduplicated_df,
        with_conflicting_columns(make_documents_df(strained, unique_rows)).collect(),
    )


def test_empty_table(no_docs):
    assert_rows(simhash.near_duplicate_groups(no_docs), [])
