"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.graph.components import weak_components
from citegraph.llm.documents import (
    wrap_with_key,
    row_key,
    sanitize_text,
    drop_rejected_rows,
)
from citegraph.llm.gray_index import BITS, find_spanning_edges
from citegraph.llm.workers import add_columns
from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import materialise

HASH_SEED = 42

# The largest chunk of shingles whose per-bit counts cannot overflow uint16.
SHINGLES_PER_STEP = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text (the bitwise majority of its shingle hashes) as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than one shingle is
    treated as a single shingle, text with no words returns 0, and tied bits are set to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Rows whose fingerprints are within Hamming distance ``max_distance`` are linked into connected components.
    A component's id is its smallest non-null ``doc_id``, or null if there is none. Texts with no words all have
    fingerprint 0 and so share a component. Duplicate rows each count towards the component size.
    """
    components_df = _assign_components(docs, shingle_words, max_distance)
    return components_df.selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``. Ties are broken by a hash of the text, then arbitrarily.
    """
    duplicates_df = _assign_components(docs, shingle_words, max_distance).where(
        "component_size > 1"
    )
    key_counts_df = duplicates_df.groupBy(
        "row_key", expr("row_key = keeper AS stays")
    ).count()
    affected_keys = materialise(
        key_counts_df.where("NOT stays OR count > 1"),
        repeated_keepers="count_if(stays)",
    )
    unaffected_df = drop_rejected_rows(docs, row_key(), affected_keys)
    if not affected_keys.totals["repeated_keepers"]:
        return unaffected_df
    canonical_copies_df = lookup_join(
        wrap_with_key(docs, row_key()),
        affected_keys.where("stays").select("row_key"),
        "row_key",
        "semi",
    )
    return unaffected_df.union(
        canonical_copies_df.dropDuplicates(["row_key"]).select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint, component size and the key of its component's canonical row (``keeper``)."""
    require_columns(docs, ["doc_id", "text"], "the document table")
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(row_key(), "text")
    fingerprints = materialise(
        add_columns(
            texts,
            sanitize_text(),
            shingle_words,
            _fingerprint_batch,
            "fingerprint bigint",
        ).drop("text")
    )

    components_df = weak_components(
        find_spanning_edges(fingerprints.frame, max_distance)
    )
    joined_df = lookup_join(
        fingerprints.frame,
        components_df.selectExpr("id AS fingerprint", "component_id"),
        "fingerprint",
        "left",
    )
    labelled_df = joined_df.select(
        "row_key",
        "fingerprint",
        *aliased_exprs(label="coalesce(component_id, fingerprint)"),
    )
    component_aggs = aliased_exprs(
        keeper="min(struct(row_key.doc_id IS NULL, row_key)).row_key",
        component_size="count(1)",
    )
    duplicate_groups_df = (
        labelled_df.groupBy("label").agg(*component_aggs).where("component_size > 1")
    )
    component_cols = aliased_exprs(
        keeper="coalesce(keeper, row_key)", component_size="coalesce(component_size, 1)"
    )
    return lookup_join(labelled_df, duplicate_groups_df, "label", "left").select(
        "row_key", "fingerprint", *component_cols
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    fingerprints = [
        fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.StructArray.from_arrays(
        [pa.array(fingerprints, pa.int64())], ["fingerprint"]
    )
