"""Metrics based on reference list overlap: disruption and co-citation.

Reference lists are always hash-partitioned into chunks of bounded size, so a work with
millions of references is spread over many tasks without being truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from citegraph.functions.columns import aliased_exprs
from citegraph.operators.joins import lookup_join, shuffle_lookup_join
from citegraph.runtime.checkpoints import MaterialisedTable, materialise

CHUNK_SIZE = 64


def disruption_scores(edges: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Measure whether a work is cited instead of its references or together with them.

    Returns one row per vertex that both cites and is cited. ``consolidating`` counts the citers that also
    cite one of its references and ``disrupting`` counts the rest; ``disruption`` is their difference divided
    by their sum. The cost per edge is proportional to one chunk or to the shorter of its two reference lists.
    """
    non_loop_edges = materialise(
        edges.select("source", "target").where("source != target")
    ).frame
    chunks, long_lists = _build_chunked_adjacency_lists(non_loop_edges, chunk_size)
    chunk_lookup = chunks.select("source AS searched", "chunk", "targets")

    # The signature is a Bloom filter: each reference sets one bit, so works whose bit is unset can be skipped.
    bit_mask_sql = "shiftleft(1L, hash(work))"
    signature_sql = f"IF(chunks = 1, aggregate(targets, 0L, (bits, work) -> bits | {bit_mask_sql}), -1L) AS signature"
    chunks_with_signature = chunks.frame.selectExpr(
        "source", "chunks AS source_chunks", signature_sql, "targets"
    )
    citations = chunks_with_signature.selectExpr(
        "* EXCEPT (targets)", "explode(targets) AS target"
    )
    short_lists = chunks.where("chunks = 1").select("source AS target", "targets")
    short_list_probes = shuffle_lookup_join(
        citations, short_lists, ["target"]
    ).selectExpr(
        "source",
        "target",
        "source AS searched",
        "source_chunks AS searched_chunks",
        f"filter(targets, work -> (signature & {bit_mask_sql}) != 0) AS sought",
    )

    long_list_citations = lookup_join(
        citations,
        long_lists.select("source AS target", "chunks AS target_chunks"),
        "target",
    )
    probe_keys = long_list_citations.selectExpr(
        "source",
        "target",
        "IF(source_chunks <= target_chunks, source, target) AS shorter",
        "IF(source_chunks <= target_chunks, target, source) AS searched",
        "greatest(source_chunks, target_chunks) AS searched_chunks",
        "explode(sequence(0, least(source_chunks, target_chunks) - 1)) AS chunk",
    )
    long_list_probes = shuffle_lookup_join(
        probe_keys,
        chunks.select("source AS shorter", "chunk", "targets AS sought"),
        ["shorter", "chunk"],
    )

    # A reference can only be in the chunk it hashes to, so probe just those chunks of the searched list.
    chunk_ids_sql = f"array_distinct(transform(sought, work -> {_chunk_id_sql('work', 'searched_chunks')}))"
    chunk_probes = short_list_probes.union(
        long_list_probes.select(short_list_probes.columns)
    ).withColumn("chunk", expr(f"explode({chunk_ids_sql})"))
    probe_results = shuffle_lookup_join(
        chunk_probes, chunk_lookup, ["searched", "chunk"], key_source=probe_keys
    )
    consolidating_edges = (
        probe_results.where("arrays_overlap(sought, targets)")
        .select("source", "target")
        .distinct()
    )

    indicators = citations.selectExpr(
        "target AS id", "1 AS citers", "0 AS together", "false AS cites"
    )
    indicators = indicators.union(
        consolidating_edges.selectExpr("target", "0", "1", "false")
    )
    indicators = indicators.union(chunks.frame.selectExpr("source", "0", "0", "true"))
    counts = indicators.groupBy("id").agg(
        *aliased_exprs(
            citers="sum(citers)", together="sum(together)", cites="any(cites)"
        )
    )
    return counts.where("cites AND citers > 0").select(
        "id",
        *aliased_exprs(
            disrupting="citers - together",
            consolidating="together",
            disruption="(citers - 2 * together) / citers",
        ),
    )


def co_citation_pairs(
    edges: DataFrame, min_shared: int = 3, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` co-cited by at least ``min_shared`` works, with their cosine ``similarity``.

    This is an exact overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each
    target's suffix (``set_aside``) is its ``min_shared - 1`` citers with the longest reference lists. A
    qualifying pair must still share a citer in both prefixes, so the longest lists produce few or no
    candidates. Suffix citers are then verified for the candidate pairs only.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, got {min_shared}")
    distinct_edges = materialise(
        edges.select("source", "target").dropna().distinct()
    ).frame
    eligible_targets = materialise(
        distinct_edges.groupBy("target")
        .agg(*aliased_exprs(citers="count(1)"))
        .where(f"citers >= {min_shared:d}")
    )
    eligible_edges = materialise(
        lookup_join(distinct_edges, eligible_targets, "target")
    )
    targets = _get_top_degree_citers(eligible_edges.frame, min_shared - 1)

    flagged_edges = lookup_join(
        eligible_edges.frame, targets.select("id AS target", "set_aside"), "target"
    ).selectExpr(
        "source", "target", "array_contains(set_aside.source, source) AS is_set_aside"
    )
    candidates = _count_co_occurrences(
        materialise(flagged_edges.where("NOT is_set_aside").drop("is_set_aside")).frame,
        chunk_size,
    )
    for side in "ab":
        target_lookup = targets.select(
            f"id AS id_{side}", f"citers AS citers_{side}", f"set_aside AS {side}"
        )
        candidates = lookup_join(
            candidates,
            target_lookup,
            f"id_{side}",
            key_source=distinct_edges.selectExpr(f"target AS id_{side}"),
        )

    # A citer in only one target's suffix can cite the other target only if it sorts after the other's entire suffix.
    overlap_bounds = candidates.selectExpr(
        "id_a",
        "id_b",
        "meetings + size(array_intersect(a.source, b.source)) AS meetings",
        "CAST(citers_a AS DOUBLE) * citers_b AS product",
        "IF(array_max(a) > array_max(b), id_b, id_a) AS target",
        "filter(concat(a, b), citer -> citer > least(array_max(a), array_max(b))).source AS undecided",
    )
    viable_candidates = materialise(
        overlap_bounds.where(f"meetings + size(undecided) >= {min_shared:d}")
    ).frame
    probes = viable_candidates.selectExpr(
        "* EXCEPT (undecided)", "explode_outer(undecided) AS source"
    )
    probe_results = lookup_join(
        probes,
        eligible_edges.select("source", "target", "true AS cites_both"),
        ["source", "target"],
        "left",
    )
    # Most probes have no match. Keep unmatched rows only for pairs that already meet the threshold.
    relevant_results = probe_results.where(f"cites_both OR meetings >= {min_shared:d}")
    pairs = relevant_results.groupBy("id_a", "id_b").agg(
        *aliased_exprs(
            shared_citers="max(meetings) + count(cites_both)", product="max(product)"
        )
    )
    return pairs.where(f"shared_citers >= {min_shared:d}").selectExpr(
        "id_a", "id_b", "shared_citers", "shared_citers / sqrt(product) AS similarity"
    )


def _chunk_id_sql(target_col: str, num_chunks_col: str) -> str:
    return f"pmod(xxhash64({target_col}), {num_chunks_col})"


def _build_chunked_adjacency_lists(
    edges: DataFrame, chunk_size: int
) -> tuple[MaterialisedTable, MaterialisedTable]:
    """Return deduplicated references as ``(source, chunk, chunks, targets)`` rows, and the multi-chunk sources."""
    chunk_counts = edges.groupBy("source").agg(
        *aliased_exprs(chunks=f"ceil(count(1) / {chunk_size:d})")
    )
    long_lists = materialise(chunk_counts.where("chunks > 1"))
    edges_with_counts = lookup_join(edges, long_lists, "source", "left").fillna(
        1, ["chunks"]
    )
    chunked_edges = edges_with_counts.withColumn(
        "chunk", expr(_chunk_id_sql("target", "chunks"))
    )
    return (
        materialise(
            chunked_edges.groupBy("source", "chunk", "chunks").agg(
                *aliased_exprs(targets="collect_set(target)")
            )
        ),
        long_lists,
    )


def _get_top_degree_citers(edges: DataFrame, top_n: int) -> MaterialisedTable:
    """Return each target ``id`` with its number of ``citers`` and its ``top_n`` citers by out-degree."""
    edges_with_degree = lookup_join(
        edges, edges.groupBy("source").agg(*aliased_exprs(length="count(1)")), "source"
    )
    citer_rank = row_number().over(
        Window.partitionBy("target").orderBy(desc("length"), "source")
    )
    # Spark also applies this rank filter before the shuffle, so a heavily cited work does not skew one task.
    top_citers = edges_with_degree.withColumn("place", citer_rank).where(
        f"place <= {max(top_n, 1)}"
    )
    suffix_sql = f"collect_list(struct(-length AS brevity, source)) FILTER (WHERE place <= {top_n})"
    return materialise(
        top_citers.groupBy(*aliased_exprs(id="target")).agg(
            *aliased_exprs(citers="max(citers)", set_aside=suffix_sql)
        )
    )


def _count_co_occurrences(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Count the sources shared by each pair of targets, processing one pair of chunks at a time."""
    chunks, _ = _build_chunked_adjacency_lists(edges, chunk_size)
    left_chunks = chunks.frame.selectExpr(
        "source",
        "chunk AS home",
        "targets AS near",
        "explode(sequence(chunk, chunks - 1)) AS chunk",
    )
    right_chunks = chunks.frame.selectExpr("source", "chunk", "targets AS far")
    chunk_pairs = left_chunks.join(right_chunks.hint("merge"), ["source", "chunk"])
    left_exploded = chunk_pairs.selectExpr(
        "home = chunk AS same", "far", "explode(near) AS a"
    )
    target_pairs = left_exploded.selectExpr("same", "a", "explode(far) AS b")
    ordered_pairs = target_pairs.where("a < b OR NOT same").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b"
    )
    return ordered_pairs.groupBy("id_a", "id_b").agg(
        *aliased_exprs(meetings="count(1)")
    )
