"""Link 64-bit fingerprints within a small Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each node stores the bits common to all of its
descendants as a mask and a pattern. A search accumulates its distance from those patterns as it descends,
and prunes a subtree as soon as the distance exceeds the threshold (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).

When split into d + k blocks, fingerprints within distance d match exactly on at least k blocks. The index is
built once for each choice of k blocks, which are permuted into a prefix that must match exactly, so the upper
nodes prune aggressively. Every k finds the same links; k grows with the corpus to limit chance collisions.

The upper levels are DataFrames traversed with joins. Their leaves are tiles of a fixed number of
fingerprints, whose levels are arrays within a task. A large cluster of similar fingerprints is thus spread
over many tiles and tasks, and each task returns a spanning forest instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from citegraph.functions.columns import aliased_exprs, sql_array
from citegraph.llm.workers import ship_library
from citegraph.operators.joins import join_edge_endpoints
from citegraph.operators.ordering import with_global_position
from citegraph.runtime.checkpoints import MaterialisedTable, materialise

BITS = 64
ALL_BITS = (1 << BITS) - 1

TILE_SIZE = 8_192
TABLE_FAN_OUT = 16
TILE_FAN_OUT = 4

# Maximum number of (fingerprint, node) pairs expanded per traversal step within a task.
VISITS_PER_STEP = 1 << 16

# Sorting and shuffling one fingerprint costs roughly this many comparisons within a tile.
COMPARISONS_PER_SORT = 256

# Each node stores the bitwise AND and OR of its fingerprints, and the range of their leading blocks.
SUMMARY_AGGREGATES = {
    "in_all": "bit_and(in_all)",
    "in_any": "bit_or(in_any)",
    "first_block": "min(first_block)",
    "last_block": "max(last_block)",
}


@dataclass(frozen=True)
class BlockingScheme:
    """A split of a fingerprint into ``max_distance + leading`` blocks. Each layout uses ``leading`` of them as its prefix."""

    max_distance: int
    leading: int

    @classmethod
    def cheapest(cls, max_distance: int, num_fingerprints: int) -> BlockingScheme:
        """Return the lowest-cost scheme, trading off the number of layouts against prefix collisions per layout."""

        def estimate_cost(blocking: BlockingScheme) -> float:
            expected_collisions = num_fingerprints / 2**blocking.leading_bits
            return math.comb(max_distance + blocking.leading, max_distance) * (
                COMPARISONS_PER_SORT + expected_collisions
            )

        return min(
            (
                cls(max_distance, leading)
                for leading in range(1, BITS - max_distance + 1)
            ),
            key=estimate_cost,
        )

    @property
    def block_bits(self) -> int:
        """The block width in bits. Remainder bits are not assigned to any block."""
        return BITS // (self.max_distance + self.leading)

    @property
    def leading_bits(self) -> int:
        """The length in bits of the key prefix that must match exactly."""
        return self.leading * self.block_bits

    @cached_property
    def places(self) -> np.ndarray:
        """The bitmask of each leading block."""
        block_mask = (1 << self.block_bits) - 1
        return np.array(
            [
                block_mask << BITS - self.block_bits * (position + 1)
                for position in range(self.leading)
            ],
            np.uint64,
        )

    @cached_property
    def layouts(self) -> list[list[int]]:
        """For each layout, the bit offset from each of the `places`, in order, down to the block it is swapped with."""
        block_combinations = combinations(
            range(self.max_distance + self.leading), self.leading
        )
        return [
            [
                self.block_bits * (block - position)
                for position, block in enumerate(blocks)
            ]
            for blocks in block_combinations
        ]

    def keys(self, fingerprints: DataFrame) -> DataFrame:
        """Permute each ``fingerprint`` into one ``key`` per ``layout``."""
        layouts_expr = (
            f"posexplode({sql_array(self.layouts, 'ARRAY<INT>')}) AS (layout, gaps)"
        )
        keys_df = fingerprints.selectExpr("fingerprint AS key", layouts_expr)
        for position, mask in enumerate(self.places.view(np.int64)):
            keys_df = keys_df.withColumn(
                "change", expr(f"(key ^ shiftleft(key, gaps[{position}])) & {mask}L")
            )
            keys_df = keys_df.withColumn(
                "key",
                expr(f"key ^ change ^ shiftrightunsigned(change, gaps[{position}])"),
            )
        return keys_df.select("layout", "key")

    def fingerprints(self, keys: np.ndarray, layout: int) -> np.ndarray:
        """Invert a layout's permutation to recover signed fingerprints from unsigned keys."""
        for mask, shift in zip(self.places[::-1], self.layouts[layout][::-1]):
            delta = (keys ^ keys << shift) & mask
            keys = keys ^ delta ^ delta >> shift
        return keys.view(np.int64)


class GrayTree:
    """In-memory index of one tile. Each node stores only the common bits not already covered by its parent."""

    def __init__(self, keys: np.ndarray):
        and_bits, or_bits, self.levels = keys, keys, []
        while len(and_bits) > 1:
            common_mask = ~(and_bits ^ or_bits)
            group_starts = np.arange(0, len(and_bits), TILE_FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, group_starts)
            parent_or = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_diff_mask = np.repeat(parent_and ^ parent_or, TILE_FAN_OUT)[
                : len(and_bits)
            ]
            self.levels.append((common_mask & parent_diff_mask, and_bits))
            and_bits, or_bits = parent_and, parent_or
        self.levels.append((~(and_bits ^ or_bits), and_bits))

    def near(
        self, queries: np.ndarray, max_distance: int, exact_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of query-key pairs within Hamming distance ``max_distance`` that match on ``exact_bits``."""
        zeros = np.zeros(len(queries), np.int64)
        stack = [(len(self.levels) - 1, np.arange(len(queries)), zeros, zeros)]
        while stack:
            level, query_idx, distance, node_idx = stack.pop()
            masks, patterns = self.levels[level]
            diff_bits = (
                queries[query_idx] ^ patterns.take(node_idx, mode="clip")
            ) & masks.take(node_idx, mode="clip")
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (
                (node_idx < len(masks))
                & (distance <= max_distance)
                & ((diff_bits & np.uint64(exact_bits)) == 0)
            )
            query_idx, node_idx, distance = (
                query_idx[is_candidate],
                node_idx[is_candidate],
                distance[is_candidate],
            )
            if level == 0:
                yield query_idx, node_idx
                continue
            for start in range(0, len(query_idx), VISITS_PER_STEP):
                chunk = slice(start, start + VISITS_PER_STEP)
                children = (
                    TILE_FAN_OUT * node_idx[chunk, None] + np.arange(TILE_FAN_OUT)
                ).ravel()
                stack.append(
                    (
                        level - 1,
                        *(
                            values[chunk].repeat(TILE_FAN_OUT)
                            for values in (query_idx, distance)
                        ),
                        children,
                    )
                )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    leading_blocks: int | None = None,
) -> DataFrame:
    """Return ``source``, ``target`` edges between values of ``fingerprint``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    ``tile_size`` and ``leading_blocks`` (chosen by `BlockingScheme.cheapest` by default) affect only performance.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    if leading_blocks is not None and not 1 <= leading_blocks <= BITS - max_distance:
        raise ValueError(f"leading_blocks must be from 1 to {BITS - max_distance}")
    ship_library(fingerprints.sparkSession)
    distinct_fingerprints = materialise(fingerprints.select("fingerprint").distinct())
    blocking = BlockingScheme(
        max_distance,
        leading_blocks
        or BlockingScheme.cheapest(max_distance, distinct_fingerprints.rows).leading,
    )
    tiles = _build_tiles(distinct_fingerprints, blocking, tile_size)
    pairs = _find_candidate_tile_pairs(tiles, max_distance)
    for side in ("source", "target"):
        tile_keys = tiles.frame.selectExpr(
            "layout", f"id AS {side}", f"keys AS {side}_keys"
        )
        pairs = pairs.join(tile_keys.hint("merge"), ["layout", side])
    return pairs.mapInArrow(
        partial(_link_tiles, blocking=blocking), "source bigint, target bigint"
    ).distinct()


def _build_tiles(
    distinct_fingerprints: MaterialisedTable, blocking: BlockingScheme, tile_size: int
) -> MaterialisedTable:
    """Sort the ``keys`` of each ``layout`` in Gray order and split them into tiles with summary aggregates."""
    ranked_df = blocking.keys(distinct_fingerprints.frame).withColumn(
        "rank", col("key")
    )
    # The Gray rank is the prefix XOR of the key's bits, starting from the most significant bit.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    prefix_expr = f"shiftright(rank, {BITS - blocking.leading_bits})"
    tile_id_expr = f"position % {max(distinct_fingerprints.rows, 1)} DIV {tile_size}"
    node_cols = aliased_exprs(
        id=tile_id_expr,
        in_all="key",
        in_any="key",
        first_block=prefix_expr,
        last_block=prefix_expr,
    )
    leaves = with_global_position(ranked_df, ["layout", "rank"]).frame.select(
        "*", *node_cols
    )
    agg_exprs = aliased_exprs(
        **SUMMARY_AGGREGATES, keys="sort_array(collect_list(struct(rank, key))).key"
    )
    return materialise(
        leaves.groupBy("layout", "id").agg(*agg_exprs), last_tile="max(id)"
    )


def _find_candidate_tile_pairs(
    tiles: MaterialisedTable, max_distance: int
) -> DataFrame:
    """Find tile pairs that may contain matching fingerprints by self-joining the index from the root down."""
    levels = [materialise(tiles.frame.drop("keys"))]
    max_node_id = tiles.totals["last_tile"] or 0
    while max_node_id >= TABLE_FAN_OUT:
        by_parent = levels[-1].frame.groupBy(
            "layout", expr(f"id DIV {TABLE_FAN_OUT} AS id")
        )
        levels.append(materialise(by_parent.agg(*aliased_exprs(**SUMMARY_AGGREGATES))))
        max_node_id //= TABLE_FAN_OUT

    distance_lower_bound = (
        "bit_count(source_in_all & ~target_in_any | target_in_all & ~source_in_any)"
    )
    pairs = (
        levels[-1]
        .frame.where("id = 0")
        .selectExpr("layout", "id AS source", "id AS target")
    )
    for nodes in reversed(levels):
        pairs = pairs.repartition("layout", "source")
        for side in ("source", "target"):
            first_child = TABLE_FAN_OUT * col(side)
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + TABLE_FAN_OUT - 1))
            )
        joined_df = join_edge_endpoints(
            pairs.where("source <= target"), nodes, by=["layout"]
        )
        candidates = joined_df.where(
            f"source_last_block >= target_first_block AND {distance_lower_bound} <= {max_distance}"
        )
        pairs = candidates.select("layout", "source", "target")
    return pairs


def _link_tiles(
    batches: Iterator[pa.RecordBatch], blocking: BlockingScheme
) -> Iterator[pa.RecordBatch]:
    exact_bits = ALL_BITS ^ (ALL_BITS >> blocking.leading_bits)
    for batch in batches:
        for layout, left, right in zip(
            batch["layout"].to_pylist(), batch["source_keys"], batch["target_keys"]
        ):
            queries, keys = (
                side.values.to_numpy().view(np.uint64) for side in (left, right)
            )
            unique_keys, inverse = np.unique(
                np.concatenate([queries, keys]), return_inverse=True
            )
            roots = np.arange(len(unique_keys))
            for query_idx, key_idx in GrayTree(keys).near(
                queries, blocking.max_distance, exact_bits
            ):
                _union_sets(roots, inverse[query_idx], inverse[len(queries) + key_idx])
            fingerprints = blocking.fingerprints(unique_keys, layout)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "source": fingerprints[non_roots],
                    "target": fingerprints[roots[non_roots]],
                }
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every element points to its set's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
