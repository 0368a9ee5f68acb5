"""PageRank teleport distributions: uniform, or personalised with caller-supplied weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.graph.layout import Graph
from citegraph.operators.joins import join_group_aggregates, with_group_aggregates
from citegraph.runtime.checkpoints import materialise

# Spark orders NaN above infinity, so this predicate also matches NaN.
INVALID_WEIGHT = "(weight < 0 OR weight >= double('inf'))"

_REJECTION_REASON_SQL = """CASE
    WHEN any(invalid) THEN 'a weight is negative, NaN or infinite'
    WHEN sum(weight) = 0 THEN 'the weights of the vertices sum to 0'
    WHEN sum(weight) = double('inf') THEN 'the sum of the weights overflows' END"""


def uniform_teleport(graph: Graph) -> DataFrame:
    """Return the vertices with ``teleport`` = 1/N, where N is the vertex count of each graph."""
    vertices = graph.vertices
    if not graph.by:
        return vertices.frame.selectExpr(
            "*", f"1D / {max(vertices.rows, 1)} AS teleport"
        )
    return with_group_aggregates(vertices.frame, graph.by, teleport="1D / count(1)")


def weighted_teleport(graph: Graph, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices with a ``teleport`` probability from the ``(id, weight)`` rows, normalised per graph.

    Weights of duplicate ids are summed, null and missing weights count as 0, and ids that match no vertex
    are ignored. Graphs whose weights do not form a valid distribution are excluded and returned in a
    second DataFrame with a ``reason``.
    """
    vertex_weights = materialise(
        _aggregate_vertex_weights(weights, graph.vertices.frame, graph.by)
    ).frame
    stats_df = vertex_weights.groupBy(*graph.by).agg(
        *aliased_exprs(
            reason=_REJECTION_REASON_SQL, total="sum(weight)", size="count(in_degree)"
        )
    )
    graph_stats = materialise(stats_df.where("size > 0"))
    valid_df = join_group_aggregates(vertex_weights, graph_stats, graph.by).where(
        "in_degree IS NOT NULL AND reason IS NULL"
    )
    rejected_df = graph_stats.frame.where("reason IS NOT NULL").select(
        *graph.by, "reason"
    )
    return (
        valid_df.selectExpr(
            *graph.vertices.frame.columns, "weight / total AS teleport"
        ),
        rejected_df,
    )


def _aggregate_vertex_weights(
    weights: DataFrame, vertices: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum the weights per id. Unmatched ids are kept, with null degrees and zero weight, to report invalid rows."""
    require_columns(weights, [*group_cols, "id", "weight"], "the teleport weights")
    combined_df = vertices.unionByName(
        weights.selectExpr(*group_cols, "id", "CAST(weight AS DOUBLE)"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(*group_cols, "id").agg(
        *aliased_exprs(
            in_degree="sum(in_degree)",
            out_degree="sum(out_degree)",
            weight="IF(count(in_degree) > 0, coalesce(sum(weight), 0), 0)",
            invalid=f"any({INVALID_WEIGHT})",
        )
    )
