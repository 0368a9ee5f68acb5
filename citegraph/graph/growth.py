"""PageRank over cumulative snapshots (stages) of a growing graph, computed in a single run.

Each stage contains all edges of the earlier stages. Only the latest graph is therefore built, with earlier stages
flagged as subgraphs, and each edge propagates the scores for all its stages at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from citegraph.functions.columns import aliased_exprs
from citegraph.graph.layout import STATE_BYTES, open_graph
from citegraph.graph.walk import Walk, WalkState
from citegraph.runtime.checkpoints import MaterialisedTable

# Stages are batched into walks of at most this size to bound the row width.
STAGES_PER_WALK = 8


def expand_edges_by_stage(
    edges: DataFrame, stage_col: str, stages: Sequence
) -> DataFrame:
    """Explode each edge into one row per stage at or after its ``stage_col`` value."""
    active_stages = F.filter(
        array(*map(lit, stages)), lambda stage: stage >= col(stage_col)
    )
    return edges.withColumn(stage_col, explode(active_stages))


def walk_stages(
    edges: MaterialisedTable,
    stage_col: str,
    stages: Sequence,
    damping: float,
    epsilon: float,
    max_steps: int,
) -> tuple[DataFrame, WalkState]:
    """Return vertex scores and degrees for each stage, identified by ``stage_col``, and the final walk state."""
    latest_stage, *earlier_stages = sorted(stages, reverse=True)
    stage_flags = {
        f"stage_{i}": col(stage_col) <= lit(stage)
        for i, stage in enumerate(earlier_stages, start=1)
    }
    prefixes = ["", *(f"{flag_col}_" for flag_col in stage_flags)]
    flagged_edges = replace(
        edges,
        frame=edges.frame.where(col(stage_col) <= lit(latest_stage)).withColumns(
            stage_flags
        ),
    )

    with open_graph(
        flagged_edges, state_bytes=STATE_BYTES * len(stages), parts=list(stage_flags)
    ) as graph:
        vertices = graph.vertices.frame
        in_stage_conditions = [
            f"{prefix}in_degree + {prefix}out_degree > 0" for prefix in prefixes
        ]
        vertex_counts = vertices.selectExpr(
            *(f"count_if({condition})" for condition in in_stage_conditions)
        ).first()
        teleport_exprs = [
            f"IF({condition}, 1D / {max(vertex_count, 1)}, 0D)"
            for condition, vertex_count in zip(in_stage_conditions, vertex_counts)
        ]
        walk = Walk(graph, [damping] * len(stages))
        initial_state = replace(
            walk.start(vertices, teleport_exprs), width=graph.vertices.rows
        )
        *_, final_state = walk.run(initial_state, epsilon, max_steps)

    scores = walk.scores(
        final_state, [f"{prefix}influence_score" for prefix in prefixes]
    )
    wide_df = vertices.join(
        scores.drop("in_degree", "out_degree").hint("shuffle_hash"), "id"
    )
    measures = ("influence_score", "in_degree", "out_degree")
    stage_structs = (
        struct(
            lit(stage).alias(stage_col),
            "id",
            *aliased_exprs(**{name: prefix + name for name in measures}),
        )
        for stage, prefix in zip([latest_stage, *earlier_stages], prefixes)
    )
    return (
        wide_df.select(inline(array(*stage_structs))).where(
            "in_degree + out_degree > 0"
        ),
        final_state,
    )
