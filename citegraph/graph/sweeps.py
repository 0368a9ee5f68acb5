"""Batched rankings of one graph, at little more than the cost of a single run.

All of them run to convergence, so an iteration limit that may be hit first raises `ValueError`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from citegraph.errors import InvalidTeleportError
from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.graph.layout import Graph, open_graph
from citegraph.graph.ranking import (
    DEFAULT_RANK_SETTINGS,
    Ranking,
    RankSettings,
    log_convergence,
)
from citegraph.graph.teleport import INVALID_WEIGHT
from citegraph.graph.walk import Walk, WalkState
from citegraph.operators.joins import lookup_join, union_all
from citegraph.operators.ordering import assign_batches
from citegraph.runtime.checkpoints import MaterialisedTable, materialise

VIEWS_PER_WALK = 16

# Each ranking stores two doubles per vertex: a running total and a frontier value.
BYTES_PER_RANKING = 16


def damping_sweep(
    edges: DataFrame | MaterialisedTable,
    dampings: Sequence[float],
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Return one row per ``damping`` and vertex, with its score and the ratio to its score under ``settings``."""
    validated_dampings = [
        float(replace(settings, damping=damping).damping) for damping in dampings
    ]
    score_cols = {
        damping: f"score_{index}"
        for index, damping in enumerate({settings.damping, *validated_dampings})
    }
    replace(settings, damping=max(score_cols)).require_ample_limit()
    with open_graph(edges, state_bytes=BYTES_PER_RANKING * len(score_cols)) as graph:
        walk = Walk(graph, list(score_cols))
        scores = _run_to_convergence(
            walk, walk.start_everywhere(), list(score_cols.values()), settings
        )
    stack_args = ", ".join(
        f"{d!r}D, {score_cols[d]}, {score_cols[d]} / {score_cols[settings.damping]}"
        for d in validated_dampings
    )
    return scores.selectExpr(
        "id",
        f"stack({len(validated_dampings)}, {stack_args}) AS (damping, influence_score, ratio_to_default)",
    )


def personalised_views(
    edges: DataFrame | MaterialisedTable,
    weights: DataFrame,
    view_col: str,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Run personalised PageRank for each value of ``view_col`` in the ``(view_col, id, weight)`` rows.

    Returns one row per view and vertex, with the vertex's summed ``weight`` and its ``influence_score``.
    Views that assign no weight to any vertex are omitted.
    """
    settings.require_ample_limit()
    require_columns(weights, [view_col, "id", "weight"], "the teleport weights")
    weight_table = materialise(
        weights.select(view_col, "id", "weight").dropna(),
        invalid=f"count_if({INVALID_WEIGHT})",
    )
    if weight_table.totals["invalid"]:
        raise InvalidTeleportError(
            "unusable teleport weights: a weight is negative, NaN or infinite"
        )
    views, batch_sizes = assign_batches(
        weight_table.frame.select(view_col).distinct(), [view_col], VIEWS_PER_WALK
    )
    batched_weights = lookup_join(weight_table.frame, views, view_col)

    with open_graph(edges, state_bytes=BYTES_PER_RANKING * batch_sizes[0]) as graph:
        results = [
            _rank_batch(
                graph, batched_weights.where(f"batch = {batch}"), batch_size, settings
            ).selectExpr("*", f"{batch}L AS batch")
            for batch, batch_size in enumerate(batch_sizes)
        ]
    return lookup_join(union_all(results), views, ["batch", "slot"]).select(
        view_col, "id", "weight", "influence_score"
    )


def _rank_batch(
    graph: Graph, weights: DataFrame, batch_size: int, settings: RankSettings
) -> DataFrame:
    """Pivot the weights to one column per ``slot``, rank them in a single walk, and unpivot the scores."""
    pivot_exprs = {
        f"weight_{slot}": f"sum(IF(slot = {slot}, weight, 0D))"
        for slot in range(batch_size)
    }
    vertices_and_weights = graph.vertices.frame.unionByName(
        weights.select("id", "slot", "weight"), allowMissingColumns=True
    )
    pivoted_weights = vertices_and_weights.groupBy("id").agg(
        *aliased_exprs(
            in_degree="sum(in_degree)", out_degree="sum(out_degree)", **pivot_exprs
        )
    )
    vertex_weights = materialise(
        pivoted_weights.where("in_degree IS NOT NULL"),
        **{name: f"sum({name})" for name in pivot_exprs},
    )
    totals = {
        slot: total
        for slot, total in enumerate(vertex_weights.totals.values())
        if total
    }
    if not totals:
        return vertex_weights.frame.selectExpr(
            "id", "0 AS slot", "0D AS weight", "0D AS influence_score"
        ).limit(0)

    walk = Walk(graph, [settings.damping] * len(totals))
    initial_state = walk.start(
        vertex_weights.frame,
        [f"weight_{slot} / {total!r}D" for slot, total in totals.items()],
    )
    scores = _run_to_convergence(
        walk, initial_state, [f"score_{slot}" for slot in totals], settings
    ).join(vertex_weights.frame, "id")
    stack_args = ", ".join(f"{slot}, weight_{slot}, score_{slot}" for slot in totals)
    return scores.selectExpr(
        "id", f"stack({len(totals)}, {stack_args}) AS (slot, weight, influence_score)"
    )


def _run_to_convergence(
    walk: Walk,
    initial_state: WalkState,
    score_cols: Sequence[str],
    settings: RankSettings,
) -> DataFrame:
    *_, state = walk.run(initial_state, settings.epsilon, settings.max_iterations)
    ranking = Ranking(
        walk.scores(state, score_cols), state.steps, state.converged(settings.epsilon)
    )
    log_convergence(ranking)
    return ranking.scores.select("id", *score_cols)
