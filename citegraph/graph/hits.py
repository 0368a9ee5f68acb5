"""HITS hub and authority scores (Kleinberg, "Authoritative sources in a hyperlinked environment", 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.graph.layout import Links, open_graph
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    truncate_lineage,
    materialise,
)

# Each step multiplies the total by at most the edge count, so five iterations (ten steps) stay well below overflow.
ITERATIONS_PER_SCALING = 5


def compute_hits(
    edges: DataFrame | MaterialisedTable, iterations: int = 10
) -> DataFrame:
    """Compute ``authority`` (cited by good hubs) and ``hub`` (cites good authorities) scores, each summing to 1.

    The updates are linear, so normalisation is deferred to checkpoints, which compute the totals anyway.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    with open_graph(edges) as graph:
        scores = graph.vertices.frame.selectExpr("id", "1D AS hub")
        for completed_iterations in range(0, iterations, ITERATIONS_PER_SCALING):
            hub = scores.where("hub > 0").selectExpr("id", "hub AS value")
            for _ in range(
                min(ITERATIONS_PER_SCALING, iterations - completed_iterations)
            ):
                authority = _aggregate_messages(graph.forward, hub)
                hub = _aggregate_messages(graph.backward, authority)
            combined_scores = authority.selectExpr(
                "id", "value AS authority", "0D AS hub"
            ).union(hub.selectExpr("id", "0D", "value"))
            sum_exprs = {"authority": "sum(authority)", "hub": "sum(hub)"}
            raw_scores = materialise(
                combined_scores.groupBy("id").agg(*aliased_exprs(**sum_exprs)),
                **sum_exprs,
            )
            scores = raw_scores.frame.selectExpr(
                "id",
                *(
                    f"{name} / {raw_scores.totals[name] or 1.0!r}D AS {name}"
                    for name in sum_exprs
                ),
            )
    return scores


def _aggregate_messages(links: Links, scores: DataFrame) -> DataFrame:
    return truncate_lineage(
        links.follow(scores)
        .groupBy(*aliased_exprs(id="neighbour"))
        .agg(*aliased_exprs(value="sum(value * copies)"))
    )
