"""PageRank with checkpointing, so that an interrupted run can be resumed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citegraph.errors import CheckpointMismatchError
from citegraph.graph.layout import Graph, open_graph
from citegraph.graph.ranking import (
    DEFAULT_RANK_SETTINGS,
    Ranking,
    RankSettings,
    log_convergence,
)
from citegraph.graph.walk import Walk, WalkState
from citegraph.runtime.checkpoints import MaterialisedTable
from citegraph.sources.versions import VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumedRanking:
    """A ranking and the iteration this run resumed from, which is 0 for a fresh start."""

    ranking: Ranking
    continued_from: int


def restartable_pagerank(
    edges: DataFrame | MaterialisedTable,
    checkpoint_dir: str,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    *,
    stop_after: int | None = None,
) -> ResumedRanking:
    """Rank like `pagerank`, resuming from the latest complete checkpoint in ``checkpoint_dir`` if there is one.

    ``stop_after`` ends this run at that cumulative iteration count, with scores that cover paths up to
    that length. A checkpoint from a different graph, damping or epsilon raises `CheckpointMismatchError`.
    The iteration limit may change between runs, but one that may be hit before convergence is rejected,
    since only `pagerank` can return the corresponding power iterate.
    """
    settings.require_ample_limit()
    max_iterations = (
        settings.max_iterations
        if stop_after is None
        else min(stop_after, settings.max_iterations)
    )
    with open_graph(edges) as graph:
        checkpoints = VersionedTable(graph.edges.frame.sparkSession, checkpoint_dir)
        fingerprint = {
            "damping": settings.damping,
            "epsilon": settings.epsilon,
            "graph": _compute_edge_checksum(graph),
        }
        walk = Walk(graph, [settings.damping])
        state = (
            _load_latest_checkpoint(checkpoints, fingerprint) or walk.start_everywhere()
        )
        continued_from = state.steps
        logger.info("ranking continues from iteration %d", continued_from)

        for state in walk.run(state, settings.epsilon, max_iterations):
            progress = {
                "steps": state.steps,
                "sums": state.sums,
                "mass": state.mass,
                "width": state.width,
            }
            checkpoints.publish(
                state.vertices, {"identity": fingerprint, "position": progress}
            )
        ranking = Ranking(
            walk.scores(state), state.steps, state.converged(settings.epsilon)
        )
    log_convergence(ranking)
    return ResumedRanking(ranking, continued_from)


def _compute_edge_checksum(graph: Graph) -> str:
    """Return an order-independent checksum of the edges, including duplicates."""
    (checksum,) = graph.edges.frame.selectExpr(
        "sum(CAST(xxhash64(*) AS DECIMAL(20)))"
    ).first()
    return f"{graph.edges.rows}:{checksum}"


def _load_latest_checkpoint(
    checkpoints: VersionedTable, fingerprint: dict
) -> WalkState | None:
    version = checkpoints.latest()
    if version is None:
        return None
    metadata = checkpoints.note(version)
    if metadata["identity"] != fingerprint:
        raise CheckpointMismatchError(
            f"{checkpoints.root} was saved for {metadata['identity']}, but this run has {fingerprint}"
        )
    return WalkState(checkpoints.read(version), **metadata["position"])
