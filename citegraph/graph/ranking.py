"""Influence scores: PageRank on a citation graph.

With damping d and teleport vector p, the score of a vertex v solves

    r(v) = (1 - d) * p(v) + d * (D * p(v) + sum of r(u) / out_degree(u) over the edges u -> v)

where D is the total score of the dangling vertices (those that cite nothing). Scores sum to 1 in each
graph, and duplicate edges are counted with their multiplicity.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType

from citegraph.errors import CyclicGraphError, InvalidTeleportError
from citegraph.graph.cycles import (
    STEPS_PER_CHECK,
    find_cycle_witnesses,
    find_cycle_witnesses_in_graph,
)
from citegraph.graph.growth import STAGES_PER_WALK, expand_edges_by_stage, walk_stages
from citegraph.graph.layout import (
    Graph,
    run_supersteps,
    get_vertices,
    open_graph,
    materialize_edges,
)
from citegraph.graph.power import power_iteration, find_stopping_iterations
from citegraph.graph.teleport import uniform_teleport, weighted_teleport
from citegraph.graph.walk import Walk, WalkState
from citegraph.operators.joins import lookup_join, union_all
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    new_scratch_folder,
    materialise,
)

logger = logging.getLogger(__name__)

NAME_HASH = "xxhash64({})"


@dataclass(frozen=True)
class RankSettings:
    """PageRank parameters.

    Attributes:
        damping: the probability of following a reference rather than teleporting. Citation
            chains are short, hence 0.5 rather than the 0.85 used for web graphs.
        epsilon: the convergence tolerance; stop once an iteration's L1 residual is below this.
        max_iterations: the iteration limit; scores that have not converged by then are reported as such.
    """

    damping: float = 0.5
    epsilon: float = 1e-13
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping must be at least 0 and below 1, got {self.damping}"
            )
        if not self.epsilon > 0:
            raise ValueError(f"epsilon must be positive, got {self.epsilon}")
        if self.max_iterations < 1:
            raise ValueError(
                f"max_iterations must be at least 1, got {self.max_iterations}"
            )

    @classmethod
    def approximate(
        cls, relative_error: float, coverage: float, damping: float = 0.5
    ) -> RankSettings:
        """Return settings that guarantee a fraction ``coverage`` of the scores is within ``relative_error``.

        Without teleport weights every score is at least (1 - damping) / N, so each vertex outside the tolerance
        contributes a known minimum to the L1 error, which is at most epsilon * damping / (1 - damping).
        """
        max_l1_error = (1 - coverage) * relative_error * (1 - damping)
        return cls(damping, max_l1_error * (1 - damping) / max(damping, 1 - damping))

    @property
    def limit_may_bind(self) -> bool:
        """Whether a graph could hit the iteration limit before converging; the residual is at most 2 * damping ** k."""
        return 2 * self.damping ** (self.max_iterations - 1) >= self.epsilon

    def require_ample_limit(self) -> None:
        """Raise `ValueError` if `limit_may_bind`, for rankings that can only return converged scores."""
        if self.limit_may_bind:
            raise ValueError(
                f"{self} may stop before it converges; raise max_iterations, or use pagerank"
            )


DEFAULT_RANK_SETTINGS = RankSettings()


@dataclass(frozen=True)
class Ranking:
    """PageRank scores with their iteration count and convergence status.

    Attributes:
        scores: one row per vertex, with ``id``, ``influence_score``, ``in_degree`` and ``out_degree``.
        refused: the ``by`` values and ``reason`` of each rejected graph, for rankings that can reject graphs.
    """

    scores: DataFrame
    iterations: int
    converged: bool
    refused: DataFrame | None = None


def pagerank(
    edges: DataFrame | MaterialisedTable,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    *,
    by: Sequence[str] = (),
    stages: Sequence = (),
    teleport: DataFrame | None = None,
    require_acyclic: bool = False,
) -> Ranking:
    """Compute PageRank scores for the distinct endpoints of ``edges``.

    Args:
        by: the key columns that identify each graph.
        stages: the values of a single ``by`` column, if the graphs are cumulative snapshots of a growing graph.
            Each edge is then listed only for its first stage, and is included in all stages with a greater value.
        teleport: ``(id, weight)`` rows that define the teleport distribution; uniform by default.
        require_acyclic: raise `CyclicGraphError` instead of returning scores for a graph with a cycle.

    If the iteration limit may be hit before convergence, this runs power iteration up to that limit.
    Otherwise the same scores come from the cheaper summation in `citegraph.graph.walk`.
    """
    if stages and len(by) != 1:
        raise ValueError(
            f"stages need exactly one column to tell them apart, got {list(by)}"
        )
    edges = materialize_edges(edges, by)
    stages = sorted(set(stages))
    if stages:
        if teleport is None and not require_acyclic and not settings.limit_may_bind:
            return _rank_stages(edges, by[0], stages, settings)
        edges = materialize_edges(expand_edges_by_stage(edges.frame, by[0], stages), by)
    if teleport is None and (id_mapping := _build_id_hash_mapping(edges.frame)):
        hashed_edges = edges.frame.withColumns(
            {
                endpoint: expr(NAME_HASH.format(endpoint))
                for endpoint in ("source", "target")
            }
        )
        ranking = pagerank(
            replace(edges, frame=hashed_edges),
            settings,
            by=by,
            require_acyclic=require_acyclic,
        )
        scores_with_original_ids = lookup_join(
            ranking.scores, id_mapping, "id"
        ).withColumn("id", col("_name"))
        return replace(
            ranking, scores=scores_with_original_ids.select(ranking.scores.columns)
        )

    with open_graph(edges, by) as graph:
        weighted = None
        if teleport is not None:
            weighted, rejected = weighted_teleport(graph, teleport)
            if rejection := rejected.first():
                raise InvalidTeleportError(
                    f"unusable teleport weights: {rejection.asDict()}"
                )
        ranking, state = _solve(graph, weighted, settings)
        residual_edges = _find_residual_edges(graph, state) if require_acyclic else None

    if (
        residual_edges is not None
        and not find_cycle_witnesses(residual_edges, by).isEmpty()
    ):
        raise CyclicGraphError(
            "the graph has a directed cycle; citegraph.cycle_members lists the vertices on it"
        )
    return ranking


def rank_acyclic_graphs(
    edges: DataFrame,
    by: Sequence[str],
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    refusals: str | None = None,
) -> Ranking:
    """Check several graphs for cycles, then rank the acyclic ones.

    Rejected graphs are listed in a new Parquet table at ``refusals``, by default in the checkpoint folder.
    """
    with open_graph(edges, by) as graph:
        cyclic_graphs = find_cycle_witnesses_in_graph(graph).select(*by).distinct()
        refused = materialise(
            cyclic_graphs.withColumn("reason", lit("the graph has a directed cycle"))
        )
        graph.leave_out(refused)
        ranking, _ = _solve(graph, None, settings)
    return _with_rejected_graphs(ranking, refused, refusals)


def rank_personalised_graphs(
    edges: DataFrame,
    weights: DataFrame,
    by: Sequence[str],
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    refusals: str | None = None,
) -> Ranking:
    """Rank several graphs, each with its own teleport weights.

    Graphs with invalid weights are listed in ``refusals``, as in `rank_acyclic_graphs`.
    """
    with open_graph(edges, by) as graph:
        weighted, rejected = weighted_teleport(graph, weights)
        refused = materialise(rejected)
        graph.leave_out(refused)
        ranking, _ = _solve(graph, weighted, settings)
    return _with_rejected_graphs(ranking, refused, refusals)


def convergence_report(
    edges: DataFrame,
    settings_by_name: Mapping[str, RankSettings],
    by: Sequence[str] = (),
) -> DataFrame:
    """Report the number of power ``iterations`` and the ``converged`` status per graph and named ``setting``.

    Settings with the same damping produce the same iterates, so they share one run.
    """
    reports = []
    with open_graph(edges, by) as graph:
        teleport = uniform_teleport(graph)
        for damping in {settings.damping for settings in settings_by_name.values()}:
            damping_group = {
                name: settings
                for name, settings in settings_by_name.items()
                if settings.damping == damping
            }
            epsilon = min(settings.epsilon for settings in damping_group.values())
            max_iterations = max(
                settings.max_iterations for settings in damping_group.values()
            )
            history = power_iteration(
                graph, teleport, damping, epsilon, max_iterations
            ).history
            reports += [
                find_stopping_iterations(
                    history, by, settings.epsilon, settings.max_iterations
                ).withColumn("setting", lit(name))
                for name, settings in damping_group.items()
            ]
    return union_all(reports).select(*by, "setting", "iterations", "converged")


def log_convergence(ranking: Ranking) -> None:
    """Log the iteration count, as a warning if the ranking did not converge."""
    if ranking.converged:
        logger.info("ranking converged after %d iterations", ranking.iterations)
    else:
        logger.warning(
            "ranking stopped after %d iterations and has not converged",
            ranking.iterations,
        )


def _build_id_hash_mapping(edges: DataFrame) -> MaterialisedTable | None:
    """Map each string id (``_name``) to its hash (``id``), which is a cheaper join and grouping key.

    Returns None if the ids are not strings or if there is a hash collision.
    """
    if any(
        edges.schema[endpoint].dataType != StringType()
        for endpoint in ("source", "target")
    ):
        return None
    id_mapping = materialise(
        get_vertices(edges).selectExpr(f"{NAME_HASH.format('id')} AS id", "id AS _name")
    )
    return (
        id_mapping
        if id_mapping.frame.select("id").distinct().count() == id_mapping.rows
        else None
    )


def _solve(
    graph: Graph, weighted: DataFrame | None, settings: RankSettings
) -> tuple[Ranking, WalkState | None]:
    """Rank with a `weighted_teleport` or a uniform teleport vector. Also returns the final walk state, if any."""
    state = None
    if settings.limit_may_bind:
        teleport = uniform_teleport(graph) if weighted is None else weighted
        result = power_iteration(
            graph, teleport, settings.damping, settings.epsilon, settings.max_iterations
        )
        ranking = Ranking(result.scores, result.iterations, result.converged)
    else:
        walk = Walk(graph, [settings.damping])
        initial_state = (
            walk.start_everywhere()
            if weighted is None
            else walk.start(weighted, ["teleport"])
        )
        *_, state = walk.run(initial_state, settings.epsilon, settings.max_iterations)
        ranking = Ranking(
            walk.scores(state), state.steps, state.converged(settings.epsilon)
        )
    log_convergence(ranking)
    return ranking, state


def _rank_stages(
    edges: MaterialisedTable, stage_col: str, stages: Sequence, settings: RankSettings
) -> Ranking:
    batch_results = [
        walk_stages(
            edges,
            stage_col,
            batch,
            settings.damping,
            settings.epsilon,
            settings.max_iterations,
        )
        for batch in batched(stages, STAGES_PER_WALK)
    ]
    scores, states = zip(*batch_results)
    converged = all(state.converged(settings.epsilon) for state in states)
    ranking = Ranking(
        union_all(scores), max(state.steps for state in states), converged
    )
    log_convergence(ranking)
    return ranking


def _find_residual_edges(
    graph: Graph, state: WalkState | None
) -> MaterialisedTable | None:
    """Return the edges still reachable after a walk from all vertices, if any. They contain every cycle.

    The frontier is advanced further for as long as it is non-empty and shrinking quickly.
    """
    if state is None or state.width is None:
        return graph.edges

    def advance_frontier(vertices: DataFrame) -> DataFrame:
        return (
            graph.forward.follow(vertices)
            .selectExpr(*graph.by, "neighbour AS id")
            .distinct()
        )

    frontier = state.frontier
    frontier_size = state.width
    previous_size = graph.vertices.rows
    while 0 < 2 * frontier_size < previous_size:
        next_frontier = run_supersteps(frontier, advance_frontier, STEPS_PER_CHECK)
        frontier, frontier_size, previous_size = (
            next_frontier.frame,
            next_frontier.rows,
            frontier_size,
        )
    return materialise(graph.edges_from(frontier)) if frontier_size else None


def _with_rejected_graphs(
    ranking: Ranking, refused: MaterialisedTable, path: str | None
) -> Ranking:
    if refused.rows or path:
        path = path or new_scratch_folder(refused.frame.sparkSession, "refused-graphs")
        refused.frame.write.parquet(path)
    if refused.rows:
        logger.warning(
            "%d graph(s) not ranked; their names and reasons are in %s",
            refused.rows,
            path,
        )
    return replace(ranking, refused=refused.frame)
