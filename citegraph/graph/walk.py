"""Compute PageRank to convergence as a sum over path lengths.

Both the restart mass and the mass of dangling vertices (works without references) are distributed in
proportion to the teleport vector p. The scores are therefore proportional to f0 + f1 + f2 + ..., where
f0 = p and each *frontier* f(k+1) is f(k) propagated one step along the edges and damped. Unlike power
iteration, this needs no global aggregation between steps, and the frontier of a citation graph shrinks
quickly. If the frontier becomes empty the sum is exact, and if it also started from every vertex, the
graph is acyclic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.graph.layout import STEPS_PER_CHECKPOINT, Graph, Links
from citegraph.graph.teleport import uniform_teleport
from citegraph.operators.joins import union_all, with_group_aggregates
from citegraph.runtime.checkpoints import truncate_lineage, materialise


@dataclass(frozen=True)
class WalkState:
    """The partial sum after ``steps`` steps.

    Attributes:
        vertices: the degrees and, for each ranking, the running ``total_<i>`` and the ``frontier_<i>``,
            which is null where no path of that length ends.
        sums: each ranking's running total over all vertices.
        mass: the maximum frontier sum across rankings.
        width: the number of vertices in the frontier, if the walk started from all vertices. In that case
            no vertex is ever added to the frontier.
    """

    vertices: DataFrame
    steps: int
    sums: Sequence[float]
    mass: float
    width: int | None

    @property
    def frontier(self) -> DataFrame:
        """The vertices reached by paths of the current length."""
        return self.vertices.where("frontier_0 IS NOT NULL")

    def converged(self, epsilon: float) -> bool:
        """Return whether the last step changed the normalised scores by less than ``epsilon`` in L1 norm."""
        return self.steps > 0 and 2 * self.mass < epsilon


@dataclass(frozen=True)
class Walk:
    """PageRank summation on an open graph. Rankings, one per damping factor, use separate columns and share all joins.

    If the graph has parts, the first ranking covers the whole graph and each other one is restricted to one part.
    """

    graph: Graph
    dampings: Sequence[float]

    def start_everywhere(self) -> WalkState:
        """Return the initial state for a uniform teleport vector."""
        state = self.start(
            uniform_teleport(self.graph), ["teleport"] * len(self.dampings)
        )
        return replace(state, width=self.graph.vertices.rows)

    def start(self, vertices: DataFrame, teleport_exprs: Sequence[str]) -> WalkState:
        """Return the initial state, given each ranking's teleport vector as SQL over the vertex columns."""
        is_seed = " OR ".join(f"{teleport} > 0" for teleport in teleport_exprs)
        initial_df = vertices.selectExpr(
            *self._described,
            *(f"{teleport} AS total_{i}" for i, teleport in enumerate(teleport_exprs)),
            *(
                f"IF({is_seed}, {teleport}, NULL) AS frontier_{i}"
                for i, teleport in enumerate(teleport_exprs)
            ),
        )
        return WalkState(
            initial_df, steps=0, sums=[1.0] * len(teleport_exprs), mass=1.0, width=None
        )

    def run(
        self, state: WalkState, epsilon: float, max_steps: int
    ) -> Iterator[WalkState]:
        """Iterate until convergence or ``max_steps`` total steps, yielding the state at every checkpoint."""
        batch_steps = STEPS_PER_CHECKPOINT
        links = self.graph.forward
        while state.steps < max_steps and not state.converged(epsilon):
            if state.width is not None:
                links = self.graph.narrowed(links, state.frontier, state.width)
            prev_state = state
            state = self._extend(
                state, links, min(batch_steps, max_steps - state.steps)
            )
            batch_steps = _estimate_batch_steps(prev_state, state, epsilon)
            yield state

    def scores(
        self, state: WalkState, score_cols: Sequence[str] = ("influence_score",)
    ) -> DataFrame:
        """Return the vertices with their degrees and, in ``score_cols``, each ranking's scores normalised to sum to 1."""
        vertices, sum_exprs = state.vertices, [f"{total!r}D" for total in state.sums]
        if self.graph.by:
            sum_exprs = self._each("sum_{i}")
            vertices = with_group_aggregates(
                vertices,
                self.graph.by,
                **dict(zip(sum_exprs, self._each("sum(total_{i})"))),
            )
        score_exprs = (
            f"total_{i} / {total} AS {name}"
            for i, (total, name) in enumerate(zip(sum_exprs, score_cols))
        )
        return vertices.selectExpr(
            *self.graph.keys, *score_exprs, "in_degree", "out_degree"
        )

    @property
    def _described(self) -> list[str]:
        return [*self.graph.keys, "in_degree", "out_degree"]

    def _each(self, template: str) -> list[str]:
        """Format the template for each ranking with ``{i}``, ``{damping}`` and the edge weight column ``{share}``."""
        share_cols = {
            i: f"{part}_share" for i, part in enumerate(self.graph.parts, start=1)
        }
        return [
            template.format(
                i=i, damping=f"{float(damping)!r}D", share=share_cols.get(i, "share")
            )
            for i, damping in enumerate(self.dampings)
        ]

    def _extend(self, state: WalkState, links: Links, num_steps: int) -> WalkState:
        keys = self.graph.keys
        total_cols = self._each("total_{i}")
        frontier_cols = self._each("frontier_{i}")
        target_keys = [*self.graph.by, *aliased_exprs(id="neighbour")]
        contribution_aggs = aliased_exprs(
            **dict(
                zip(
                    frontier_cols, self._each("{damping} * sum(frontier_{i} * {share})")
                )
            )
        )
        increment_exprs = [
            "0L AS in_degree",
            "0L AS out_degree",
            *self._each("frontier_{i} AS total_{i}"),
        ]
        null_frontier_exprs = self._each("CAST(NULL AS DOUBLE) AS frontier_{i}")

        terms = [
            state.vertices.selectExpr(
                *self._described, *total_cols, "0 AS step", *null_frontier_exprs
            )
        ]
        frontier = state.frontier
        for step in range(1, num_steps + 1):
            frontier = truncate_lineage(
                links.follow(frontier).groupBy(*target_keys).agg(*contribution_aggs)
            )
            frontier_exprs = frontier_cols if step == num_steps else null_frontier_exprs
            terms.append(
                frontier.selectExpr(
                    *keys, *increment_exprs, f"{step} AS step", *frontier_exprs
                )
            )

        sum_exprs = {
            name: f"sum({name})"
            for name in ("in_degree", "out_degree", *total_cols, *frontier_cols)
        }
        vertex_totals = (
            union_all(terms)
            .groupBy(*keys)
            .agg(*aliased_exprs(**sum_exprs, step="max(step)"))
        )
        checkpoint = materialise(
            vertex_totals,
            **sum_exprs,
            width="count(frontier_0)",
            last_step="coalesce(max(step), 0)",
        )
        return WalkState(
            checkpoint.frame.drop("step"),
            # The first step with an empty frontier establishes convergence, so later steps are not counted.
            steps=state.steps + min(num_steps, checkpoint.totals["last_step"] + 1),
            sums=[checkpoint.totals[name] or 1.0 for name in total_cols],
            mass=max(checkpoint.totals[name] or 0.0 for name in frontier_cols),
            width=None if state.width is None else checkpoint.totals["width"],
        )


def _estimate_batch_steps(
    prev_state: WalkState, state: WalkState, epsilon: float
) -> int:
    """Return the next job's step count: a full batch or, near convergence, the steps left at the recent decay rate."""
    if state.converged(epsilon) or state.mass >= prev_state.mass:
        return STEPS_PER_CHECKPOINT
    decay_per_step = math.log(prev_state.mass / state.mass) / (
        state.steps - prev_state.steps
    )
    remaining_steps = (
        math.floor(math.log(2 * state.mass / epsilon) / decay_per_step) + 1
    )
    return (
        remaining_steps
        if remaining_steps <= 1.5 * STEPS_PER_CHECKPOINT
        else STEPS_PER_CHECKPOINT
    )
