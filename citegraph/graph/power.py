"""PageRank by power iteration, for when intermediate iterates are needed and not just converged scores.

Each iteration needs two per-graph totals from the previous one: the dangling mass (the score of vertices
that cite nothing) and the L1 residual. These few values are inlined into the next plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs, sql_array
from citegraph.graph.layout import Graph
from citegraph.operators.joins import join_group_aggregates, union_all
from citegraph.operators.ordering import assign_batches
from citegraph.runtime.checkpoints import materialise

# Graphs are processed in batches of at most this size to limit the number of literals in a plan.
GRAPHS_PER_BATCH = 2000

# For up to this many graphs, totals are observed while the checkpoint is written, saving a job.
MAX_OBSERVED_GRAPHS = 8


@dataclass(frozen=True)
class PowerIterationResult:
    """The result of `power_iteration`.

    ``history`` holds each graph's L1 residual (``change``) for every ``iteration`` that it ran.
    ``iterations`` is the maximum across graphs, and ``converged`` is true if every graph converged.
    """

    scores: DataFrame
    history: DataFrame
    iterations: int
    converged: bool


def power_iteration(
    graph: Graph,
    teleport: DataFrame,
    damping: float,
    epsilon: float,
    max_iterations: int,
) -> PowerIterationResult:
    """Run power iteration from uniform scores. Each graph stops once its L1 residual is below ``epsilon``."""
    graph_sizes = (
        teleport.groupBy(*graph.by)
        .agg(*aliased_exprs(size="count(1)"))
        .where("size > 0")
    )
    graphs, batch_sizes = assign_batches(
        graph_sizes, graph_sizes.columns, GRAPHS_PER_BATCH
    )
    start = join_group_aggregates(teleport, graphs, graph.by).selectExpr(
        "*", "1D / size AS score", "0D AS previous"
    )

    scores = []
    histories = []
    iterations = 0
    converged = True
    for batch, num_graphs in enumerate(batch_sizes):
        state, residual_history = _iterate(
            graph,
            start.where(f"batch = {batch}"),
            num_graphs,
            damping,
            epsilon,
            max_iterations,
        )
        scores.append(
            state.selectExpr(
                *graph.keys, "score AS influence_score", "in_degree", "out_degree"
            )
        )
        residuals_sql = f"posexplode({sql_array(residual_history, 'ARRAY<DOUBLE>')}[slot]) AS (index, change)"
        batch_history = graphs.frame.where(f"batch = {batch}").selectExpr(
            *graph.by, residuals_sql
        )
        histories.append(
            batch_history.selectExpr(*graph.by, "index + 1 AS iteration", "change")
        )
        iterations = max([iterations, *map(len, residual_history)])
        converged &= all(residuals[-1] < epsilon for residuals in residual_history)
    return PowerIterationResult(
        union_all(scores), union_all(histories), iterations, converged
    )


def find_stopping_iterations(
    history: DataFrame, by: Sequence[str], epsilon: float, max_iterations: int
) -> DataFrame:
    """Derive ``iterations`` and ``converged`` for a looser stopping criterion from a run's history."""
    first_converged_sql = f"min(IF(change < {epsilon!r}D, iteration, NULL))"
    history_within_limit = history.where(f"iteration <= {max_iterations:d}")
    return history_within_limit.groupBy(*by).agg(
        *aliased_exprs(
            iterations=f"coalesce({first_converged_sql}, max(iteration))",
            converged=f"{first_converged_sql} IS NOT NULL",
        )
    )


def _iterate(
    graph: Graph,
    start: DataFrame,
    count: int,
    damping: float,
    epsilon: float,
    max_iterations: int,
) -> tuple[DataFrame, list[list[float]]]:
    """Iterate ``count`` graphs, indexed by ``slot``. Return the final state and each graph's residual history."""
    static_cols = ["slot", "in_degree", "out_degree", "teleport"]
    agg_exprs = aliased_exprs(
        **{name: f"sum({name})" for name in (*static_cols, "previous", "score")}
    )
    state, dangling_masses, _ = _checkpoint_with_totals(start, count)
    residual_history: list[list[float]] = [[] for _ in range(count)]
    active_slots = set(range(count))
    for _ in range(max_iterations):
        if not active_slots:
            break
        # A restart mass of 0 marks the graphs that have converged.
        restart_masses = (
            1 - damping + damping * mass if slot in active_slots else 0
            for slot, mass in enumerate(dangling_masses)
        )
        restart_mass_sql = f"{sql_array(restart_masses, 'DOUBLE')}[CAST(slot AS INT)]"
        is_active_sql = f"{restart_mass_sql} > 0"
        base_score_sql = f"IF({is_active_sql}, {restart_mass_sql} * teleport, score)"
        base_scores = state.selectExpr(
            *graph.keys, *static_cols, "score AS previous", f"{base_score_sql} AS score"
        )
        messages = graph.forward.follow(state.where(is_active_sql)).selectExpr(
            *graph.by,
            "neighbour",
            *["NULL"] * (len(static_cols) + 1),
            f"{damping!r}D * score * share",
        )
        state, dangling_masses, residuals = _checkpoint_with_totals(
            base_scores.union(messages).groupBy(*graph.keys).agg(*agg_exprs), count
        )
        for slot in active_slots:
            residual_history[slot].append(residuals[slot])
        active_slots = {slot for slot in active_slots if residuals[slot] >= epsilon}
    return state, residual_history


def _checkpoint_with_totals(
    state: DataFrame, count: int
) -> tuple[DataFrame, list[float], list[float]]:
    """Checkpoint the state, and return it with each slot's dangling mass and L1 residual."""
    metric_exprs = {
        "dangling": "IF(out_degree = 0, score, 0)",
        "change": "abs(score - previous)",
    }
    slots = range(count)
    if count <= MAX_OBSERVED_GRAPHS:
        agg_exprs = {
            f"{name}_{slot}": f"sum(IF(slot = {slot}, {metric_exprs[name]}, 0))"
            for name in metric_exprs
            for slot in slots
        }
        checkpoint = materialise(state, **agg_exprs)
        return checkpoint.frame, *(
            [checkpoint.totals[f"{name}_{slot}"] for slot in slots]
            for name in metric_exprs
        )
    checkpoint, agg_exprs = materialise(state), {
        name: f"sum({expr})" for name, expr in metric_exprs.items()
    }
    totals = sorted(
        checkpoint.frame.groupBy("slot").agg(*aliased_exprs(**agg_exprs)).collect()
    )
    return checkpoint.frame, *([row[name] for row in totals] for name in metric_exprs)
