"""Directed cycle detection. A cycle in a citation graph indicates invalid data.

Strongly connected components (SCCs) are found as in Slota, Rajamanickam and Madduri, "BFS and coloring-based parallel
algorithms for strongly connected components" (2014): trim vertices that cannot be on a cycle, partition the rest by
label propagation, and repeat on large partitions, while small ones are searched locally in parallel tasks. When
publication dates are available, `citegraph.graph.chronology` reduces the search space.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from citegraph.functions.columns import aliased_exprs
from citegraph.graph.layout import (
    Graph,
    run_supersteps,
    get_vertices,
    open_graph,
    materialize_edges,
)
from citegraph.operators.joins import (
    lookup_join,
    join_edge_endpoints,
    get_rows_per_salt_bucket,
    union_all,
    with_group_aggregates,
)
from citegraph.operators.ordering import with_global_position
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    materialise,
    materialise_as_parquet,
)

STEPS_PER_CHECK = 4

# Trimming shortens a chain by only two vertices per step. After this many steps, or once a check removes less than this
# fraction of the vertices, switch to partitioning, which needs only O(log n) rounds even on long chains.
TRIM_STEPS = 32
MIN_TRIM_FRACTION = 0.25

# A partition with more edges than fit in this many salt buckets is split again instead of being searched in one task.
LANES_PER_PIECE = 10

# Until label propagation converges, add shortcut edges along long paths each time this many checks have run.
CHECKS_BEFORE_SHORTCUTS = 2


def is_acyclic(edges: DataFrame | MaterialisedTable) -> bool:
    """Return whether the graph has no directed cycles. A self-loop counts as a cycle."""
    return find_cycle_witnesses(edges).isEmpty()


def find_cyclic_graphs(
    edges: DataFrame | MaterialisedTable, by: Sequence[str]
) -> DataFrame:
    """Return the ``by`` keys of the graphs that contain a cycle."""
    return find_cycle_witnesses(edges, by).select(*by).distinct()


def find_cycle_witnesses(
    edges: DataFrame | MaterialisedTable, by: Sequence[str] = ()
) -> DataFrame:
    """Return at least one vertex from each cyclic graph, and none from acyclic graphs."""
    with open_graph(edges, by) as graph:
        return find_cycle_witnesses_in_graph(graph)


def find_cycle_witnesses_in_graph(graph: Graph) -> DataFrame:
    """Like `find_cycle_witnesses`, but for an already open `Graph`."""
    core_vertices, converged = _trim(graph, TRIM_STEPS)
    return (
        core_vertices
        if converged
        else cycle_members(graph.edges_among(core_vertices), graph.by).select(
            *graph.keys
        )
    )


def acyclicity_report(
    edges: DataFrame | MaterialisedTable,
    by: Sequence[str],
    candidate_edges: MaterialisedTable | None = None,
) -> DataFrame:
    """Return one row per graph with ``vertex_count``, ``edge_count``, ``self_loops`` and ``is_dag``.

    If ``candidate_edges`` is given, only those edges are searched, so they must contain every cycle.
    """
    edge_table = materialize_edges(edges, by)
    endpoints = edge_table.frame.selectExpr(
        *by,
        "source = target AS is_loop",
        "posexplode(array(source, target)) AS (side, id)",
    )
    graph_stats = endpoints.groupBy(*by).agg(
        *aliased_exprs(
            vertex_count="count(DISTINCT id)",
            edge_count="count_if(side = 0)",
            self_loops="count_if(side = 0 AND is_loop)",
        )
    )
    cyclic_graphs = find_cyclic_graphs(candidate_edges or edge_table, by).withColumn(
        "is_dag", lit(False)
    )
    return graph_stats.join(cyclic_graphs, list(by), "left").fillna({"is_dag": True})


def cycle_members(
    edges: DataFrame | MaterialisedTable, by: Sequence[str] = ()
) -> DataFrame:
    """Return the vertices on cycles, with their SCC's smallest id (``group_id``) and size (``group_size``).

    Ids may be of any orderable type. Non-integer ids are temporarily mapped to integer surrogate keys.
    """
    edge_table = materialize_edges(edges, by)
    if all(
        isinstance(edge_table.frame.schema[endpoint].dataType, IntegralType)
        for endpoint in ("source", "target")
    ):
        return _find_cycle_members_by_numeric_id(edge_table, by)
    id_mapping = with_global_position(
        materialise(get_vertices(edge_table.frame)).frame, ["id"]
    )
    indexed_edges = join_edge_endpoints(edge_table.frame, id_mapping).select(
        *by, *aliased_exprs(source="source_position", target="target_position")
    )
    members = _find_cycle_members_by_numeric_id(materialise(indexed_edges), by)
    for column in ("id", "group_id"):
        original_ids = id_mapping.select(f"position AS {column}", "id AS original")
        members = (
            lookup_join(members, original_ids, column)
            .drop(column)
            .withColumnRenamed("original", column)
        )
    return members.select(*by, "id", "group_id", "group_size")


def _find_cycle_members_by_numeric_id(
    edge_table: MaterialisedTable, by: Sequence[str]
) -> DataFrame:
    remaining_edges, member_dfs = edge_table, []
    max_partition_edges = LANES_PER_PIECE * get_rows_per_salt_bucket(
        edge_table.frame.sparkSession
    )
    while not member_dfs or remaining_edges.rows:
        with open_graph(remaining_edges, by) as graph:
            core_edges = graph.edges_among(_trim(graph, TRIM_STEPS)[0])
        labels = _lowest_relatives(core_edges, by, seed=len(member_dfs))

        # A vertex whose two labels match is in the same SCC as the vertex that label came from. An edge whose
        # endpoints differ in either label cannot be on a cycle.
        resolved_vertices = with_group_aggregates(
            labels.frame.where("ancestor = descendant"),
            [*by, "ancestor"],
            group_id="min(id)",
        )
        member_dfs.append(resolved_vertices.select(*by, "id", "group_id"))
        vertex_partitions = labels.where("ancestor != descendant").select(
            *by, "id", "xxhash64(ancestor, descendant) AS piece"
        )
        internal_edges = join_edge_endpoints(
            core_edges.frame, vertex_partitions, by=by
        ).where("source_piece = target_piece")
        unresolved_edges = materialise_as_parquet(
            internal_edges.selectExpr(*by, "source", "target", "source_piece AS piece")
        )
        if not unresolved_edges.rows:
            break
        edges_with_counts = with_group_aggregates(
            unresolved_edges.frame, [*by, "piece"], piece_edges="count(1)"
        )
        member_dfs.append(
            _find_partition_sccs(
                edges_with_counts.where(f"piece_edges <= {max_partition_edges}"),
                by,
                unresolved_edges.rows,
            )
        )
        remaining_edges = materialise_as_parquet(
            edges_with_counts.where(f"piece_edges > {max_partition_edges}").select(
                *by, "source", "target"
            )
        )

    scc_members = with_group_aggregates(
        materialise(union_all(member_dfs)).frame,
        [*by, "group_id"],
        group_size="count(1)",
    )
    self_loops = (
        edge_table.frame.where("source = target")
        .selectExpr(*by, "source AS id", "true AS has_loop")
        .distinct()
    )
    cycle_vertices = scc_members.join(self_loops, [*by, "id"], "left").where(
        "group_size > 1 OR has_loop"
    )
    return cycle_vertices.select(*by, "id", "group_id", "group_size")


def _find_partition_sccs(
    edges: DataFrame, by: Sequence[str], edge_count: int
) -> DataFrame:
    """Find the SCCs that contain a cycle within each partition (``piece``), using Kosaraju's algorithm."""

    def find_sccs(batch: pa.Table) -> pa.Table:
        ids, first_rows, endpoint_indices = np.unique(
            np.concatenate([batch["source"], batch["target"]]),
            return_index=True,
            return_inverse=True,
        )
        successors = [[] for _ in ids]
        predecessors = [[] for _ in ids]
        for source, target in zip(*endpoint_indices.reshape(2, -1).tolist()):
            successors[source].append(target)
            predecessors[target].append(source)

        # Iterative DFS: ~vertex on the stack marks the post-order visit of that vertex.
        visited = [False] * len(ids)
        postorder = []
        stack = list(range(len(ids)))
        while stack:
            vertex = stack.pop()
            if vertex < 0:
                postorder.append(~vertex)
            elif not visited[vertex]:
                visited[vertex] = True
                stack += [~vertex, *successors[vertex]]

        assigned = [False] * len(ids)
        scc_labels = np.full(len(ids), -1)
        for root in reversed(postorder):
            component, stack = [], [root]
            while stack:
                vertex = stack.pop()
                if not assigned[vertex]:
                    assigned[vertex] = True
                    component.append(vertex)
                    stack += predecessors[vertex]
            if len(component) > 1 or root in successors[root]:
                scc_labels[component] = min(component)

        on_cycle = scc_labels >= 0
        members = batch.take(first_rows[on_cycle]).select([*by, "source"])
        return members.append_column("group_id", pa.array(ids[scc_labels[on_cycle]]))

    num_buckets = 1 + edge_count // get_rows_per_salt_bucket(edges.sparkSession)
    bucketed_edges = edges.selectExpr(
        *by, "source", "target", f"pmod(piece, {num_buckets}) AS piece"
    )
    schema = edges.selectExpr(*by, "source", "source AS group_id").schema
    return (
        bucketed_edges.groupBy(*by, "piece")
        .applyInArrow(find_sccs, schema)
        .withColumnRenamed("source", "id")
    )


def _trim(graph: Graph, max_steps: int) -> tuple[DataFrame, bool]:
    """Iteratively remove vertices with no incoming or no outgoing edges in the remaining subgraph.

    Returns the remaining vertices and whether trimming converged. Any vertex left after convergence proves a cycle.
    """
    keys, forward, backward = graph.keys, graph.forward, graph.backward
    keep_condition = "alive AND cited AND citing"
    flag_aggs = aliased_exprs(
        alive="any(alive)", cited="any(cited)", citing="any(citing)"
    )

    def trim_once(flags: DataFrame) -> DataFrame:
        active_vertices = flags.where(keep_condition)
        self_messages = active_vertices.selectExpr(
            *keys, "true AS alive", "false AS cited", "false AS citing"
        )
        forward_messages = forward.follow(active_vertices).selectExpr(
            *graph.by, "neighbour", "false", "true", "false"
        )
        backward_messages = backward.follow(active_vertices).selectExpr(
            *graph.by, "neighbour", "false", "false", "true"
        )
        return (
            self_messages.union(forward_messages)
            .union(backward_messages)
            .groupBy(*keys)
            .agg(*flag_aggs)
        )

    flags = graph.vertices.frame.selectExpr(
        *keys, "true AS alive", "in_degree > 0 AS cited", "out_degree > 0 AS citing"
    )
    remaining_count = graph.vertices.rows
    for _ in range(0, max_steps, STEPS_PER_CHECK):
        state = run_supersteps(
            flags,
            trim_once,
            STEPS_PER_CHECK,
            before="count_if(alive)",
            after=f"count_if({keep_condition})",
        )
        flags, remaining_vertices = state.frame, state.frame.where(
            keep_condition
        ).select(*keys)
        if state.totals["after"] in (0, state.totals["before"]):
            return remaining_vertices, True
        prev_count, remaining_count = remaining_count, state.totals["after"]
        if prev_count - remaining_count < MIN_TRIM_FRACTION * prev_count:
            break
        forward, backward = (
            graph.narrowed(links, remaining_vertices, remaining_count)
            for links in (forward, backward)
        )
    return remaining_vertices, False


def _lowest_relatives(
    edges: MaterialisedTable, by: Sequence[str], seed: int
) -> MaterialisedTable:
    """Rank the vertices randomly and label each with its minimum ancestor and descendant ranks, itself included."""
    keys = [*by, "id"]
    changed_condition = "ancestor < old_ancestor OR descendant < old_descendant"
    min_aggs = aliased_exprs(
        **{
            name: f"min({name})"
            for name in ("ancestor", "descendant", "old_ancestor", "old_descendant")
        }
    )

    def propagate_labels(graph: Graph, labels: DataFrame) -> DataFrame:
        self_messages = labels.selectExpr(
            *keys,
            "ancestor",
            "descendant",
            "ancestor AS old_ancestor",
            "descendant AS old_descendant",
        )
        forward_messages = graph.forward.follow(labels.where("ancestor < old_ancestor"))
        backward_messages = graph.backward.follow(
            labels.where("descendant < old_descendant")
        )
        messages = self_messages.union(
            forward_messages.selectExpr(
                *graph.by, "neighbour", "ancestor", "NULL", "NULL", "NULL"
            )
        ).union(
            backward_messages.selectExpr(
                *graph.by, "neighbour", "NULL", "descendant", "NULL", "NULL"
            )
        )
        return messages.groupBy(*keys).agg(*min_aggs).where("old_ancestor IS NOT NULL")

    # For a fixed seed this hash is collision-free on 64-bit ids, so ranks never tie.
    rank = f"xxhash64({seed}, CAST(id AS BIGINT))"
    max_long = f"{2**63 - 1}L"
    sentinel_cols = aliased_exprs(old_ancestor=max_long, old_descendant=max_long)
    state = None
    while True:
        with open_graph(edges, by) as graph:
            if state is None:
                labels = graph.vertices.frame.select(
                    *keys,
                    *aliased_exprs(ancestor=rank, descendant=rank),
                    *sentinel_cols,
                )
            else:
                labels = state.frame.select(
                    *keys, "ancestor", "descendant", *sentinel_cols
                ).repartition(*keys)
            for _ in range(CHECKS_BEFORE_SHORTCUTS):
                state = run_supersteps(
                    labels,
                    partial(propagate_labels, graph),
                    STEPS_PER_CHECK,
                    changed=f"count_if({changed_condition})",
                )
                if not state.totals["changed"]:
                    return state
                labels = state.frame
        state = materialise_as_parquet(labels.select(*keys, "ancestor", "descendant"))
        edges = _with_shortcuts(edges, state, by, rank)


def _with_shortcuts(
    edges: MaterialisedTable, labels: MaterialisedTable, by: Sequence[str], rank: str
) -> MaterialisedTable:
    """Add shortcut edges to each vertex from its ``ancestor``, and from each vertex to its ``descendant``.

    Shortcuts follow existing paths, so reachability is unchanged. Each round builds on earlier shortcuts,
    which multiplies the distance that a label propagates per superstep.
    """
    unpivoted_labels = labels.frame.selectExpr(
        *by, "id", "stack(2, true, ancestor, false, descendant) AS (is_ancestor, label)"
    )
    label_owners = lookup_join(
        unpivoted_labels,
        labels.select(*by, f"{rank} AS label", "id AS owner"),
        [*by, "label"],
    ).where("id != owner")
    shortcuts = label_owners.selectExpr(
        *by,
        "IF(is_ancestor, owner, id) AS source",
        "IF(is_ancestor, id, owner) AS target",
    )
    return materialise_as_parquet(edges.frame.unionByName(shortcuts).distinct())
