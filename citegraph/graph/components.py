"""Weakly connected components of the citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs
from citegraph.graph.layout import materialize_edges
from citegraph.operators.joins import (
    lookup_join,
    join_edge_endpoints,
    with_group_aggregates,
)
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    materialise,
    materialise_as_parquet,
)


def weak_components(edges: DataFrame | MaterialisedTable) -> DataFrame:
    """Return each vertex with its ``component_id`` (the smallest id in its component) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): vertices are merged by the minimum hash in their neighbourhood until no edges
    remain. Each round shrinks the graph by a constant fraction, regardless of its diameter.
    """
    remaining_edges = materialize_edges(edges)
    parent_maps = []
    while not parent_maps or remaining_edges.rows:
        parent_maps.append(
            materialise(
                _assign_min_hash_parent(remaining_edges.frame, level=len(parent_maps))
            )
        )
        cross_edges = join_edge_endpoints(remaining_edges.frame, parent_maps[-1]).where(
            "source_parent != target_parent"
        )
        contracted_edges = cross_edges.selectExpr(
            "least(source_parent, target_parent) AS source",
            "greatest(source_parent, target_parent) AS target",
        )
        remaining_edges = materialise_as_parquet(contracted_edges.distinct())

    # Unwind the contractions, smallest table first. A component is identified by its final level and root label.
    roots = parent_maps[-1].select(
        "id", "parent AS root", f"{len(parent_maps)} AS level"
    )
    for level in reversed(range(len(parent_maps) - 1)):
        joined = lookup_join(
            parent_maps[level].frame,
            roots.select("id AS parent", "root", "level"),
            "parent",
            "left",
        )
        component_keys = aliased_exprs(
            root="coalesce(root, parent)", level=f"coalesce(level, {level + 1})"
        )
        roots = materialise(joined.select("id", *component_keys))
    components = with_group_aggregates(
        roots.frame,
        ["level", "root"],
        component_id="min(id)",
        component_size="count(1)",
    )
    return components.select("id", "component_id", "component_size")


def _assign_min_hash_parent(edges: DataFrame, level: int) -> DataFrame:
    """Set ``parent`` to the minimum hash of each vertex and its neighbours. The hash is collision-free on 64-bit ids.

    Odd levels reuse the previous level's hashes. By then a hub holds the minimum hash in its
    neighbourhood, so all its remaining neighbours merge into it in a single round.
    """
    hash_exprs = [
        endpoint if level % 2 else f"xxhash64({level}, CAST({endpoint} AS BIGINT))"
        for endpoint in ("source", "target")
    ]
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS id",
        f"least({', '.join(hash_exprs)}) AS parent",
    )
    return endpoints.groupBy("id").agg(*aliased_exprs(parent="min(parent)"))
