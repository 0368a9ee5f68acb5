"""Date-based pruning for cycle detection, at a cost independent of the depth of the graph.

Each vertex is assigned one time. If every edge points to an earlier time, a single pass proves the graph
acyclic. Otherwise, a cycle's *non-descending* edges must span the same time range as its descending edges,
so the cycle lies entirely within one contiguous interval covered by non-descending edges.

This holds for any assignment of times. Using each publication's earliest floor date, only publications with
conflicting records or no date can have non-descending edges. A few long ones would cover the entire date range,
so they are first *relaxed* by moving their sources to a later time, which usually leaves nothing to search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from citegraph.errors import CyclicGraphError
from citegraph.functions.columns import aliased_exprs
from citegraph.graph.cycles import is_acyclic
from citegraph.graph.layout import materialize_edges
from citegraph.operators.joins import fits_broadcast, lookup_join, join_edge_endpoints
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    truncate_lineage,
    materialise,
)

# Times are in half-day units, leaving a slot between consecutive days. This sentinel is earlier than year 1.
MIN_TIME = -2 * 720_000

# Relaxation never converges on a cycle. Edges still non-descending after this many rounds go to cycle detection.
MAX_RELAXATION_ROUNDS = 4

TIME_COLUMNS = ("source_time", "target_time")
NOT_DESCENDING = "(target_time < source_time) IS NOT TRUE"


def require_acyclic(edges: DataFrame | MaterialisedTable, dates: DataFrame) -> None:
    """Raise `CyclicGraphError` if the graph has a directed cycle. See `find_cycle_candidate_edges` for ``dates``."""
    timed_edges, non_descending = _attach_edge_times(edges, dates)
    if non_descending.totals["loops"] or (
        non_descending.rows
        and not is_acyclic(_filter_within_intervals(timed_edges, non_descending))
    ):
        raise CyclicGraphError(
            "the graph has a directed cycle; the cycle_culprits query lists the records behind it"
        )


def find_cycle_candidate_edges(
    edges: DataFrame | MaterialisedTable, dates: DataFrame
) -> MaterialisedTable:
    """Return the edges that could lie on a cycle. ``dates`` has zero or more ``(id, date)`` rows per vertex."""
    return _filter_within_intervals(*_attach_edge_times(edges, dates))


def _attach_edge_times(
    edges: DataFrame | MaterialisedTable, dates: DataFrame
) -> tuple[DataFrame, MaterialisedTable]:
    """Return the edges with `TIME_COLUMNS` and their non-descending subset. If that subset is empty, both may be."""
    vertex_times = materialise(
        dates.dropna()
        .groupBy("id")
        .agg(*aliased_exprs(time="2 * unix_date(min(date))"))
    )
    edges_df = materialize_edges(edges).frame
    citing = candidate_edges = lookup_join(
        edges_df, _get_endpoint_times(vertex_times, "source"), "source", "left"
    )
    if not fits_broadcast(vertex_times):
        citing = truncate_lineage(citing)
        candidate_edges = _find_candidate_edges(citing, vertex_times)
        if candidate_edges is None:
            empty_df = edges_df.limit(0)
            return empty_df, MaterialisedTable(empty_df, 0, 0, {"loops": 0})

    def attach_target_times(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            _get_endpoint_times(vertex_times, "target"),
            "target",
            "left",
            key_source=edges_df,
        )
        return joined.select(*edges_df.columns, *TIME_COLUMNS)

    non_descending = _filter_non_descending(attach_target_times(candidate_edges))
    time_overrides = None
    if non_descending.totals["undated"]:
        time_overrides = materialise(_impute_missing_times(non_descending.frame))
        non_descending = _filter_non_descending(
            _update_edge_times(non_descending.frame, time_overrides)
        )
    for _ in range(MAX_RELAXATION_ROUNDS):
        if not non_descending.rows or non_descending.totals["loops"]:
            break
        non_descending, time_overrides = _relax_source_times(
            citing, non_descending, time_overrides
        )
    return (
        _update_edge_times(attach_target_times(citing), time_overrides)
        if non_descending.rows
        else non_descending.frame
    ), non_descending


def _get_endpoint_times(vertex_times: MaterialisedTable, end: str) -> MaterialisedTable:
    return vertex_times.select(f"id AS {end}", f"time AS {end}_time")


def _find_candidate_edges(
    citing: DataFrame, vertex_times: MaterialisedTable
) -> DataFrame | None:
    """Return a superset of the non-descending edges, or None if there are none, without shuffling the edges.

    A candidate has an undated source, or a target that is not known to predate its earliest dated source.
    """
    target_stats = citing.groupBy("target").agg(
        *aliased_exprs(
            source_time="min(source_time)", undated="any(source_time IS NULL)"
        )
    )
    joined = target_stats.join(
        _get_endpoint_times(vertex_times, "target").frame, "target", "left"
    )
    flagged_targets = materialise(
        joined.where(f"undated OR {NOT_DESCENDING}").selectExpr(
            "target", f"{NOT_DESCENDING} AS _late"
        )
    )
    if not flagged_targets.rows:
        return None
    return (
        lookup_join(citing, flagged_targets, "target", "left")
        .where("source_time IS NULL OR _late")
        .drop("_late")
    )


def _relax_source_times(
    citing: DataFrame,
    non_descending: MaterialisedTable,
    time_overrides: MaterialisedTable | None,
) -> tuple[MaterialisedTable, MaterialisedTable]:
    """Move the source of each non-descending edge just after its targets, so only its incoming edges need rechecking.

    Returns the edges that are now non-descending, and the accumulated ``time_overrides``.
    """
    relaxed_times = materialise(
        non_descending.frame.groupBy(*aliased_exprs(id="source")).agg(
            *aliased_exprs(time="max(target_time) + 1")
        )
    )
    time_overrides = (
        materialise(
            time_overrides.frame.union(relaxed_times.frame)
            .groupBy("id")
            .agg(*aliased_exprs(time="max(time)"))
        )
        if time_overrides
        else relaxed_times
    )
    incoming_edges = lookup_join(
        citing, _get_endpoint_times(relaxed_times, "target"), "target"
    ).select(non_descending.frame.columns)
    return (
        _filter_non_descending(_update_edge_times(incoming_edges, time_overrides)),
        time_overrides,
    )


def _update_edge_times(
    timed_edges: DataFrame, time_overrides: MaterialisedTable | None
) -> DataFrame:
    if time_overrides is None:
        return timed_edges
    joined = join_edge_endpoints(
        timed_edges, time_overrides.select("id", "time AS time_given"), "left"
    )
    return joined.withColumns(
        {time_col: coalesce(f"{time_col}_given", time_col) for time_col in TIME_COLUMNS}
    ).select(timed_edges.columns)


def _filter_within_intervals(
    timed_edges: DataFrame, non_descending: MaterialisedTable
) -> MaterialisedTable:
    if not non_descending.rows:
        return MaterialisedTable(
            non_descending.frame.drop(*TIME_COLUMNS).limit(0), 0, 0, {}
        )
    covered_edges = join_edge_endpoints(
        timed_edges,
        _build_covered_intervals(non_descending.frame),
        key="time",
        ends=TIME_COLUMNS,
    )
    return materialise(
        covered_edges.where("source_stretch = target_stretch").drop(
            *TIME_COLUMNS, "source_stretch", "target_stretch"
        )
    )


def _filter_non_descending(timed_edges: DataFrame) -> MaterialisedTable:
    return materialise(
        timed_edges.where(NOT_DESCENDING),
        undated="count_if(source_time + target_time IS NULL)",
        loops="count_if(source = target)",
    )


def _impute_missing_times(timed_edges: DataFrame) -> DataFrame:
    """Assign each undated vertex a time just after its latest dated target, or `MIN_TIME` if it has none."""
    endpoints = timed_edges.selectExpr(
        "stack(2, source, source_time, target_time, target, target_time, NULL) AS (id, own, cited)"
    )
    return (
        endpoints.where("own IS NULL")
        .groupBy("id")
        .agg(*aliased_exprs(time=f"coalesce(max(cited) + 1, {MIN_TIME})"))
    )


def _build_covered_intervals(non_descending: DataFrame) -> DataFrame:
    """Return each ``time`` covered by a non-descending edge, with the id of its merged interval in ``stretch``.

    These tables have at most one row per half day, so their size is bounded by the date range, not the graph size.
    """
    time_window = Window.orderBy("source_time")
    prev_max_time = F.max("target_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        non_descending.groupBy("source_time")
        .agg(*aliased_exprs(target_time="max(target_time)"))
        .withColumn("done", prev_max_time)
    )
    extending_intervals = intervals.where("done IS NULL OR target_time > done")
    numbered_intervals = extending_intervals.withColumn(
        "stretch", count_if(col("source_time") > col("done")).over(time_window)
    )
    return numbered_intervals.selectExpr(
        "stretch",
        "explode(sequence(greatest(source_time, done + 1), target_time)) AS time",
    )
