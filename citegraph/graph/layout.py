"""Graph partitioning and caching, done once so that each superstep needs a single shuffle.

Edges are partitioned by their sending vertex and cached. Each superstep's aggregation leaves the vertex
state co-partitioned with them, so the next join needs no shuffle. Map-side aggregation of messages
handles skew from heavily cited receivers; senders with too many edges are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from citegraph.functions.columns import aliased_exprs, require_columns, sql_array
from citegraph.operators.joins import lookup_join, get_rows_per_salt_bucket
from citegraph.runtime.checkpoints import (
    MaterialisedTable,
    truncate_lineage,
    materialise,
    materialise_as_parquet,
)
from citegraph.runtime.session import choose_partition_count, override_session_settings

STEPS_PER_CHECKPOINT = 8

# Salting a sender adds a stage to every superstep, which pays off only once it fills this many buckets.
SALT_BUCKETS_PER_HUB = 10

# Links are filtered and re-cached each time the number of active senders drops by this factor.
NARROWING_FACTOR = 4

# Typical size of one vertex's state in a superstep's hash table, which cannot spill.
STATE_BYTES = 64

# Edge lists compress so well that a file of a few megabytes is worth splitting across several tasks.
EDGE_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

DEGREE_TOTALS = {
    "edge_count": "coalesce(sum(out_degree), 0)",
    "in_degree": "coalesce(max(in_degree), 0)",
    "out_degree": "coalesce(max(out_degree), 0)",
}

LOOP_SETTINGS = {
    # AQE would resize each superstep's shuffle and break co-partitioning with the links.
    "spark.sql.adaptive.enabled": False,
    # Reduce planning time, and let supersteps that generate the same code reuse one compiled class.
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.execution.usePartitionEvaluator": True,
    "spark.sql.codegen.useIdInClassName": False,
    # Vertex id cardinality is too high for the aggregate's small first-level hash map or for compression.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
    "spark.sql.inMemoryColumnarStorage.compressed": False,
}


def as_edges(
    df: DataFrame,
    source: int | str = 0,
    target: int | str = 1,
    graph: int | str | None = None,
) -> DataFrame:
    """Select columns by position or name and rename them to the schema that graph functions expect.

    By default the first two columns are the endpoints. Ids keep their type, whether numeric or string. An
    optional column that identifies the graph is renamed to ``graph``.
    """
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    column_mapping = {"source": source, "target": target} | (
        {} if graph is None else {"graph": graph}
    )
    require_columns(
        df,
        [column for column in column_mapping.values() if isinstance(column, str)],
        "the edge table",
    )
    positions = [
        df.columns.index(column) if isinstance(column, str) else column
        for column in column_mapping.values()
    ]
    return positional_df.select(
        [positional_df.columns[position] for position in positions]
    ).toDF(*column_mapping)


def to_edge_list(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop edges with a null endpoint or graph key. The optional ``copies`` column holds edge multiplicity."""
    if invalid_names := [
        name for name in by if not (name.isidentifier() and name.isascii())
    ]:
        raise ValueError(
            f"{invalid_names} cannot tell graphs apart under that name; rename the columns with as_edges"
        )
    required = [*by, "source", "target"]
    require_columns(edges, required, "the edge table")
    valid_edges = edges.where(" AND ".join(f"{name} IS NOT NULL" for name in required))
    return valid_edges.selectExpr(
        *required, *(["copies"] if "copies" in edges.columns else [])
    )


def materialize_edges(
    edges: DataFrame | MaterialisedTable, by: Sequence[str] = ()
) -> MaterialisedTable:
    """Materialise the result of `to_edge_list`, unless ``edges`` is already materialised."""
    if isinstance(edges, MaterialisedTable):
        return edges
    with override_session_settings(edges.sparkSession, EDGE_SCAN_SETTINGS):
        return materialise(to_edge_list(edges, by))


def get_vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints as ``id``. Works with no edges are not included."""
    return edges.selectExpr(*by, "explode(array(source, target)) AS id").distinct()


def degrees(
    edges: DataFrame, by: Sequence[str] = (), parts: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, ``in_degree`` and ``out_degree`` for each vertex, counting duplicate edges.

    ``parts`` are boolean edge columns. Each defines a subgraph, whose degrees are returned as ``<part>_in_degree``
    and ``<part>_out_degree``.
    """
    multiplicity = _edge_multiplicity_sql(edges)
    endpoints_sql = f"stack(2, source, 0L, {multiplicity}, target, {multiplicity}, 0L) AS (id, incoming, outgoing)"
    count_exprs = _build_subgraph_count_exprs(
        "in_degree", "incoming", parts
    ) | _build_subgraph_count_exprs("out_degree", "outgoing", parts)
    agg_exprs = aliased_exprs(
        **{name: f"sum({count_sql})" for name, count_sql in count_exprs.items()}
    )
    return (
        edges.selectExpr(*by, *parts, endpoints_sql).groupBy(*by, "id").agg(*agg_exprs)
    )


@dataclass(frozen=True)
class Links:
    """The edges of a graph in one direction, partitioned for message passing.

    Attributes:
        senders: an upper bound on the number of vertices that have links.
        regular: the links of non-hub vertices, partitioned by sender.
        hub_links: the links of hub vertices, if any, partitioned by sender and the salt column ``lane``.
        lanes: SQL expression for a vertex's salt bucket count, which is null for non-hub vertices.
    """

    keys: list[str]
    senders: int
    regular: DataFrame
    hub_links: DataFrame | None = None
    lanes: str | None = None

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to every link of its vertex ``id``.

        Adds the other endpoint ``neighbour``, the edge multiplicity ``copies``, and the link's ``share``
        of the sender's degree. ``<part>_share`` is the share within a subgraph, and is 0 for links outside it.
        """
        messages = self.regular.join(state.hint("shuffle_hash"), self.keys)
        if self.hub_links is None:
            return messages
        salted_state = state.selectExpr(
            "*", f"explode(sequence(0L, {self.lanes} - 1)) AS lane"
        )
        hub_messages = self.hub_links.join(
            salted_state.hint("shuffle_hash"), [*self.keys, "lane"]
        )
        return messages.unionByName(hub_messages.drop("lane"))


class Graph:
    """A directed multigraph, valid within an `open_graph` context.

    Attributes:
        by: the key columns that identify each graph.
        keys: ``by`` and ``id``, which together identify a vertex.
        parts: the boolean edge columns that define subgraphs.
        vertices: the `degrees` of the graph.
    """

    def __init__(
        self,
        edges: MaterialisedTable,
        by: Sequence[str],
        num_partitions: int,
        parts: Sequence[str] = (),
    ) -> None:
        self.edges = edges
        self.by = list(by)
        self.keys = [*by, "id"]
        self.parts = list(parts)
        self.vertices = materialise(degrees(edges.frame, by, parts), **DEGREE_TOTALS)
        self._partitions = num_partitions
        self._cached: list[DataFrame] = []

    @cached_property
    def forward(self) -> Links:
        """Links from citing to cited works."""
        return self._links("source", "target", "out_degree")

    @cached_property
    def backward(self) -> Links:
        """Links from cited to citing works."""
        return self._links("target", "source", "in_degree")

    def edges_from(self, vertices: DataFrame) -> DataFrame:
        """Return the edges whose source is in ``vertices``."""
        return self.forward.follow(vertices).selectExpr(
            *self.by, "id AS source", "neighbour AS target"
        )

    def edges_among(self, vertices: DataFrame) -> MaterialisedTable:
        """Materialise the edges of the subgraph induced by ``vertices``, so it can be opened as a smaller graph."""
        targets = vertices.selectExpr(*self.by, "id AS target").hint("shuffle_hash")
        induced_edges = self.edges_from(vertices).join(
            targets, [*self.by, "target"], "semi"
        )
        return materialise_as_parquet(
            induced_edges.select(*self.by, "source", "target")
        )

    def narrowed(self, links: Links, senders: DataFrame, num_senders: int) -> Links:
        """Prune ``links`` to the ``num_senders`` active ``senders``, if that avoids most of a large scan."""
        is_large = self.edges.rows > self._partitions * get_rows_per_salt_bucket(
            senders.sparkSession
        )
        if not is_large or NARROWING_FACTOR * num_senders > links.senders:
            return links
        return self._only(links, senders, num_senders)

    def leave_out(self, graphs: MaterialisedTable) -> None:
        """Drop the graphs with these ``by`` values, so that later supersteps do not scan their vertices or links."""
        if not graphs.rows:
            return
        excluded_keys = graphs.select(*self.by)
        self.edges = replace(
            self.edges,
            frame=lookup_join(self.edges.frame, excluded_keys, self.by, "anti"),
        )
        self.vertices = materialise(
            lookup_join(self.vertices.frame, excluded_keys, self.by, "anti"),
            **DEGREE_TOTALS,
        )
        for direction in {"forward", "backward"} & vars(self).keys():
            setattr(
                self,
                direction,
                self._only(
                    getattr(self, direction), self.vertices.frame, self.vertices.rows
                ),
            )

    def release(self) -> None:
        """Unpersist the cached links."""
        for links in self._cached:
            links.unpersist()

    def _only(self, links: Links, senders: DataFrame, num_senders: int) -> Links:
        active_links = links.regular.join(
            senders.hint("shuffle_hash"), self.keys, "semi"
        )
        return replace(links, senders=num_senders, regular=self._cache(active_links))

    def _links(self, sender_col: str, receiver_col: str, degree_col: str) -> Links:
        edges = self.edges.frame
        multiplicity_exprs = _build_subgraph_count_exprs(
            "copies", _edge_multiplicity_sql(edges), self.parts
        )
        links = edges.select(
            *self.by,
            *aliased_exprs(id=sender_col, neighbour=receiver_col, **multiplicity_exprs),
        )
        subgraph_degree_cols = [f"{part}_{degree_col}" for part in self.parts]
        senders = self.vertices.frame.selectExpr(
            *self.keys, f"{degree_col} AS degree", *subgraph_degree_cols
        )
        columns = [*self.keys, "neighbour", "copies", "copies / degree AS share"]
        columns += [
            f"{part}_copies / greatest({part}_{degree_col}, 1) AS {part}_share"
            for part in self.parts
        ]

        half_partition_rows = self.vertices.totals["edge_count"] // (
            2 * self._partitions
        )
        hub_threshold = max(
            half_partition_rows,
            SALT_BUCKETS_PER_HUB * get_rows_per_salt_bucket(edges.sparkSession),
        )
        hub_links = bucket_count_sql = None
        if self.vertices.totals[degree_col] > hub_threshold:
            # Degrees sum to the edge count, so the number of hubs is at most twice the partition count.
            vertex_hash_sql = f"xxhash64({', '.join(self.keys)})"
            hubs = senders.where(f"degree > {hub_threshold}")
            bucket_counts = dict(
                hubs.selectExpr(
                    vertex_hash_sql,
                    f"ceil({SALT_BUCKETS_PER_HUB} * degree / {hub_threshold})",
                ).collect()
            )
            bucket_map_sql = f"map_from_arrays({sql_array(bucket_counts, 'BIGINT')}, {sql_array(bucket_counts.values(), 'BIGINT')})"
            bucket_count_sql = f"IF({vertex_hash_sql} IN ({', '.join(f'{hub_hash}L' for hub_hash in bucket_counts)}), {bucket_map_sql}[{vertex_hash_sql}], NULL)"
            hub_edges = links.join(broadcast(hubs), self.keys)
            agg_exprs = aliased_exprs(
                **{name: f"sum({name})" for name in multiplicity_exprs}
            )
            merged_links = hub_edges.groupBy(
                *self.keys, "neighbour", "degree", *subgraph_degree_cols
            ).agg(*agg_exprs)
            salted_links = merged_links.selectExpr(
                *columns, f"pmod(xxhash64(neighbour), {bucket_count_sql}) AS lane"
            )
            hub_links = self._cache(salted_links.repartition(*self.keys, "lane"))
            links = links.where(f"{bucket_count_sql} IS NULL")
        regular_links = self._cache(
            links.join(senders.hint("shuffle_hash"), self.keys).selectExpr(*columns)
        )
        return Links(
            self.keys, self.vertices.rows, regular_links, hub_links, bucket_count_sql
        )

    def _cache(self, links: DataFrame) -> DataFrame:
        self._cached.append(links.persist())
        # Truncate lineage to force use of the cache, which Spark misses in plans that also read the vertices.
        return truncate_lineage(links)


@contextmanager
def open_graph(
    edges: DataFrame | MaterialisedTable,
    by: Sequence[str] = (),
    state_bytes: int = STATE_BYTES,
    parts: Sequence[str] = (),
) -> Iterator[Graph]:
    """Partition and cache a graph for the duration of a ``with`` block. Materialise results before exiting it.

    Inside, the session uses `LOOP_SETTINGS` and a fixed shuffle partition count, sized from the edge count
    and the per-vertex ``state_bytes``. Materialised edges may have ``parts`` columns, as in `degrees`.
    """
    edge_table = materialize_edges(edges, by)
    spark = edge_table.frame.sparkSession
    num_partitions = choose_partition_count(
        spark, edge_table.rows * max(state_bytes, STATE_BYTES) // STATE_BYTES
    )
    with override_session_settings(
        spark, {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
    ):
        graph = Graph(edge_table, by, num_partitions, parts)
        try:
            yield graph
        finally:
            graph.release()


def run_supersteps(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_steps: int,
    **totals: str,
) -> MaterialisedTable:
    """Apply ``step`` ``num_steps`` times in one Spark job and `materialise` the result."""
    for _ in range(num_steps - 1):
        state = truncate_lineage(step(state))
    return materialise(step(state), **totals)


def _build_subgraph_count_exprs(
    name: str, count_sql: str, parts: Sequence[str]
) -> dict[str, str]:
    return {name: count_sql} | {
        f"{part}_{name}": f"IF({part}, {count_sql}, 0L)" for part in parts
    }


def _edge_multiplicity_sql(edges: DataFrame) -> str:
    return "CAST(copies AS BIGINT)" if "copies" in edges.columns else "1L"
