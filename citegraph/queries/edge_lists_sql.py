"""DuckDB reference SQL for the queries in `citegraph.queries.edge_lists`."""

from citegraph.queries.stages_sql import degrees, ranking

_GRAPH_CTES = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT graph_name AS variant, source_id AS source, target_id AS target
    FROM graph_edges WHERE source_id IS NOT NULL AND target_id IS NOT NULL
),
{degrees()}"""

# As path length grows, the set of end vertices becomes empty in a DAG and reaches a non-empty fixed point otherwise.
CYCLE_DETECTION_CTES = """
path_ends AS (
    SELECT variant, id, count(*) OVER (PARTITION BY variant) AS size, -1::BIGINT AS size_before FROM vertices
    UNION ALL
    SELECT variant, target, count(*) OVER (PARTITION BY variant), size
    FROM path_ends JOIN (SELECT variant, source AS id, target FROM edges) USING (variant, id)
    WHERE size != size_before
    GROUP BY variant, target, size
),
cyclic AS MATERIALIZED (SELECT variant, id FROM path_ends WHERE size = size_before)"""

GRAPH_METRICS = f"""
{_GRAPH_CTES}, {CYCLE_DETECTION_CTES}, {ranking()}
SELECT variant AS graph_name, id, influence_score, in_degree, out_degree FROM scores ANTI JOIN cyclic USING (variant)
"""

ACYCLICITY_SELECT = """
SELECT variant AS graph_name, (SELECT count(*) FROM vertices v WHERE v.variant = e.variant) AS vertex_count,
       count(*) AS edge_count, count(*) FILTER (source = target) AS self_loops,
       variant NOT IN (SELECT variant FROM cyclic) AS is_dag
FROM edges e GROUP BY variant
"""

ACYCLIC_CHECK = f"{_GRAPH_CTES}, {CYCLE_DETECTION_CTES} {ACYCLICITY_SELECT}"

CYCLE_MEMBERS = f"""
{_GRAPH_CTES}, {CYCLE_DETECTION_CTES},
suspects AS MATERIALIZED (SELECT e.* FROM edges e SEMI JOIN cyclic c ON c.variant = e.variant AND c.id = e.source),
reaches AS (
    SELECT variant, source, target FROM suspects
    UNION
    SELECT r.variant, r.source, e.target FROM reaches r JOIN suspects e ON e.variant = r.variant AND e.source = r.target
)
SELECT variant AS graph_name, source AS id, min(target) AS group_id, count(*) AS group_size
FROM (SELECT variant, source, target FROM reaches INTERSECT SELECT variant, target, source FROM reaches)
GROUP BY ALL
"""

_SCORES_SELECT = "SELECT variant AS graph_name, id, influence_score FROM scores"

PAGERANK_ANY_GRAPH = f"{_GRAPH_CTES}, {ranking()} {_SCORES_SELECT}"

_ITERATION_CTES = """
iterates AS (
    SELECT variant, id, out_degree, 1 / count(*) OVER (PARTITION BY variant) AS score, 0 AS iteration,
           1::DOUBLE AS change
    FROM vertices
    UNION ALL
    SELECT variant, id, out_degree, next, iteration + 1, sum(abs(next - score)) OVER (PARTITION BY variant)
    FROM (
        SELECT *, (0.5 + 0.5 * sum(IF(out_degree = 0, score,
               0)) OVER whole) / count(*) OVER whole + 0.5 * coalesce(inflow, 0) AS next
        FROM iterates LEFT JOIN (
            SELECT e.variant, target AS id, sum(score / out_degree) AS inflow
            FROM iterates i JOIN edges e ON e.variant = i.variant AND e.source = i.id GROUP BY ALL
        ) USING (variant, id)
        WHERE change >= 1e-13 OR iteration < 5
        WINDOW whole AS (PARTITION BY variant)
    )
)"""

PAGERANK_CAPPED = f"""
{_GRAPH_CTES}, {_ITERATION_CTES}
SELECT variant AS graph_name, id, score AS influence_score FROM iterates WHERE iteration = 5
"""

PAGERANK_CONVERGENCE = f"""
{_GRAPH_CTES}, {_ITERATION_CTES}
SELECT variant AS graph_name, setting, least(min(iteration) FILTER (change < epsilon), most)::INT AS iterations,
       min(iteration) FILTER (change < epsilon) <= most AS converged
FROM (
    SELECT variant, iteration, change, unnest(['default', 'loose', 'short']) AS setting,
           unnest([1e-13, 1e-6, 1e-13]) AS epsilon, unnest([1000, 1000, 10]) AS most
    FROM iterates
)
GROUP BY variant, setting, most
"""

_VALID_WEIGHTS = """
SELECT * FROM (
    SELECT graph_name AS variant, id, weight FROM teleport_weights
    QUALIFY count(*) FILTER (weight < 0 OR NOT isfinite(weight)) OVER (PARTITION BY graph_name) = 0
) SEMI JOIN vertices USING (variant, id) WHERE weight > 0
"""

PAGERANK_PERSONALISED = (
    f"{_GRAPH_CTES}, {ranking(weights=_VALID_WEIGHTS)} {_SCORES_SELECT}"
)

RANK_EDGE_TABLE = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT 0 AS variant, pub_id AS source, cited_id AS target
    FROM citations WHERE pub_id IS NOT NULL AND cited_id IS NOT NULL
),
{degrees()}, {ranking()}
SELECT id, influence_score, in_degree, out_degree FROM scores
"""
