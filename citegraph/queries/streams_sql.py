"""DuckDB SQL equivalents of the final outputs of the queries in `citegraph.queries.streams`."""

from citegraph.queries.corrections_sql import LATEST_UPDATES
from citegraph.queries.runs_sql import PREPARE_PUBLICATIONS
from citegraph.queries.stages_sql import build_graph_ctes, ranking

STREAM_PREPARE_PUBLICATIONS = PREPARE_PUBLICATIONS

STREAM_PUBLICATION_UPDATES = f"""
SELECT id, update_id, changed_at, change_kind = 'delete' AS is_deleted,
       IF(is_deleted, NULL, publication_date) AS publication_date,
       IF(is_deleted, NULL, publication_type) AS publication_type
FROM {LATEST_UPDATES}
"""

STREAM_PREPARE_GRAPH = f"""
{build_graph_ctes()} SELECT source, target, greatest(cited_at, source_at, target_at) AS ready_at FROM edges
"""

STREAM_CITATION_COUNTS = f"""
{build_graph_ctes()}
SELECT id, in_degree, out_degree, (SELECT max(cited_at) FROM edges WHERE target = id) AS last_cited_at FROM vertices
"""

STREAM_RERANK = f"{build_graph_ctes()}, {ranking()} SELECT id, influence_score, in_degree, out_degree FROM scores"

STREAM_DISTINCT_CITATIONS = """
SELECT DISTINCT pub_id, cited_id FROM citations WHERE pub_id IS NOT NULL AND cited_id IS NOT NULL
"""

STREAM_TRENDING_WORKS = """
SELECT quarter_start, (row_number() OVER (PARTITION BY quarter_start ORDER BY new_citers DESC, cited_id))::INT AS place,
       cited_id, new_citers
FROM (
    SELECT date_trunc('quarter', indexed_at)::DATE AS quarter_start, cited_id, count(DISTINCT pub_id) AS new_citers
    FROM citations WHERE pub_id != cited_id AND cited_id != '' AND indexed_at IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""
