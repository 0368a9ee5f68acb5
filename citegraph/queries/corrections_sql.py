"""DuckDB reference SQL for the queries in `citegraph.queries.corrections`."""

from citegraph.queries.stages_sql import build_graph_ctes, build_impact_ctes

LATEST_UPDATES = """(
    FROM publication_updates WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

MERGE_PUBLICATION_UPDATES = f"""
SELECT id, publication_date, publication_type, NULL::BIGINT AS update_id
FROM publications ANTI JOIN {LATEST_UPDATES} USING (id)
UNION ALL
SELECT id, publication_date, publication_type, update_id FROM {LATEST_UPDATES} WHERE change_kind = 'upsert'
"""

_OLD_AND_NEW_RECORDS = f"""(
    SELECT id, publication_date, publication_type, indexed_at, 'old' AS side FROM publications
    UNION ALL
    SELECT id, publication_date, publication_type, NULL, 'new' FROM ({MERGE_PUBLICATION_UPDATES})
)"""

REFRESH_PREPARED_EDGES = f"""
{build_graph_ctes(source=_OLD_AND_NEW_RECORDS, variant="side")}
SELECT source, target, count(*) FILTER (variant = 'old') AS old_copies, count(*) FILTER (variant = 'new') AS new_copies
FROM edges GROUP BY source, target HAVING old_copies != new_copies
"""

REFRESH_IMPACT_TABLE = f"""
{build_impact_ctes(source=_OLD_AND_NEW_RECORDS, variant="side")}
SELECT id, max(score) FILTER (variant = 'old') AS old_score, max(score) FILTER (variant = 'new') AS new_score,
       CASE WHEN old_score IS NULL THEN 'added'
            WHEN new_score IS NULL THEN 'removed'
            WHEN round(abs(new_score - old_score), 6) > 0.1 THEN 'moved'
            ELSE 'steady' END AS status
FROM best GROUP BY id
"""
