"""DuckDB reference SQL for the queries in `citegraph.queries.loading`."""

from citegraph.queries.stages_sql import records


def _union_publication_tables(sql_template: str) -> str:
    return " UNION ALL ".join(
        sql_template.replace("$table", table)
        for table in ("publications", "publications_backfile")
    )


FIELDS_AS_TEXT = "IF(research_fields IS NULL, NULL, coalesce(list_aggregate(research_fields, 'string_agg', ','), ''))"

LOAD_SHARDS_AS_TEXT = _union_publication_tables(f"""
SELECT id, publication_date::VARCHAR AS publication_date, publication_type, title, journal_id::VARCHAR AS journal_id,
       {FIELDS_AS_TEXT} AS research_fields, to_json(issue_info)::VARCHAR AS issue_info,
       author_count::VARCHAR AS author_count, open_access::VARCHAR AS open_access, shard::VARCHAR AS shard,
       indexed_at::VARCHAR AS indexed_at
FROM $table
""")

LOAD_SHARDS_TRANSFORMED = """
SELECT id, publication_date, research_fields, author_count, open_access
FROM publications WHERE publication_type = 'article'
UNION ALL
SELECT id, publication_date::VARCHAR, research_fields,
       IF(regexp_full_match(author_count, '[0-9]{1,9}'), try_cast(author_count AS INT), NULL),
       CASE open_access WHEN 'Y' THEN true WHEN 'N' THEN false END
FROM publications_backfile WHERE publication_type = 'article'
"""

LOAD_SHARDS_PER_FILE = _union_publication_tables("""
SELECT '$table' AS table_name, shard, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - count(publication_date) AS null_dates, max(indexed_at) AS last_indexed_at
FROM $table GROUP BY shard
""")

_COLUMN_PROFILES = _union_publication_tables("""
SELECT '$table' AS table_name, part AS shard, column_name, row_count, row_count - filled AS null_rows,
       CASE replace(column_type, '"', '')
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR[]' THEN 'array<string>'
            WHEN 'STRUCT(volume INTEGER, issue VARCHAR)' THEN 'struct<volume:int,issue:string>'
            WHEN 'STRUCT(volume VARCHAR, issue VARCHAR)' THEN 'struct<volume:string,issue:string>'
            ELSE lower(column_type) END AS stored_type
FROM (
    UNPIVOT (SELECT shard AS part, count(*) AS row_count, count(COLUMNS(*)) FROM $table GROUP BY part)
    ON COLUMNS(* EXCLUDE (part, row_count)) INTO NAME column_name VALUE filled
) JOIN (DESCRIBE $table) USING (column_name)
""")

SHARD_TYPE_DRIFT = f"""
SELECT table_name, shard, column_name, stored_type,
       count(DISTINCT stored_type) OVER (PARTITION BY column_name) > 1 AS drifts, row_count, null_rows
FROM ({_COLUMN_PROFILES})
"""

_VALID_ID_PATTERN = r"'pub\.[0-9]{1,18}'"
_CHECKS = [
    ("publications", "bad_id", f"NOT regexp_full_match(pub_id, {_VALID_ID_PATTERN})"),
    ("publications", "no_type", "publication_type IS NULL"),
    ("publications", "no_floor_date", "floor_date IS NULL"),
    ("publications", "no_filled_date", "filled_date IS NULL"),
    (
        "publications",
        "repeated_id",
        "pub_id IN (SELECT id FROM publications GROUP BY id HAVING count(*) > 1)",
    ),
    (
        "citations",
        "bad_citing_id",
        f"regexp_full_match(pub_id, {_VALID_ID_PATTERN}) IS NOT TRUE",
    ),
    (
        "citations",
        "bad_cited_id",
        f"regexp_full_match(cited_id, {_VALID_ID_PATTERN}) IS NOT TRUE",
    ),
    ("citations", "self_citation", "pub_id = cited_id"),
]

VALIDATE_EXTRACT = f"WITH {records()} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS checked_rows,
               count(*) FILTER ({failure_condition}) AS failed_rows
        FROM {"records" if table == "publications" else table}"""
    for table, check, failure_condition in _CHECKS
)
