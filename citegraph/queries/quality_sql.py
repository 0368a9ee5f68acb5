"""DuckDB SQL equivalents of the queries in `citegraph.queries.quality`."""

from citegraph.queries.measures_sql import QUARTER
from citegraph.queries.stages_sql import (
    NUMERIC_ID,
    build_graph_ctes,
    build_impact_ctes,
    records,
)

CITATION_DROP_REASONS = f"""
WITH {records()},
spans AS (
    SELECT pub_id, min(floor_date) AS earliest, max(floor_date) AS latest
    FROM records WHERE publication_type = 'article' GROUP BY pub_id
)
SELECT c.shard,
       CASE WHEN c.pub_id IS NULL OR c.cited_id IS NULL THEN 'null_id'
            WHEN c.pub_id NOT IN (SELECT id FROM publications) OR c.cited_id NOT IN (SELECT id FROM publications)
                THEN 'unknown_id'
            WHEN citing.pub_id IS NULL OR cited.pub_id IS NULL THEN 'other_type'
            WHEN citing.latest IS NULL OR cited.earliest IS NULL THEN 'no_date'
            WHEN cited.earliest < citing.latest THEN 'kept'
            WHEN c.pub_id = c.cited_id THEN 'self'
            WHEN cited.earliest = citing.latest THEN 'same_date'
            ELSE 'forward' END AS outcome,
       count(*) AS citation_rows, count(*) / sum(count(*)) OVER (PARTITION BY c.shard) AS share
FROM citations c LEFT JOIN spans citing ON citing.pub_id = c.pub_id LEFT JOIN spans cited ON cited.pub_id = c.cited_id
GROUP BY 1, 2
"""

SCORE_COVERAGE = f"""
{build_impact_ctes()}
SELECT pub_id,
       CASE WHEN NOT has_date THEN 'no_date'
            WHEN id NOT IN (SELECT id FROM vertices) THEN 'no_edges'
            WHEN id IN (SELECT id FROM normalised) THEN 'scored'
            WHEN id IN (SELECT id FROM series WHERE i < w // 2) THEN 'too_old'
            WHEN id IN (SELECT id FROM series WHERE i + (w - 1) // 2 >= n) THEN 'too_new'
            ELSE 'flat_frame' END AS outcome
FROM (SELECT pub_id, try({NUMERIC_ID}) AS id, count(filled_date) > 0 AS has_date FROM articles GROUP BY pub_id)
"""

DATE_PRECISION_BY_YEAR = f"""
WITH {records()}
SELECT pub_year, count(*) AS article_rows, count(*) - count(filled_date) AS unusable,
       count(filled_date) FILTER (parts = 1) AS year_only, count(filled_date) FILTER (parts = 2) AS month_only,
       count(filled_date) FILTER (parts = 3) AS full_date, max(same_floor) AS floor_peak,
       max(same_filled) AS filled_peak
FROM (
    SELECT *, year(floor_date)::INT AS pub_year, count(floor_date) OVER (PARTITION BY floor_date) AS same_floor,
           count(filled_date) OVER (PARTITION BY year(floor_date), filled_date) AS same_filled
    FROM records WHERE publication_type = 'article'
)
GROUP BY pub_year
"""

CONFLICTING_RECORDS = f"""
WITH {records()}
SELECT pub_id, count(*) AS record_count, min(floor_date) AS earliest_floor, max(floor_date) AS latest_floor,
       count(DISTINCT floor_date) > 1 AS dates_conflict,
       (SELECT count(*) FROM citations c WHERE c.pub_id = r.pub_id) AS citing_rows,
       (SELECT count(*) FROM citations c WHERE c.cited_id = r.pub_id) AS cited_rows
FROM records r WHERE publication_type = 'article' GROUP BY pub_id HAVING count(*) > 1
"""

UNRESOLVED_REFERENCES = """
WITH missing AS (
    SELECT cited_id, count(*) AS citation_rows, count(DISTINCT pub_id) AS citing_works,
           translate(trim(cited_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidied
    FROM citations WHERE cited_id IS NOT NULL AND cited_id NOT IN (SELECT id FROM publications) GROUP BY cited_id
),
judged AS (
    SELECT *, CASE WHEN cited_id IN (SELECT id FROM publications_backfile) THEN 'backfile'
                   WHEN respelled IN (SELECT id FROM publications) THEN 'respell'
                   ELSE 'none' END AS remedy
    FROM (SELECT *, IF(tidied LIKE 'pub.%', tidied, 'pub.' || tidied) AS respelled FROM missing)
)
SELECT cited_id, citation_rows, citing_works, remedy,
       CASE remedy WHEN 'backfile' THEN cited_id WHEN 'respell' THEN respelled END AS matched_id
FROM judged
"""

WINDOW_SIZES = f"""
{build_graph_ctes()},
connected AS MATERIALIZED (
    SELECT publication_date, row_number() OVER (ORDER BY publication_date) - 1 AS i
    FROM dated SEMI JOIN vertices USING (id)
),
periods AS (
    SELECT aggregation, period, count(*) AS size
    FROM (
        SELECT unnest(['month', 'quarter', 'year']) AS aggregation,
               unnest([strftime(publication_date, '%Y-%m'), {QUARTER}, strftime(publication_date, '%Y')]) AS period
        FROM connected
    )
    GROUP BY ALL
)
SELECT *, (SELECT publication_date FROM connected WHERE i = window_size // 2) AS first_scored_date,
       (SELECT publication_date FROM connected WHERE i = total_rows - 1 - (window_size - 1) // 2) AS last_scored_date
FROM (
    SELECT aggregation, sum(size)::BIGINT AS total_rows, count(*) AS period_count, max(size) AS window_size,
           first(period ORDER BY size DESC, period) AS busiest_period
    FROM periods GROUP BY aggregation
)
"""
