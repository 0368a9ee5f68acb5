"""DuckDB SQL equivalents of the queries in `citegraph.queries.variants`."""

from citegraph.queries.runs_sql import CLEAN_OUTPUT_SELECT
from citegraph.queries.stages_sql import NUMERIC_ID, stddev_sql, build_impact_ctes

_RANKED_BY_FIELD = f"""(
    SELECT ranked.* REPLACE (field AS variant)
    FROM ranked JOIN (SELECT DISTINCT {NUMERIC_ID} AS id, unnest(research_fields) AS field FROM articles) USING (id)
    WHERE field IS NOT NULL
)"""

IMPACT_BY_FIELD = f"""
{build_impact_ctes(rows=_RANKED_BY_FIELD)}
SELECT variant AS research_field, id, publication_date, influence_score, w AS window_size, rescaled_pr, nn_rescaled_pr
FROM normalised
"""

IMPACT_ALL_AGES = f"""
{build_impact_ctes()}
SELECT id, publication_date, influence_score,
       (measured - avg(measured) OVER frame) / nullif({stddev_sql("measured", "OVER frame")}, 0) AS rescaled_pr,
       frame_start != i - w // 2 AS provisional
FROM (SELECT *, greatest(0, least(i - w // 2, n - w)) AS frame_start FROM series)
WINDOW frame AS (ORDER BY i ROWS BETWEEN i - frame_start PRECEDING AND frame_start + w - 1 - i FOLLOWING)
"""

_LATEST_RECORDS = """(
    FROM publications
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY indexed_at DESC NULLS LAST, publication_date DESC NULLS LAST,
        publication_type DESC NULLS LAST
    ) = 1
)"""

IMPACT_DEDUPLICATED = (
    build_impact_ctes(
        source=_LATEST_RECORDS,
        citations="(SELECT pub_id, cited_id, max(indexed_at) AS indexed_at FROM citations GROUP BY ALL)",
    )
    + CLEAN_OUTPUT_SELECT
)

_PUBLICATIONS_BY_CUTOFF = """
(SELECT *, unnest(['2010-01-01', '2015-01-01', '2020-01-01', '2025-01-01'])::DATE AS cutoff FROM publications)
"""

IMPACT_HISTORY = f"""
{build_impact_ctes(source=_PUBLICATIONS_BY_CUTOFF, variant="cutoff", condition="floor_date < cutoff")}
SELECT now.variant AS cutoff, now.id, now.influence_score, now.in_degree, now.score, earlier.score AS previous_score
FROM best now LEFT JOIN best earlier ON earlier.id = now.id AND year(earlier.variant) = year(now.variant) - 5
"""

IMPUTATION_SENSITIVITY = f"""
{build_impact_ctes(source="(SELECT *, unnest([1, 2, 3, 4, 5]) AS seed FROM publications)", variant="seed", seed="seed")}
SELECT id, count(*)::INT AS scored_runs, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM best GROUP BY id
"""
