"""DuckDB reference SQL for the queries in `citegraph.queries.network`."""

from citegraph.queries.stages_sql import NUMERIC_ID, degrees, build_graph_ctes, ranking

_GRAPH_CTES = build_graph_ctes()
_DISTINCT_EDGES_CTE = (
    "pairs AS MATERIALIZED (SELECT DISTINCT source, target FROM edges)"
)

JOURNALS_CTE = f"""
journals AS MATERIALIZED (
    SELECT {NUMERIC_ID} AS id, min(journal_id) AS journal_id FROM articles WHERE journal_id IS NOT NULL GROUP BY ALL
)"""

CITATION_DEGREES = f"""
{_GRAPH_CTES}
SELECT id, in_degree, out_degree,
       (SELECT count(DISTINCT source) FROM edges WHERE target = id) AS distinct_citing,
       (SELECT count(DISTINCT target) FROM edges WHERE source = id) AS distinct_cited
FROM vertices
"""

CITATION_LAG_PROFILE = f"""
{_GRAPH_CTES}
SELECT *, sum(edge_count) OVER (PARTITION BY cited_year ORDER BY lag_years)
          / sum(edge_count) OVER (PARTITION BY cited_year) AS cumulative_share
FROM (
    SELECT year(target_date)::INT AS cited_year, (year(source_date) - year(target_date))::INT AS lag_years,
           count(*) AS edge_count, count(DISTINCT target) AS cited_articles
    FROM edges GROUP BY ALL
)
"""

EARLY_CITATIONS = f"""
{_GRAPH_CTES}
SELECT target AS id, count(*) AS in_degree, count(*) FILTER (source_date - target_date <= 730) AS within_2_years,
       count(*) FILTER (source_date - target_date <= 1826) AS within_5_years,
       min(source_date - target_date)::INT AS days_to_first
FROM edges GROUP BY target
"""

PAGERANK_RESTART = (
    f"{_GRAPH_CTES}, {ranking('0.85')} SELECT id, influence_score FROM scores"
)

DAMPING_SWEEP = f"""
{build_graph_ctes(source="(SELECT *, unnest([30, 50, 85]) AS damping FROM publications)", variant="damping")},
{ranking("variant / 100")}
SELECT variant AS damping_percent, id, influence_score,
       influence_score / max(influence_score) FILTER (variant = 50) OVER (PARTITION BY id) AS ratio_to_default
FROM scores
"""

_PUBLICATIONS_BY_SECTOR = """
(SELECT *, unnest((SELECT list(DISTINCT sector) FROM funders WHERE sector IS NOT NULL)) AS sector FROM publications)
"""

SECTOR_KNOWLEDGE_BASE = f"""
{build_graph_ctes(source=_PUBLICATIONS_BY_SECTOR, variant="sector")},
seeds AS MATERIALIZED (
    SELECT variant, id, 1 AS weight
    FROM vertices SEMI JOIN (FROM grant_outputs JOIN funders USING (funder_id))
        ON sector = variant AND pub_id = 'pub.' || id
),
{ranking(weights="FROM seeds")}
SELECT variant AS sector, id, weight IS NOT NULL AS funded, influence_score
FROM scores LEFT JOIN seeds USING (variant, id)
"""

_RECENCY_WEIGHTS = f"""
SELECT variant, id, pow(0.5, greatest(DATE '2025-01-01' - min(floor_date), 0) / 730) AS weight
FROM (SELECT *, {NUMERIC_ID} AS id FROM articles) SEMI JOIN vertices USING (id) GROUP BY variant, id
"""

RECENCY_WEIGHTED_RANK = f"{_GRAPH_CTES}, {ranking(weights=_RECENCY_WEIGHTS)} SELECT id, influence_score FROM scores"

JOURNAL_RANK = f"""
{_GRAPH_CTES}, {JOURNALS_CTE},
from_journals AS MATERIALIZED (
    SELECT variant, journal_id AS source, target AS id FROM edges JOIN journals ON id = source
),
flows AS MATERIALIZED (
    SELECT variant, source, journal_id AS target FROM from_journals JOIN journals USING (id) WHERE source != journal_id
),
{degrees("flows", "ends")},
{ranking(edges="flows", vertices="ends")}
SELECT id AS journal_id, influence_score, in_degree, out_degree FROM scores
"""

CITATION_COMPONENTS = f"""
{_GRAPH_CTES},
neighbours AS MATERIALIZED (
    SELECT source AS id, target AS other FROM edges UNION SELECT target, source FROM edges UNION SELECT id, id
    FROM vertices
),
labels AS (
    SELECT id, id AS label, true AS moving FROM vertices
    UNION ALL
    SELECT other, min(label), bool_or(min(label) < min(label) FILTER (id = other)) OVER ()
    FROM labels JOIN neighbours USING (id) WHERE moving GROUP BY other
)
SELECT id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labels WHERE NOT moving
"""

CITATION_DEPTH = f"""
{_GRAPH_CTES},
path_starts AS (
    SELECT id, 0 AS steps, count(*) OVER () AS size, -1::BIGINT AS size_before FROM vertices
    UNION ALL
    SELECT source, steps + 1, count(*) OVER (), size
    FROM path_starts JOIN edges ON target = id WHERE size != size_before GROUP BY source, steps, size
)
SELECT id, IF(bool_or(size = size_before), NULL, max(steps)) AS depth FROM path_starts GROUP BY id
"""

FUNDER_DOWNSTREAM_REACH = f"""
{_GRAPH_CTES}, {_DISTINCT_EDGES_CTE},
reached (funder_id, id, generation) USING KEY (funder_id, id) AS (
    SELECT DISTINCT funder_id, id, 0
    FROM grant_outputs SEMI JOIN funders USING (funder_id) JOIN vertices ON pub_id = 'pub.' || id
    UNION ALL
    SELECT DISTINCT r.funder_id, source, r.generation + 1
    FROM reached r JOIN pairs ON target = r.id
    ANTI JOIN recurring.reached seen ON seen.funder_id = r.funder_id AND seen.id = source
)
SELECT funder_id, generation, count(*) AS articles,
       (sum(count(*)) OVER (PARTITION BY funder_id ORDER BY generation))::BIGINT AS cumulative_articles
FROM reached GROUP BY funder_id, generation
"""

_HITS_ITERATIONS = ", ".join(f"""authority_{iteration + 1} AS MATERIALIZED (
            SELECT target AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
            FROM edges JOIN hub_{iteration} ON id = source GROUP BY target
        ),
        hub_{iteration + 1} AS MATERIALIZED (
            SELECT source AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
            FROM edges JOIN authority_{iteration + 1} ON id = target GROUP BY source
        )""" for iteration in range(10))

HUBS_AND_AUTHORITIES = f"""
{_GRAPH_CTES}, hub_0 AS (SELECT id, 1::DOUBLE AS hub FROM vertices), {_HITS_ITERATIONS}
SELECT id, coalesce(authority, 0) AS authority, coalesce(hub, 0) AS hub FROM authority_10 FULL JOIN hub_10 USING (id)
"""

DISRUPTION_SCORES = f"""
{_GRAPH_CTES},
lists AS MATERIALIZED (SELECT source, list(DISTINCT target) AS cited FROM edges WHERE source != target GROUP BY source)
SELECT id, count(*) FILTER (NOT shares) AS disrupting, count(*) FILTER (shares) AS consolidating,
       (disrupting - consolidating) / count(*) AS disruption
FROM (
    SELECT id, list_has_any(citer.cited, lists.cited) AS shares
    FROM (SELECT cited, unnest(cited) AS id FROM lists) citer JOIN lists ON source = id
)
GROUP BY id
"""

CO_CITATION_PAIRS = f"""
{_GRAPH_CTES}, {_DISTINCT_EDGES_CTE},
counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY target) AS citers FROM pairs)
SELECT a.target AS id_a, b.target AS id_b, count(*) AS shared_citers, count(*) / sqrt(a.citers * b.citers) AS similarity
FROM counted a JOIN counted b ON a.source = b.source AND a.target < b.target
GROUP BY a.target, b.target, a.citers, b.citers HAVING count(*) >= 3
"""
