"""DuckDB reference SQL for the queries in `citegraph.queries.assessment`."""

from citegraph.queries.network_sql import JOURNALS_CTE
from citegraph.queries.stages_sql import (
    WINDOW_FRAME,
    NUMERIC_ID,
    stddev_sql,
    build_impact_ctes,
)

_IMPACT_CTES = build_impact_ctes()

_STANDINGS_CTES = f"""
{_IMPACT_CTES},
standings AS MATERIALIZED (
    SELECT id, pub_year, score, rank() OVER (ORDER BY round(score, 6) DESC) AS place,
           cume_dist() OVER (ORDER BY round(score, 6)) AS percentile
    FROM best
)"""

_UNPIVOT_METRICS = """
unnest(['in_degree', 'influence_score', 'rescaled_pr']) AS metric,
unnest([in_degree::DOUBLE, round(influence_score, 12), round(rescaled_pr, 6)]) AS value"""

IMPACT_PERCENTILES = f"{_STANDINGS_CTES} SELECT * FROM standings"

TOP_ARTICLES_BY_YEAR = f"""
{_IMPACT_CTES}
SELECT pub_year, (row_number() OVER (PARTITION BY pub_year ORDER BY round(score, 6) DESC, id))::INT AS year_place, id,
       score, title
FROM best JOIN (SELECT {NUMERIC_ID} AS id, min(title) AS title FROM articles GROUP BY ALL) USING (id)
QUALIFY year_place <= 20
"""

INFLUENCE_BEYOND_CITATIONS = f"""
{_IMPACT_CTES}
SELECT *, rescaled_pr - rescaled_citations AS gap
FROM (
    SELECT id, publication_date, in_degree, (measured - rescaled_mean_pr) / nullif(rescaled_std_pr, 0) AS rescaled_pr,
           (in_degree - avg(in_degree) OVER frame) / nullif({stddev_sql("in_degree", "OVER frame")}, 0)
               AS rescaled_citations
    FROM framed WINDOW frame AS {WINDOW_FRAME}
)
WHERE round(gap, 6) > 1
"""

INFLUENCE_SOURCES = f"""
{_IMPACT_CTES},
gifts AS MATERIALIZED (
    SELECT target AS id, source, 0.5 * sum(influence_score / out_degree) AS gift
    FROM edges JOIN scores ON scores.id = source GROUP BY ALL
)
SELECT id, influence_score, sum(gift) / influence_score AS cited_share,
       first(source ORDER BY round(ln(2 * gift), 6) DESC, source) AS top_citer,
       max(gift) / sum(gift) AS top_citer_share, pow(sum(gift), 2) / sum(gift * gift) AS effective_citers
FROM gifts JOIN scores USING (id) GROUP BY id, influence_score
"""

LOG_SCORE_HISTOGRAM = f"""
{_IMPACT_CTES}
SELECT *, article_rows / sum(article_rows) OVER (PARTITION BY pub_year) AS share
FROM (
    SELECT year(publication_date)::INT AS pub_year, round(10 * log10(nn_rescaled_pr))::INT AS log_bin,
           count(*) AS article_rows
    FROM normalised GROUP BY ALL
)
"""

AGE_BIAS_PROFILE = f"""
{_IMPACT_CTES},
by_age AS (
    SELECT *, row_number() OVER (ORDER BY publication_date, id, rescaled_pr) - 1 AS age_place, count(*) OVER () AS total
    FROM normalised
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, age_place) AS place
    FROM (SELECT age_place, total, {_UNPIVOT_METRICS} FROM by_age)
)
SELECT metric, (40 * age_place // total)::INT AS age_group, count(*) AS group_rows,
       count(*) FILTER (place <= ceil(total / 100)) AS top_rows
FROM placed GROUP BY ALL
"""

MILESTONE_RECALL = f"""
{_IMPACT_CTES},
labelled AS (
    SELECT *, score AS rescaled_pr FROM best LEFT JOIN expert_labels ON pub_id = 'pub.' || id
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, id) AS place
    FROM (SELECT id, is_milestone, {_UNPIVOT_METRICS} FROM labelled)
)
SELECT metric, top_percent, selected, count(*) FILTER (is_milestone) AS milestones,
       count(*) FILTER (is_milestone AND place <= selected) AS found, found / nullif(milestones, 0) AS recall
FROM (
    SELECT *, unnest(['in_degree', 'influence_score', 'rescaled_pr']) AS metric,
           ceil(total * top_percent / 100)::BIGINT AS selected
    FROM (SELECT count(*) AS total, unnest([1, 5, 10]) AS top_percent FROM best)
) LEFT JOIN placed USING (metric)
GROUP BY metric, top_percent, selected
"""


def _average_rank_sql(value_expr: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY pub_year, {value_expr})"
    return f"rank() OVER (PARTITION BY pub_year ORDER BY {value_expr}) + ({tie_count} - 1) / 2"


METRIC_AGREEMENT = f"""
{_IMPACT_CTES}
SELECT pub_year, count(*) AS article_rows, nullif(corr(by_citations, by_influence), 'nan'::DOUBLE) AS raw_correlation,
       nullif(corr(by_citations, by_score), 'nan'::DOUBLE) AS adjusted_correlation
FROM (
    SELECT pub_year, {_average_rank_sql("in_degree")} AS by_citations,
           {_average_rank_sql("round(influence_score, 12)")} AS by_influence,
           {_average_rank_sql("round(rescaled_pr, 6)")} AS by_score
    FROM (SELECT *, year(publication_date)::INT AS pub_year FROM normalised)
)
GROUP BY pub_year
"""

FUNDER_PORTFOLIO_IMPACT = f"""
{_STANDINGS_CTES}
SELECT funder_id, funder_name, count(pub_id) AS outputs, count(id) AS scored_outputs, avg(score) AS mean_score,
       median(score) AS median_score, avg((percentile > 0.9)::INT) AS top_tenth_share
FROM funders LEFT JOIN (SELECT DISTINCT funder_id, pub_id FROM grant_outputs) USING (funder_id)
LEFT JOIN standings ON pub_id = 'pub.' || id
GROUP BY ALL
"""

GRANT_IMPACT = f"""
{_STANDINGS_CTES}
SELECT grant_id, count(pub_id) AS outputs, count(id) AS scored_outputs, avg(percentile) AS mean_percentile,
       first(id ORDER BY place NULLS LAST, id) AS best_id, first(score ORDER BY place NULLS LAST, id) AS best_score
FROM (SELECT DISTINCT grant_id, pub_id FROM grant_outputs) LEFT JOIN standings ON pub_id = 'pub.' || id
GROUP BY grant_id
"""

JOURNAL_IMPACT = f"""
{_IMPACT_CTES}, {JOURNALS_CTE}
SELECT journal_id, pub_year, count(*) AS articles, avg(in_degree) AS mean_citations, avg(score) AS mean_score,
       count(*) FILTER (round(score, 6) > 0) AS above_peers
FROM best JOIN journals USING (id) GROUP BY ALL
"""

FUNDED_VERSUS_UNFUNDED = f"""
{_IMPACT_CTES}, {JOURNALS_CTE},
placed AS MATERIALIZED (SELECT 'pub.' || id AS pub_id, journal_id, pub_year, score FROM best JOIN journals USING (id)),
compared AS (
    SELECT own.pub_id, own.score, avg(other.score) AS control,
           avg((sign(round(own.score, 6) - round(other.score, 6)) + 1) / 2) AS wins
    FROM placed own JOIN (FROM placed ANTI JOIN grant_outputs USING (pub_id)) other USING (journal_id, pub_year)
    GROUP BY ALL
)
SELECT funder_id, count(score) AS matched_outputs, avg(score) AS mean_score, avg(control) AS control_score,
       avg(wins) AS win_share
FROM funders LEFT JOIN (SELECT DISTINCT funder_id, pub_id FROM grant_outputs) USING (funder_id)
LEFT JOIN compared USING (pub_id)
GROUP BY funder_id
"""
