"""DuckDB common table expressions (CTEs) for the impact pipeline stages, shared by the other SQL modules.

Every stage has a ``variant`` column so that one statement can cover multiple graphs or runs.
"""

from __future__ import annotations

NUMERIC_ID = r"regexp_replace(pub_id, '^pub\.', '')::BIGINT"
WINDOW_FRAME = "(PARTITION BY variant ORDER BY i ROWS BETWEEN w // 2 PRECEDING AND (w - 1) // 2 FOLLOWING)"


def records(source: str = "publications", seed: str = "42") -> str:
    """Build the ``records`` CTE: ``source`` with ``pub_id``, ``date_text``, ``floor_date`` and ``filled_date``."""
    return f"""
    spelled AS (
        SELECT * RENAME (id AS pub_id, publication_date AS date_text) FROM {source}
    ),
    records AS MATERIALIZED (
        SELECT *,
               ('0x' || md5({seed} || ':' || pub_id)[1:8])::BIGINT AS draw,
               date_text[1:4] || '-' || IF(length(date_text) >= 7, date_text[6:7], '01')
                              || '-' || IF(length(date_text) >= 10, date_text[9:10], '01') AS floor_text,
               IF(regexp_full_match(floor_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'),
                  try_cast(floor_text AS DATE), NULL) AS floor_date,
               len(string_split(date_text, '-')) AS parts,
               date_text || IF(parts = 1, printf('-%02d', 1 + draw // 28 % 12), '')
                         || IF(parts <= 2, printf('-%02d', 1 + draw % 28), '') AS completed,
               IF(regexp_full_match(completed, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'),
                  try_cast(completed AS DATE), NULL) AS filled_date
        FROM spelled
    )"""


def build_graph_ctes(
    *,
    source: str = "publications",
    citations: str = "citations",
    publication_type: str = "article",
    condition: str = "true",
    variant: str = "0",
    seed: str = "42",
) -> str:
    """Build a WITH clause with `records`, ``articles``, ``edges``, ``dated`` (prepared publications) and ``vertices``."""
    return f"""
    WITH RECURSIVE {records(source, seed)},
    articles AS MATERIALIZED (
        SELECT *, {variant} AS variant FROM records WHERE publication_type = '{publication_type}' AND {condition}
    ),
    from_articles AS MATERIALIZED (
        SELECT variant, pub_id, cited_id, floor_date AS source_date, c.indexed_at AS cited_at, a.indexed_at AS source_at
        FROM {citations} c JOIN articles a USING (pub_id)
    ),
    matched AS MATERIALIZED (
        SELECT c.*, a.floor_date AS target_date, a.indexed_at AS target_at
        FROM from_articles c JOIN articles a ON a.variant = c.variant AND a.pub_id = c.cited_id
    ),
    edges AS MATERIALIZED (
        SELECT *, {NUMERIC_ID} AS source, {NUMERIC_ID.replace("pub_id", "cited_id")} AS target
        FROM matched WHERE target_date < source_date
    ),
    dated AS (
        SELECT variant, {NUMERIC_ID} AS id, filled_date AS publication_date, floor_date AS _min_date
        FROM articles WHERE filled_date IS NOT NULL
    ),
    {degrees()}"""


def degrees(edges: str = "edges", cte_name: str = "vertices") -> str:
    """Build a CTE with the in-degree and out-degree of each vertex in ``edges``."""
    return f"""
    {cte_name} AS MATERIALIZED (
        SELECT variant, id, sum(incoming)::BIGINT AS in_degree, sum(1 - incoming)::BIGINT AS out_degree
        FROM (SELECT variant, source AS id, 0 AS incoming FROM {edges} UNION ALL SELECT variant, target, 1 FROM {edges})
        GROUP BY ALL
    )"""


def ranking(
    damping: str = "0.5",
    weights: str | None = None,
    edges: str = "edges",
    vertices: str = "vertices",
) -> str:
    """Build the ``scores`` CTE: converged PageRank as a damped sum over all paths from ``weights`` (variant, id, weight)."""
    weights = weights or f"SELECT variant, id, 1 AS weight FROM {vertices}"
    return f"""
    paths AS (
        SELECT variant, id, weight::DOUBLE AS mass, 0 AS steps FROM ({weights})
        UNION ALL
        SELECT variant, target, sum(mass / out_degree) * ({damping})::DOUBLE, steps + 1
        FROM paths JOIN {vertices} USING (variant, id)
        JOIN (SELECT variant, source AS id, target FROM {edges}) USING (variant, id)
        WHERE pow({damping}, steps) > 1e-16
        GROUP BY variant, target, steps
    ),
    scores AS MATERIALIZED (
        SELECT variant, id, coalesce(mass, 0) / sum(mass) OVER (PARTITION BY variant) AS influence_score, in_degree,
               out_degree
        FROM {vertices} LEFT JOIN (SELECT variant, id, sum(mass) AS mass FROM paths GROUP BY ALL) USING (variant, id)
        QUALIFY sum(mass) OVER (PARTITION BY variant) > 0
    )"""


def build_normalisation_ctes(
    rows: str,
    field: str,
    period: str = "date_trunc('quarter', publication_date)",
    tiebreaker: str = "id",
) -> str:
    """Build the ``framed`` (dated ``rows`` with rolling statistics) and ``normalised`` (scored rows only) CTEs."""
    return f"""
    in_periods AS (
        SELECT *, count(*) OVER (PARTITION BY variant, {period}) AS period_rows,
               IF(isfinite({field}::DOUBLE), {field}::DOUBLE, NULL) AS measured
        FROM {rows} WHERE publication_date IS NOT NULL
    ),
    series AS MATERIALIZED (
        SELECT *, max(period_rows) OVER (PARTITION BY variant) AS w, count(*) OVER (PARTITION BY variant) AS n,
               row_number() OVER (PARTITION BY variant ORDER BY publication_date, {tiebreaker}) - 1 AS i
        FROM in_periods
    ),
    framed AS MATERIALIZED (
        SELECT *,
               IF(count(measured) OVER frame = w, avg(measured) OVER frame, NULL) AS rescaled_mean_pr,
               IF(count(measured) OVER frame = w AND w > 1, {stddev_sql("measured", "OVER frame")}, NULL)
                   AS rescaled_std_pr
        FROM series
        WINDOW frame AS {WINDOW_FRAME}
    ),
    adjusted AS (
        SELECT *, (measured - rescaled_mean_pr) / rescaled_std_pr AS rescaled_pr FROM framed WHERE rescaled_std_pr > 0
    ),
    normalised AS MATERIALIZED (
        SELECT *, 1e-13 + coalesce((rescaled_pr - min(rescaled_pr) OVER whole)
                                   / nullif(max(rescaled_pr) OVER whole - min(rescaled_pr) OVER whole, 0), 0)
                                       AS nn_rescaled_pr
        FROM adjusted
        WINDOW whole AS (PARTITION BY variant)
    )"""


def stddev_sql(value: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, yielding 0 when values differ only by rounding error."""
    is_constant = (
        f"max({value}) {over} - min({value}) {over} <= 1e-12 * max(abs({value})) {over}"
    )
    return f"IF({is_constant}, 0, stddev_samp({value}) {over})"


def build_impact_ctes(
    *,
    damping: str = "0.5",
    field: str = "influence_score",
    period: str = "quarter",
    rows: str = "ranked",
    **graph: str,
) -> str:
    """Build a WITH clause for all stages through ``ranked``, ``normalised`` and ``best`` (one row per variant and id)."""
    return f"""
    {build_graph_ctes(**graph)},
    {ranking(damping)},
    ranked AS MATERIALIZED (SELECT * FROM scores JOIN dated USING (variant, id)),
    {build_normalisation_ctes(rows, field, f"date_trunc('{period}', publication_date)", "id, _min_date NULLS FIRST")},
    best AS MATERIALIZED (
        SELECT variant, id, year(min(publication_date))::INT AS pub_year, max(rescaled_pr) AS score,
               max(influence_score) AS influence_score, max(in_degree) AS in_degree
        FROM normalised GROUP BY variant, id
    )"""
