"""DuckDB SQL equivalents of the queries in `citegraph.queries.runs`."""

from citegraph.queries.stages_sql import build_graph_ctes, build_impact_ctes

_RAW_COLUMNS = "id, influence_score, in_degree, out_degree, publication_date"
CLEAN_OUTPUT_SELECT = (
    f"SELECT {_RAW_COLUMNS}, rescaled_pr, nn_rescaled_pr FROM normalised"
)

PREPARE_GRAPH = f"{build_graph_ctes()} SELECT source, target FROM edges"

PREPARE_PUBLICATIONS = (
    f"{build_graph_ctes()} SELECT id, publication_date, _min_date FROM dated"
)

IMPACT_RAW = f"{build_impact_ctes()} SELECT {_RAW_COLUMNS}, _min_date FROM ranked"

IMPACT_NORMALISED = f"{build_impact_ctes()} {CLEAN_OUTPUT_SELECT}"

IMPACT_MONTHLY_FULL = f"""
{build_impact_ctes(period="month")}
SELECT {_RAW_COLUMNS}, _min_date, strftime(publication_date, '%Y-%m') AS month,
       rescaled_pr, rescaled_mean_pr, rescaled_std_pr, nn_rescaled_pr
FROM normalised
"""

IMPACT_RESUMED = f"{build_impact_ctes(damping='0.85')} {CLEAN_OUTPUT_SELECT}"

IMPACT_AS_OF = (
    build_impact_ctes(condition="floor_date < DATE '2015-07-01'") + CLEAN_OUTPUT_SELECT
)

IMPACT_CITING_ONLY = (
    build_impact_ctes(rows="(FROM ranked WHERE out_degree > 0)") + CLEAN_OUTPUT_SELECT
)

CITATION_COUNTS_NORMALISED = (
    build_impact_ctes(field="in_degree", period="year") + CLEAN_OUTPUT_SELECT
)

_FIRST_SHARD = {
    "source": "(FROM publications WHERE shard = 0)",
    "citations": "(FROM citations WHERE shard = 0)",
}

IMPACT_TRIAL_RUN = build_impact_ctes(**_FIRST_SHARD) + CLEAN_OUTPUT_SELECT

ALL_RECORDS = """(
    SELECT id, publication_date, publication_type, indexed_at FROM publications
    UNION ALL
    SELECT id, publication_date::VARCHAR, publication_type, indexed_at FROM publications_backfile
)"""

IMPACT_DRIFTING_SHARDS = build_impact_ctes(source=ALL_RECORDS) + CLEAN_OUTPUT_SELECT
