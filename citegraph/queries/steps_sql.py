"""DuckDB SQL equivalents of the queries in `citegraph.queries.steps`."""

from citegraph.queries import runs_sql
from citegraph.queries.edge_lists_sql import ACYCLICITY_SELECT, CYCLE_DETECTION_CTES
from citegraph.queries.loading_sql import FIELDS_AS_TEXT
from citegraph.queries.measures_sql import MEASURES_SUBQUERY, QUARTER
from citegraph.queries.stages_sql import (
    NUMERIC_ID,
    build_graph_ctes,
    build_impact_ctes,
    build_normalisation_ctes,
    ranking,
)

_GRAPH_CTES = build_graph_ctes()
_ATTENTION_CTES = f"WITH {build_normalisation_ctes(MEASURES_SUBQUERY, 'attention')}"
_DATED_MEASURES = "FROM attention_scores WHERE publication_date IS NOT NULL"

SCAN_GLOB = "SELECT pub_id, cited_id, shard, indexed_at FROM citations"

UNION_SHARDS = (
    f"SELECT id AS pub_id, publication_date AS date_text FROM {runs_sql.ALL_RECORDS}"
)

ARRAY_TO_TEXT = f"SELECT id, {FIELDS_AS_TEXT} AS research_fields FROM publications"

STRUCT_TO_JSON = (
    "SELECT id, to_json(issue_info)::VARCHAR AS issue_info FROM publications"
)

SCALARS_TO_TEXT = """
SELECT COLUMNS(*)::VARCHAR FROM (SELECT id, journal_id, author_count, open_access, indexed_at FROM publications)
"""

FILTER_TYPE = "SELECT id, publication_date, publication_type FROM publications WHERE publication_type = 'article'"

PROJECT_PUBLICATIONS = (
    "SELECT id AS pub_id, publication_date AS date_text FROM publications"
)

PROJECT_EDGES = "SELECT pub_id AS citing_id, cited_id FROM citations"

FLOOR_PARTIAL_DATE = f"{_GRAPH_CTES} SELECT pub_id, date_text, floor_date FROM articles"

DATE_CUTOFF = f"{FLOOR_PARTIAL_DATE} WHERE floor_date < DATE '2015-07-01'"

IMPUTE_PARTIAL_DATE = f"{_GRAPH_CTES} SELECT pub_id, date_text, completed FROM articles"

PARSE_DATES = f"{_GRAPH_CTES} SELECT pub_id, filled_date AS publication_date FROM articles WHERE filled_date IS NOT NULL"

NUMERIC_IDS = f"{_GRAPH_CTES} SELECT pub_id, {NUMERIC_ID} AS id FROM articles WHERE filled_date IS NOT NULL"

ATTACH_ENDPOINT_DATES = f"""
{_GRAPH_CTES}
SELECT pub_id AS citing_id, cited_id, source_date, target_date FROM matched
WHERE source_date IS NOT NULL AND target_date IS NOT NULL
"""

PRUNE_IMPOSSIBLE_EDGES = (
    f"{_GRAPH_CTES} SELECT source, target, source_date, target_date FROM edges"
)

SAVE_PREPARED = runs_sql.PREPARE_PUBLICATIONS

RESUME_PREPARED = runs_sql.PREPARE_GRAPH

VERTICES = (
    f"{_GRAPH_CTES} SELECT source AS id FROM edges UNION SELECT target FROM edges"
)

IN_DEGREE = f"{_GRAPH_CTES} SELECT id, in_degree FROM vertices"

OUT_DEGREE = f"{_GRAPH_CTES} SELECT id, out_degree FROM vertices"

IS_DAG = (
    build_graph_ctes(variant="'articles'")
    + f", {CYCLE_DETECTION_CTES} {ACYCLICITY_SELECT}"
)

PAGERANK = f"{_GRAPH_CTES}, {ranking()} SELECT id, influence_score, in_degree, out_degree FROM scores"

ATTACH_PUBLICATIONS = runs_sql.IMPACT_RAW

FILTER_OUT_DEGREE = (
    "SELECT id, publication_date, out_degree FROM attention_scores WHERE out_degree > 0"
)

MONTH_LABEL = f"SELECT id, publication_date, strftime(publication_date, '%Y-%m') AS month {_DATED_MEASURES}"

QUARTER_LABEL = f"SELECT id, publication_date, {QUARTER} AS quarter {_DATED_MEASURES}"

YEAR_OR_CUSTOM_PERIOD = f"""
SELECT id, publication_date, minimum_valid, strftime(publication_date, '%Y') AS year {_DATED_MEASURES}
"""

WINDOW_SIZE = f"{_ATTENTION_CTES} SELECT coalesce(max(w), 0) AS window_size FROM series"

DATE_ORDER = f"{_ATTENTION_CTES} SELECT id, publication_date, i AS position FROM series"

ROLLING_MEAN = f"{_ATTENTION_CTES} SELECT id, rescaled_mean_pr FROM framed"

ROLLING_STD = f"{_ATTENTION_CTES} SELECT id, rescaled_std_pr FROM framed"

ROLLING_ZSCORE = f"{_ATTENTION_CTES} SELECT id, rescaled_pr FROM normalised"

MIN_MAX_SCALE = (
    f"{_ATTENTION_CTES} SELECT id, rescaled_pr, nn_rescaled_pr FROM normalised"
)

CLEAN_OUTPUT = runs_sql.IMPACT_NORMALISED

WRITE_RESULTS = f"""
{build_impact_ctes()}
SELECT id, influence_score, in_degree, out_degree, publication_date, _min_date, {QUARTER} AS quarter,
       rescaled_pr, rescaled_mean_pr, rescaled_std_pr, nn_rescaled_pr
FROM normalised
"""
