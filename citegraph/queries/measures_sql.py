"""DuckDB reference SQL for the queries in `citegraph.queries.measures`."""

from citegraph.queries.stages_sql import build_normalisation_ctes

MEASURES_SUBQUERY = "(SELECT *, 0 AS variant FROM attention_scores)"
QUARTER = "strftime(publication_date, '%Y') || '-' || quarter(publication_date)"

_RESULT_COLUMNS = "rescaled_pr, rescaled_mean_pr, rescaled_std_pr, nn_rescaled_pr"

NORMALISE_METRIC = f"""
WITH {build_normalisation_ctes(MEASURES_SUBQUERY, "attention")}
SELECT id, publication_date, attention, {QUARTER} AS quarter, {_RESULT_COLUMNS} FROM normalised
"""

NORMALISE_CUSTOM_PERIOD = f"""
WITH {build_normalisation_ctes(f"(FROM {MEASURES_SUBQUERY} WHERE out_degree > 0)", "attention", period="minimum_valid")}
SELECT id, publication_date, out_degree, attention, minimum_valid, {_RESULT_COLUMNS} FROM normalised
"""

ROLLING_BASELINE = f"""
WITH {build_normalisation_ctes(MEASURES_SUBQUERY, "usage_share", period="year(publication_date)")}
SELECT id, publication_date, i AS row_position, rescaled_mean_pr, rescaled_std_pr FROM framed
"""

DATED_TABLE_AS_OF = f"""
WITH {build_normalisation_ctes(f"(FROM {MEASURES_SUBQUERY} WHERE publication_date < DATE '2015-07-01')", "attention")}
SELECT id, publication_date, attention, w AS window_size, rescaled_pr, nn_rescaled_pr FROM normalised
"""
