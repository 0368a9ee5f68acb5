"""Citation counts by work and by citation lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs

TWO_YEARS_IN_DAYS = 730
FIVE_YEARS_IN_DAYS = 1826


def citation_degrees(edges: DataFrame) -> DataFrame:
    """Compute each vertex's in-degree and out-degree, both with and without duplicate edges."""
    edge_counts = edges.groupBy("source", "target").count()
    endpoints = edge_counts.selectExpr(
        "count", "posexplode(array(source, target)) AS (side, id)"
    )
    return endpoints.groupBy("id").agg(
        *aliased_exprs(
            in_degree="sum(IF(side = 1, count, 0))",
            out_degree="sum(IF(side = 0, count, 0))",
            distinct_citing="count_if(side = 1)",
            distinct_cited="count_if(side = 0)",
        )
    )


def citation_lag_profile(dated_edges: DataFrame) -> DataFrame:
    """Compute citation counts and their cumulative share by ``lag_years`` for each ``cited_year``."""
    group_keys = aliased_exprs(
        cited_year="year(target_date)",
        lag_years="year(source_date) - year(target_date)",
    )
    lag_counts = dated_edges.groupBy(*group_keys).agg(
        *aliased_exprs(edge_count="count(1)", cited_articles="count(DISTINCT target)")
    )
    return lag_counts.selectExpr(
        "*",
        """sum(edge_count) OVER (PARTITION BY cited_year ORDER BY lag_years)
           / sum(edge_count) OVER (PARTITION BY cited_year) AS cumulative_share""",
    )


def early_citations(dated_edges: DataFrame) -> DataFrame:
    """Compute each cited work's total, two-year and five-year citation counts, and days to first citation."""
    lags = dated_edges.selectExpr(
        "target AS id", "datediff(source_date, target_date) AS days"
    )
    return lags.groupBy("id").agg(
        *aliased_exprs(
            in_degree="count(1)",
            within_2_years=f"count_if(days <= {TWO_YEARS_IN_DAYS})",
            within_5_years=f"count_if(days <= {FIVE_YEARS_IN_DAYS})",
            days_to_first="min(days)",
        )
    )
