"""Single-pass approximate aggregates for profiling large extracts. Tasks shuffle small sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from citegraph.functions.columns import aliased_exprs, quote_identifier
from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import materialise
from citegraph.runtime.session import override_session_settings

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2 ** 13 HyperLogLog registers give a relative standard error of 1.2% in about 4 kB.
AUDIENCE_SKETCH_BITS = 13
SKETCHES_IN_MEMORY = 16_384

# Merge frequency sketches in two stages so that no single task receives every partition's sketch.
MERGE_GROUPS = 512


def estimate_score_thresholds(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    date_col: str = "publication_date",
) -> DataFrame:
    """Compute approximate percentiles of ``value_col`` per year and ``percent_level``, ignoring non-finite values."""
    value_sql = quote_identifier(value_col)
    valid_df = df.where(
        f"{quote_identifier(date_col)} IS NOT NULL AND abs({value_sql}) < double('inf')"
    )
    levels = ", ".join(f"{percent:d}" for percent in percents)
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    yearly_stats = valid_df.groupBy(
        *aliased_exprs(pub_year=f"year({quote_identifier(date_col)})")
    ).agg(
        *aliased_exprs(
            value_count="count(1)",
            thresholds=f"percentile_approx({value_sql}, array({fractions}), {QUANTILE_ACCURACY})",
        )
    )
    exploded_df = yearly_stats.selectExpr(
        "*", f"posexplode(array({levels})) AS (slot, percent_level)"
    )
    return exploded_df.selectExpr(
        "pub_year", "percent_level", "value_count", "thresholds[slot] AS threshold"
    )


def estimate_journal_audience(
    publications: DataFrame, citations: DataFrame
) -> DataFrame:
    """Estimate distinct ``citing_works`` per journal from raw ids, without filtering by publication type or date."""
    journal_lookup = (
        publications.selectExpr("id AS cited_id", "journal_id").dropna().distinct()
    )
    journal_citations = lookup_join(
        citations.select("pub_id", "cited_id").dropna(), journal_lookup, "cited_id"
    )
    # Hash ids first so that an empty id is counted; the HLL sketch ignores empty strings.
    distinct_count_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(pub_id), {AUDIENCE_SKETCH_BITS}))"
    )
    with override_session_settings(
        citations.sparkSession,
        {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": SKETCHES_IN_MEMORY
        },
    ):
        return materialise(
            journal_citations.groupBy("journal_id").agg(
                *aliased_exprs(citing_works=distinct_count_sql)
            )
        ).frame


def estimate_most_cited(citations: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the raw ids that receive at least ``share`` of all citations, with estimated ``citation_rows``.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count, regardless of row order.
    The sketch is sized for an error of ``share / 4``, so ids below ``share / 2`` are never returned.
    """
    num_counters = math.ceil(4 * 3.5 / share)
    share_threshold = 0.75 * share
    cited_ids = citations.where("cited_id IS NOT NULL").selectExpr(
        "cited_id", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"
    )
    sketches = cited_ids.groupBy("merge_group").agg(
        *aliased_exprs(
            sketch=f"approx_top_k_accumulate(cited_id, {num_counters})", rows="count(1)"
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch, which Spark cannot build.
    merged_sketch = sketches.groupBy(*aliased_exprs(whole="true")).agg(
        *aliased_exprs(
            sketch=f"approx_top_k_combine(sketch, {num_counters})", rows="sum(rows)"
        )
    )
    frequent_items = merged_sketch.selectExpr(
        "rows", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
    )
    return frequent_items.where(f"count >= {share_threshold}D * rows").selectExpr(
        "item AS cited_id", "count AS citation_rows"
    )
