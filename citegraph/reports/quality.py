"""Data quality reports on why records and citations are dropped before scoring and how to recover them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit

from citegraph.functions.columns import aliased_exprs
from citegraph.functions.dates import (
    PERIOD_FORMATS,
    count_date_parts,
    impute_date,
    floor_date,
    period_label,
)
from citegraph.functions.ids import normalize_id, try_parse_numeric_id
from citegraph.operators.joins import lookup_join
from citegraph.operators.normalise import with_peer_baselines
from citegraph.operators.prepare import (
    DEFAULT_TYPE,
    select_citation_columns,
    join_citation_endpoints,
    select_publication_columns,
    select_articles,
)
from citegraph.operators.rolling import (
    FRAME_END_OUT_OF_BOUNDS,
    FRAME_START_OUT_OF_BOUNDS,
)
from citegraph.runtime.checkpoints import materialise


def citation_drop_reasons(publications: DataFrame, citations: DataFrame) -> DataFrame:
    """Count all raw citations by ``shard`` and ``outcome``: kept, or the first matching drop reason."""
    records = select_publication_columns(
        publications, keep=["publication_type"]
    ).select(
        "pub_id",
        expr(f"publication_type <=> '{DEFAULT_TYPE}' AS is_article"),
        floor_date("date_text").alias("floor_date"),
    )
    works = records.groupBy("pub_id").agg(
        *aliased_exprs(
            is_article="any(is_article)",
            earliest="min(floor_date) FILTER (WHERE is_article)",
            latest="max(floor_date) FILTER (WHERE is_article)",
        )
    )
    joined = join_citation_endpoints(
        select_citation_columns(citations, keep=["shard"]), works, "left"
    )
    outcome_sql = """CASE
        WHEN citing_id IS NULL OR cited_id IS NULL THEN 'null_id'
        WHEN source_is_article IS NULL OR target_is_article IS NULL THEN 'unknown_id'
        WHEN NOT (source_is_article AND target_is_article) THEN 'other_type'
        WHEN source_latest IS NULL OR target_earliest IS NULL THEN 'no_date'
        WHEN target_earliest < source_latest THEN 'kept'
        WHEN citing_id = cited_id THEN 'self'
        WHEN target_earliest = source_latest THEN 'same_date'
        ELSE 'forward' END"""
    counts = joined.groupBy("shard", *aliased_exprs(outcome=outcome_sql)).agg(
        *aliased_exprs(citation_rows="count(1)")
    )
    return counts.selectExpr(
        "*", "citation_rows / sum(citation_rows) OVER (PARTITION BY shard) AS share"
    )


def score_coverage(articles: DataFrame, ranked: DataFrame) -> DataFrame:
    """Label each raw article id with an ``outcome``: scored, or the reason it is missing from the normalised output."""
    imputed = articles.withColumn("filled", impute_date("date_text", "pub_id"))
    works = (
        imputed.groupBy("pub_id")
        .agg(*aliased_exprs(has_date="count(filled) > 0"))
        .withColumn("id", try_parse_numeric_id("pub_id"))
    )
    influence_scores = ranked.select("id", "publication_date", "influence_score")
    baselines = with_peer_baselines(influence_scores, {"peer": "influence_score"}).rows
    coverage_flags = baselines.groupBy("id").agg(
        *aliased_exprs(
            scored="count(peer_z) > 0",
            too_old=f"any({FRAME_START_OUT_OF_BOUNDS})",
            too_new=f"any({FRAME_END_OUT_OF_BOUNDS})",
        )
    )
    return works.join(coverage_flags, "id", "left").selectExpr(
        "pub_id",
        """CASE WHEN NOT has_date THEN 'no_date'
                WHEN scored IS NULL THEN 'no_edges'
                WHEN scored THEN 'scored'
                WHEN too_old THEN 'too_old'
                WHEN too_new THEN 'too_new'
                ELSE 'flat_frame' END AS outcome""",
    )


def date_precision_by_year(publications: DataFrame) -> DataFrame:
    """Count articles by date precision per floor-date year, with the peak daily count before and after imputation."""
    dates = select_articles(publications).select(
        "floor_date",
        impute_date("date_text", "pub_id").alias("filled"),
        count_date_parts("date_text").alias("parts"),
    )
    date_counts = dates.groupBy("floor_date", "filled", "parts").count()
    # Each record is counted twice: once under its floor date and once under its imputed date.
    unpivoted = date_counts.selectExpr(
        "year(floor_date) AS pub_year",
        "IF(filled IS NULL, 0, parts) AS usable_parts",
        "count",
        "stack(2, true, floor_date, false, filled) AS (is_floor, day)",
    )
    precisions = {"unusable": 0, "year_only": 1, "month_only": 2, "full_date": 3}
    daily_counts = unpivoted.groupBy("pub_year", "is_floor", "day").agg(
        *aliased_exprs(
            article_rows="sum(count)",
            **{
                name: f"sum(IF(usable_parts = {part_count}, count, 0))"
                for name, part_count in precisions.items()
            },
        )
    )
    return daily_counts.groupBy("pub_year").agg(
        *aliased_exprs(
            **{
                name: f"sum(IF(is_floor, {name}, 0))"
                for name in ("article_rows", *precisions)
            },
            floor_peak="max(IF(is_floor AND day IS NOT NULL, article_rows, 0))",
            filled_peak="max(IF(NOT is_floor AND day IS NOT NULL, article_rows, 0))",
        )
    )


def conflicting_records(publications: DataFrame, citations: DataFrame) -> DataFrame:
    """Report duplicate article ids, whether their dates conflict, and how many citation rows they would fan out."""
    record_stats = (
        select_articles(publications)
        .groupBy("pub_id")
        .agg(
            *aliased_exprs(
                record_count="count(1)",
                earliest_floor="min(floor_date)",
                latest_floor="max(floor_date)",
            )
        )
    )
    duplicates = materialise(record_stats.where("record_count > 1"))
    endpoints = select_citation_columns(citations).selectExpr(
        "posexplode(array(citing_id, cited_id)) AS (side, pub_id)"
    )
    citation_counts = (
        lookup_join(endpoints, duplicates.select("pub_id"), "pub_id", "semi")
        .groupBy("pub_id")
        .agg(*aliased_exprs(citing="count_if(side = 0)", cited="count_if(side = 1)"))
    )
    return duplicates.frame.join(citation_counts, "pub_id", "left").selectExpr(
        *duplicates.frame.columns,
        "coalesce(earliest_floor != latest_floor, false) AS dates_conflict",
        "coalesce(citing, 0) AS citing_rows",
        "coalesce(cited, 0) AS cited_rows",
    )


def unresolved_references(
    publications: DataFrame, citations: DataFrame, backfile: DataFrame
) -> DataFrame:
    """Report cited ids with no matching publication and the ``remedy`` for each: backfile, respell or none."""
    known_ids = materialise(publications.select("id").distinct())
    unmatched = lookup_join(
        select_citation_columns(citations).where("cited_id IS NOT NULL"),
        known_ids.select("id AS cited_id"),
        "cited_id",
        "anti",
    )
    unmatched_counts = unmatched.groupBy("cited_id").agg(
        *aliased_exprs(
            citation_rows="count(1)", citing_works="count(DISTINCT citing_id)"
        )
    )
    backfile_ids = backfile.selectExpr(
        "id AS cited_id", "true AS in_backfile"
    ).distinct()
    candidates = unmatched_counts.join(backfile_ids, "cited_id", "left").withColumn(
        "respelled", normalize_id("cited_id")
    )
    joined = lookup_join(
        candidates,
        known_ids.select("id AS respelled", "true AS respelling_found"),
        "respelled",
        "left",
    )
    return joined.selectExpr(
        *unmatched_counts.columns,
        "CASE WHEN in_backfile THEN 'backfile' WHEN respelling_found THEN 'respell' ELSE 'none' END AS remedy",
        "CASE WHEN in_backfile THEN cited_id WHEN respelling_found THEN respelled END AS matched_id",
    )


def window_sizes(df: DataFrame, date_column: str = "publication_date") -> DataFrame:
    """Compute the window size and the date range with a full window frame for each calendar granularity.

    The window functions run over daily counts, so their cost does not depend on the number of works.
    """
    daily_counts = (
        df.groupBy(col(date_column).alias("day")).count().where("day IS NOT NULL")
    )
    period_labels = create_map(
        *(
            part
            for period in PERIOD_FORMATS
            for part in (lit(period), period_label("day", period))
        )
    )
    labelled = daily_counts.select(
        "day", "count", explode(period_labels).alias("aggregation", "period")
    )

    aggregation_window = Window.partitionBy("aggregation")
    period_counts = labelled.withColumn(
        "period_rows", F.sum("count").over(Window.partitionBy("aggregation", "period"))
    )
    cumulative_counts = period_counts.withColumns(
        {
            "rows_so_far": F.sum("count").over(aggregation_window.orderBy("day")),
            "total_rows": F.sum("count").over(aggregation_window),
            "window_size": F.max("period_rows").over(aggregation_window),
        }
    )
    summary = cumulative_counts.groupBy("aggregation", "total_rows", "window_size").agg(
        *aliased_exprs(
            period_count="count(DISTINCT period)",
            busiest_period="min(period) FILTER (WHERE period_rows = window_size)",
            first_scored_date="min(day) FILTER (WHERE rows_so_far > window_size DIV 2)",
            last_scored_date="min(day) FILTER (WHERE rows_so_far >= total_rows - (window_size - 1) DIV 2)",
        )
    )
    return summary.select(
        "aggregation",
        "total_rows",
        "period_count",
        "window_size",
        "busiest_period",
        "first_scored_date",
        "last_scored_date",
    )
