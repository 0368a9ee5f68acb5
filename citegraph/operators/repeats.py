"""Deduplicate the inputs to one record per work and one citation per id pair."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citegraph.errors import IdCollisionError
from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.functions.dates import impute_date
from citegraph.functions.ids import format_raw_id, try_parse_numeric_id
from citegraph.operators.prepare import select_articles
from citegraph.runtime.checkpoints import materialise
from citegraph.runtime.session import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeduplicationResult:
    """The deduplicated inputs and the number of rows dropped from each."""

    publications: DataFrame
    citations: DataFrame
    dropped_publications: int
    dropped_citations: int


def deduplicate(publications: DataFrame, citations: DataFrame) -> DeduplicationResult:
    """Deduplicate citations by raw id pair and keep the most recently indexed publication per raw id.

    Ties are broken by the greatest date string, then the greatest type; nulls sort lowest.
    """
    sort_cols = ["indexed_at", "publication_date", "publication_type"]
    require_columns(publications, ["id", *sort_cols], "publications")
    require_columns(citations, ["pub_id", "cited_id"], "citations")
    latest_records = publications.groupBy("id").agg(
        *aliased_exprs(kept=f"max(struct({', '.join(sort_cols)}))", count="count(1)")
    )
    duplicate_count_sql = "coalesce(sum(count - 1), 0)"
    unique_works, unique_pairs = run_concurrently(
        publications.sparkSession,
        [
            lambda: materialise(
                latest_records.select("id", "kept.*", "count"),
                dropped=duplicate_count_sql,
            ),
            lambda: materialise(
                citations.groupBy("pub_id", "cited_id").count(),
                dropped=duplicate_count_sql,
            ),
        ],
    )
    result = DeduplicationResult(
        unique_works.frame.drop("count"),
        unique_pairs.frame.drop("count"),
        unique_works.totals["dropped"],
        unique_pairs.totals["dropped"],
    )
    logger.info(
        "dropped %d repeated publications and %d repeated citations",
        result.dropped_publications,
        result.dropped_citations,
    )
    return result


def require_unique_numeric_ids(publications: DataFrame) -> None:
    """Raise `IdCollisionError` if two dated articles, such as ``pub.7`` and ``pub.007``, map to the same vertex id."""
    articles = select_articles(publications).withColumns(
        {
            "id": try_parse_numeric_id("pub_id"),
            "filled": impute_date("date_text", "pub_id"),
        }
    )
    valid_articles = articles.where(
        "id IS NOT NULL AND coalesce(floor_date, filled) IS NOT NULL"
    )
    non_canonical_ids = valid_articles.where(
        format_raw_id("id") != valid_articles.pub_id
    ).select("id")
    raw_id_bounds = (
        valid_articles.join(non_canonical_ids, "id", "semi")
        .groupBy("id")
        .agg(*aliased_exprs(one="min(pub_id)", other="max(pub_id)"))
    )
    collision = raw_id_bounds.where("one != other").first()
    if collision is not None:
        raise IdCollisionError(
            f"{collision.one!r} and {collision.other!r} both stand for {collision.id}"
        )
