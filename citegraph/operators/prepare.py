"""Clean a raw extract into dated publications and the chronologically valid citations between them.

This module does not deduplicate: a duplicate citation produces two edges, and an id with two records
doubles its incident edges. See `citegraph.operators.repeats` for deduplication.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from citegraph.functions.columns import quote_identifier, require_columns
from citegraph.functions.dates import DEFAULT_SEED, impute_date, floor_date, parse_day
from citegraph.functions.ids import (
    parse_numeric_id,
    pack_id,
    try_parse_numeric_id,
    unpack_id,
)
from citegraph.operators.joins import fits_broadcast, lookup_join, join_edge_endpoints
from citegraph.runtime.checkpoints import MaterialisedTable, materialise

DEFAULT_TYPE = "article"


@dataclass(frozen=True)
class ExtractColumns:
    """Names of the five source columns used to build the graph."""

    id: str = "id"
    date: str = "publication_date"
    type: str = "publication_type"
    citing: str = "pub_id"
    cited: str = "cited_id"


DEFAULT_COLUMNS = ExtractColumns()


@dataclass(frozen=True)
class Prepared:
    """The cleaned input tables for a ranking.

    ``edges`` has ``source`` (citing) and ``target`` (cited). ``publications`` has ``id``, the imputed
    ``publication_date`` and the floor date ``_min_date``. Freshly prepared data also includes the
    ``index`` from `build_article_index`.
    """

    edges: DataFrame
    publications: DataFrame
    index: MaterialisedTable | None = None

    @property
    def floor_dates(self) -> DataFrame:
        """``(id, date)`` rows of the works. Without the index, works whose date could not be imputed are omitted."""
        if self.index is None:
            return self.publications.selectExpr("id", "_min_date AS date")
        return self.index.frame.selectExpr("number AS id", "date")


def filter_by_type(
    publications: DataFrame,
    publication_type: str = DEFAULT_TYPE,
    columns: ExtractColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Keep records of the given type. The match is case- and whitespace-sensitive."""
    require_columns(publications, [columns.type], "publications")
    return publications.where(expr(quote_identifier(columns.type)) == publication_type)


def select_publication_columns(
    publications: DataFrame,
    columns: ExtractColumns = DEFAULT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``pub_id`` and ``date_text``, both cast to string, plus the ``keep`` columns."""
    require_columns(publications, [columns.id, columns.date, *keep], "publications")
    return publications.selectExpr(
        f"try_cast({quote_identifier(columns.id)} AS STRING) AS pub_id",
        f"try_cast({quote_identifier(columns.date)} AS STRING) AS date_text",
        *map(quote_identifier, keep),
    )


def select_citation_columns(
    citations: DataFrame,
    columns: ExtractColumns = DEFAULT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the raw ``citing_id`` and ``cited_id``, both cast to string, plus the ``keep`` columns."""
    require_columns(citations, [columns.citing, columns.cited, *keep], "citations")
    return citations.selectExpr(
        f"try_cast({quote_identifier(columns.citing)} AS STRING) AS citing_id",
        f"try_cast({quote_identifier(columns.cited)} AS STRING) AS cited_id",
        *map(quote_identifier, keep),
    )


def before_cutoff(
    df: DataFrame, cutoff: str | datetime.date, date_col: str = "publication_date"
) -> DataFrame:
    """Keep rows dated strictly before ``cutoff``, using ``_min_date`` if present and ``date_col`` otherwise."""
    filter_col = "_min_date" if "_min_date" in df.columns else date_col
    require_columns(df, [filter_col], "the table to cut")
    return df.where(f"{quote_identifier(filter_col)} < DATE '{parse_day(cutoff)}'")


def select_articles(
    publications: DataFrame,
    *,
    columns: ExtractColumns = DEFAULT_COLUMNS,
    publication_type: str = DEFAULT_TYPE,
    cutoff: str | datetime.date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the records in scope for a run, with ``pub_id``, ``date_text``, ``keep`` and ``floor_date``.

    If ``cutoff`` is set, only records with a floor date strictly before it are kept, giving a
    point-in-time snapshot of the literature.
    """
    records = select_publication_columns(
        filter_by_type(publications, publication_type, columns), columns, keep
    )
    articles = records.withColumn("floor_date", floor_date("date_text"))
    return (
        articles
        if cutoff is None
        else articles.where(f"floor_date < DATE '{parse_day(cutoff)}'")
    )


def build_article_index(
    articles: DataFrame, keep: Sequence[str] = ()
) -> MaterialisedTable:
    """Materialise a lookup table for citation endpoints, so that dates are parsed only once."""
    index = articles.select(
        "pub_id",
        try_parse_numeric_id("pub_id").alias("number"),
        expr("floor_date AS date"),
        *keep,
    )
    return materialise(index).where("date IS NOT NULL")


def join_citation_endpoints(
    citation_pairs: DataFrame, works: DataFrame | MaterialisedTable, how: str = "inner"
) -> DataFrame:
    """Join both raw ids of each citation to ``works`` on ``pub_id``, adding ``source_*`` and ``target_*``.

    If ``works`` is too large to broadcast, the ids are encoded with `pack_id` to reduce shuffle size.
    """
    works, endpoint_cols = materialise(works), ("citing_id", "cited_id")
    if fits_broadcast(works):
        return join_edge_endpoints(
            citation_pairs, works, how, key="pub_id", ends=endpoint_cols
        )

    value_cols = [name for name in works.frame.columns if name != "pub_id"]
    packed_works = _pack_ids(works.frame, "pub_id")
    packed_citations = _pack_ids(citation_pairs, *endpoint_cols)
    if "number" in value_cols:
        # The numeric id almost always equals the join key, so delta-encode it for the shuffle.
        packed_works = packed_works.withColumn("number", expr("number - pub_id_key"))
    joined_df = packed_citations
    decoded_cols = {}
    temp_cols = []
    for prefix, endpoint_col in zip(("source", "target"), endpoint_cols):
        join_keys = [f"{endpoint_col}_key", f"{endpoint_col}_spelling"]
        lookup_df = packed_works.select(
            "pub_id_key", "pub_id_spelling", *value_cols
        ).toDF(*join_keys, *(f"{prefix}_{name}" for name in value_cols))
        joined_df = lookup_join(
            joined_df,
            replace(works, frame=lookup_df),
            join_keys,
            how,
            key_source=packed_citations,
        )
        decoded_cols[endpoint_col] = unpack_id(*join_keys)
        if f"{prefix}_number" in joined_df.columns:
            decoded_cols[f"{prefix}_number"] = expr(
                f"{prefix}_number + {endpoint_col}_key"
            )
        temp_cols += join_keys
    return joined_df.withColumns(decoded_cols).drop(*temp_cols)


def _pack_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    for name in id_cols:
        df = df.withColumns(
            dict(zip((f"{name}_key", f"{name}_spelling"), pack_id(name)))
        ).drop(name)
    return df


def build_dated_edges(citation_pairs: DataFrame, index: MaterialisedTable) -> DataFrame:
    """Return citations of strictly earlier works, with numeric ``source`` and ``target``.

    Forward-dated, same-day and self-citations are dropped, so the graph is acyclic unless an id has
    records with different dates. Both floor dates and any extra input columns are kept.
    """
    valid_citations = join_citation_endpoints(citation_pairs, index).where(
        "target_date < source_date"
    )
    edges = valid_citations.withColumns(
        {
            "source": parse_numeric_id("citing_id", "source_number"),
            "target": parse_numeric_id("cited_id", "target_number"),
        }
    )
    return edges.drop("citing_id", "cited_id", "source_number", "target_number")


def build_dated_publications(
    articles: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Parse numeric ids and impute dates, dropping articles whose date cannot be imputed."""
    # Exploding a one-element array stops the optimiser from inlining the whole expression into the filter.
    dated_df = articles.withColumn(
        "publication_date", explode(array(impute_date("date_text", "pub_id", seed)))
    )
    return dated_df.where("publication_date IS NOT NULL").select(
        parse_numeric_id("pub_id").alias("id"),
        "publication_date",
        expr("floor_date AS _min_date"),
    )


def prepare(
    publications: DataFrame,
    citations: DataFrame,
    *,
    columns: ExtractColumns = DEFAULT_COLUMNS,
    publication_type: str = DEFAULT_TYPE,
    cutoff: str | datetime.date | None = None,
    seed: int = DEFAULT_SEED,
) -> Prepared:
    """Clean an extract. Edges depend only on floor dates, so the seed never changes the graph."""
    citation_pairs = select_citation_columns(citations, columns)
    articles = select_articles(
        publications, columns=columns, publication_type=publication_type, cutoff=cutoff
    )
    index = build_article_index(articles)
    return Prepared(
        build_dated_edges(citation_pairs, index).select("source", "target"),
        build_dated_publications(articles, seed),
        index,
    )
