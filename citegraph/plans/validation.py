"""Validate an input extract before a long run and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, expr, when

from citegraph.functions.columns import aliased_exprs, require_columns
from citegraph.functions.dates import impute_date, floor_date
from citegraph.functions.ids import is_well_formed
from citegraph.operators.joins import lookup_join, union_all
from citegraph.runtime.session import run_concurrently, override_session_settings
from citegraph.sources.extract import BULK_COPY_SETTINGS


def check_publications(publications: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return publications of every type with a ``failed_checks`` column, and the names of all checks."""
    require_columns(
        publications, ["id", "publication_date", "publication_type"], "publications"
    )
    duplicate_ids = (
        publications.groupBy("id")
        .agg(*aliased_exprs(_records="count(1)"))
        .where("_records > 1")
    )
    records = lookup_join(publications, duplicate_ids, "id", "left").withColumn(
        "_date", expr("CAST(publication_date AS STRING)")
    )
    checks = {
        "bad_id": ~is_well_formed("id"),
        "no_type": expr("publication_type IS NULL"),
        "no_floor_date": floor_date("_date").isNull(),
        "no_filled_date": impute_date("_date", "id").isNull(),
        "repeated_id": expr("_records IS NOT NULL"),
    }
    return _with_failed_checks(records, checks).drop("_records", "_date"), list(checks)


def check_citations(citations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the citations with a ``failed_checks`` column, and the names of all checks."""
    require_columns(citations, ["pub_id", "cited_id"], "citations")
    checks = {
        "bad_citing_id": ~is_well_formed("pub_id"),
        "bad_cited_id": ~is_well_formed("cited_id"),
        "self_citation": expr("pub_id = cited_id"),
    }
    return _with_failed_checks(citations, checks), list(checks)


def validate_extract(
    publications: DataFrame, citations: DataFrame, output_dir: str
) -> DataFrame:
    """Split both tables into valid and invalid rows, and return the ``failed_rows`` count per check.

    Each row is written to ``<output_dir>/<table>/verdict=passed`` or ``.../verdict=quarantine``.
    """
    checked_tables = {
        "citations": check_citations(citations),
        "publications": check_publications(publications),
    }
    write_tasks = [
        partial(_write_validation_results, rows, checks, name, f"{output_dir}/{name}")
        for name, (rows, checks) in checked_tables.items()
    ]
    with override_session_settings(publications.sparkSession, BULK_COPY_SETTINGS):
        return union_all(run_concurrently(publications.sparkSession, write_tasks))


def _with_failed_checks(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    check_results = array(
        *(
            when(failure_condition, name).otherwise("")
            for name, failure_condition in checks.items()
        )
    )
    return rows.withColumn("failed_checks", array_remove(check_results, ""))


def _write_validation_results(
    rows: DataFrame, checks: list[str], table_name: str, path: str
) -> DataFrame:
    verdict_df = rows.withColumn(
        "verdict", expr("IF(size(failed_checks) = 0, 'passed', 'quarantine')")
    )
    verdict_df.write.partitionBy("verdict").parquet(path)
    written_df = rows.sparkSession.read.schema(verdict_df.schema).parquet(path)
    count_exprs = ", ".join(
        f"struct('{check}' AS check_name, count_if(array_contains(failed_checks, '{check}')) AS failed_rows)"
        for check in checks
    )
    summary = written_df.selectExpr(
        f"'{table_name}' AS table_name",
        "count(1) AS checked_rows",
        f"inline(array({count_exprs}))",
    )
    return summary.select("table_name", "check_name", "checked_rows", "failed_rows")
