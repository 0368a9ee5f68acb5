"""Load and validate an input extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.functions.columns import aliased_exprs
from citegraph.plans import validation
from citegraph.queries.inputs import export_shards
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources.shards import load_shards, detect_type_drift
from citegraph.sources.tables import read_table

RECORD_TABLES = ("publications", "publications_backfile")


def load_shards_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current and backfile records into one table with all columns as strings."""
    return load_shards(spark, export_shards(spark, data_dir, *RECORD_TABLES))


def load_shards_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current and backfile articles, casting to the current exporter's schema instead of to strings."""

    def to_current_article_schema(records: DataFrame) -> DataFrame:
        column_types = dict(records.dtypes)
        parse_exprs = {
            "author_count": r"try_cast(regexp_extract(author_count, r'^[0-9]{1,9}\z', 0) AS INT)",
            "open_access": "CASE open_access WHEN 'Y' THEN true WHEN 'N' THEN false END",
        }
        return records.where("publication_type = 'article'").selectExpr(
            "id",
            "CAST(publication_date AS STRING)",
            "research_fields",
            *(
                f"{expr} AS {name}" if column_types[name] == "string" else name
                for name, expr in parse_exprs.items()
            ),
        )

    return load_shards(
        spark, export_shards(spark, data_dir, *RECORD_TABLES), to_current_article_schema
    )


def load_shards_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with one summary row per file in the extract."""

    def summarise_files(records: DataFrame) -> DataFrame:
        return records.groupBy(*aliased_exprs(**_table_and_shard_exprs("path"))).agg(
            *aliased_exprs(
                row_count="count(1)",
                distinct_ids="count(DISTINCT id)",
                null_dates="count_if(publication_date IS NULL)",
                last_indexed_at="max(indexed_at)",
            )
        )

    root = export_shards(spark, data_dir, *RECORD_TABLES, one_file_per_shard=True)
    return load_shards(spark, root, summarise_files, path_column="path")


def shard_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's stored column types and null counts, flagging type drift between shards."""
    file_profiles = detect_type_drift(
        spark, export_shards(spark, data_dir, *RECORD_TABLES)
    )
    return file_profiles.groupBy(
        *aliased_exprs(**_table_and_shard_exprs("path")),
        "column_name",
        "stored_type",
        "drifts",
    ).agg(*aliased_exprs(row_count="sum(row_count)", null_rows="sum(null_rows)"))


def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would fail a run or be dropped by it, and count failures per check."""
    publications = read_table(spark, data_dir, "publications")
    citations = read_table(spark, data_dir, "citations")
    return validation.validate_extract(
        publications, citations, new_scratch_folder(spark, "validated")
    )


def _table_and_shard_exprs(path_column: str) -> dict[str, str]:
    """Return SQL expressions that extract the table name and shard number from a file path."""
    return {
        "table_name": f"split_part({path_column}, '/', -2)",
        "shard": f"CAST(split_part({path_column}, '/', -3) AS INT)",
    }
