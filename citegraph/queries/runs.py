"""Common configurations of the end-to-end impact pipeline, from input files to output directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citegraph.graph.ranking import RankSettings
from citegraph.operators.prepare import build_dated_publications, select_articles
from citegraph.plans.impact import (
    CLEAN_TABLE,
    FULL_TABLE,
    RAW_TABLE,
    ImpactJob,
    prepare_extract,
    run_impact,
)
from citegraph.queries.inputs import (
    export_shards,
    get_flat_extract,
    create_sharded_extract,
)
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources.extract import PUBLICATIONS_FOLDER, Extract, shard_pattern
from citegraph.sources.tables import PreparedPaths, replace_table, get_table_path


def prepare_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chronologically valid citation edges between articles from shards and save them for later runs."""
    output_dir = new_scratch_folder(spark, "prepared")
    prepared = prepare_extract(
        spark, ImpactJob(output_dir, create_sharded_extract(spark, data_dir))
    )
    return replace_table(prepared.edges, PreparedPaths.under(output_dir).edges)


def prepare_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles from shards, add imputed and floor dates, and save them for later runs."""
    publications = spark.read.parquet(
        shard_pattern(
            export_shards(spark, data_dir, "publications"), PUBLICATIONS_FOLDER
        )
    )
    paths = PreparedPaths.under(new_scratch_folder(spark, "prepared"))
    return replace_table(
        build_dated_publications(select_articles(publications)), paths.publications
    )


def impact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connected article's influence, citation count and reference count with default settings."""
    return _run_impact_job(spark, create_sharded_extract(spark, data_dir))[RAW_TABLE]


def impact_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline, normalising each article's influence against the articles closest in date."""
    return _run_impact_job(
        spark, create_sharded_extract(spark, data_dir), normalise=True
    )[CLEAN_TABLE]


def impact_monthly_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise with a month-sized window and return the full table, with peer mean and standard deviation."""
    return _run_impact_job(
        spark, create_sharded_extract(spark, data_dir), normalise=True, period="month"
    )[FULL_TABLE]


def impact_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the prepared tables, then resume from them without the extract, using damping 0.85."""
    output_dir = new_scratch_folder(spark, "prepared")
    paths = PreparedPaths.under(output_dir)
    prepare_extract(
        spark, ImpactJob(output_dir, get_flat_extract(data_dir), prepared=paths)
    )
    tables = _run_impact_job(
        spark,
        None,
        prepared=paths,
        resume=True,
        ranking=RankSettings(damping=0.85),
        normalise=True,
    )
    return tables[CLEAN_TABLE]


def impact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores using only articles published before 1 July 2015."""
    return _run_impact_job(
        spark, get_flat_extract(data_dir), normalise=True, cutoff="2015-07-01"
    )[CLEAN_TABLE]


def impact_citing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all articles, but normalise only those with outgoing citations."""
    return _run_impact_job(
        spark, get_flat_extract(data_dir), normalise=True, citing_only=True
    )[CLEAN_TABLE]


def citation_counts_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise citation counts instead of influence, using a year-sized window."""
    return _run_impact_job(
        spark,
        get_flat_extract(data_dir),
        normalise=True,
        field="in_degree",
        period="year",
    )[CLEAN_TABLE]


def impact_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial on the first shard of each input and write its results separately."""
    return _run_impact_job(
        spark,
        create_sharded_extract(spark, data_dir, shard=0),
        normalise=True,
        trial=True,
    )[CLEAN_TABLE]


def impact_drifting_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run on both current and backfile shards, tolerating schema drift in the date column."""
    root = export_shards(spark, data_dir, "publications", "publications_backfile")
    extract = Extract(
        shard_pattern(root, f"{PUBLICATIONS_FOLDER}*"),
        get_table_path(data_dir, "citations"),
    )
    return _run_impact_job(spark, extract, normalise=True, tolerate_drift=True)[
        CLEAN_TABLE
    ]


def _run_impact_job(
    spark: SparkSession, extract: Extract | None, **settings
) -> dict[str, DataFrame]:
    return run_impact(
        spark, ImpactJob(new_scratch_folder(spark, "results"), extract, **settings)
    ).tables
