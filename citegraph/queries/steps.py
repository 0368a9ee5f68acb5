"""Individual impact pipeline steps as standalone queries, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citegraph.functions.dates import impute_date_string, impute_date
from citegraph.functions.ids import parse_numeric_id
from citegraph.functions.text import cast_columns_to_string
from citegraph.graph.chronology import find_cycle_candidate_edges
from citegraph.graph.cycles import acyclicity_report
from citegraph.graph.layout import degrees, get_vertices, materialize_edges
from citegraph.operators import normalise, prepare
from citegraph.operators.normalise import Peers
from citegraph.plans.corpus import Corpus
from citegraph.plans.impact import (
    FULL_TABLE,
    ImpactJob,
    select_clean_output,
    run_impact,
)
from citegraph.queries.inputs import export_shards, get_flat_extract
from citegraph.runtime.checkpoints import new_scratch_folder
from citegraph.sources.extract import CITATIONS_FOLDER, shard_pattern
from citegraph.sources.shards import load_shards
from citegraph.sources.tables import PreparedPaths, read_table, get_table_path


def scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read citations from all shard directories with a single glob pattern."""
    return spark.read.parquet(
        shard_pattern(export_shards(spark, data_dir, "citations"), CITATIONS_FOLDER)
    )


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ids and date strings of current and backfile records, tolerating mismatched column types."""
    paths = [
        get_table_path(data_dir, name)
        for name in ("publications", "publications_backfile")
    ]
    return load_shards(spark, paths, prepare.select_publication_columns)


def array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's ``research_fields`` array to a string."""
    return cast_columns_to_string(
        _read_publications(spark, data_dir).select("id", "research_fields")
    )


def struct_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each record's volume and issue struct as JSON."""
    return cast_columns_to_string(
        _read_publications(spark, data_dir).select("id", "issue_info")
    )


def scalars_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric, boolean and timestamp columns to strings."""
    return cast_columns_to_string(
        _read_publications(spark, data_dir).select(
            "id", "journal_id", "author_count", "open_access", "indexed_at"
        )
    )


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose type is exactly ``article``."""
    return prepare.filter_by_type(_read_publications(spark, data_dir)).select(
        "id", "publication_date", "publication_type"
    )


def project_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw id and date string of each record."""
    return prepare.select_publication_columns(_read_publications(spark, data_dir))


def project_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw citing and cited ids of each citation."""
    return prepare.select_citation_columns(read_table(spark, data_dir, "citations"))


def floor_partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's floor date, the earliest date consistent with its date string."""
    return _read_articles(spark, data_dir)


def date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose floor date is before 1 July 2015."""
    return prepare.select_articles(
        _read_publications(spark, data_dir), cutoff="2015-07-01"
    )


def impute_partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute any missing month or day in each article's date string."""
    return _read_articles(spark, data_dir).select(
        "pub_id",
        "date_text",
        impute_date_string("date_text", "pub_id").alias("completed"),
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse imputed date strings, dropping articles without a valid date."""
    publication_date = impute_date("date_text", "pub_id").alias("publication_date")
    return _read_articles(spark, data_dir).select("pub_id", publication_date).dropna()


def numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric id from the raw id of each dated article."""
    return parse_dates(spark, data_dir).select(
        "pub_id", parse_numeric_id("pub_id").alias("id")
    )


def attach_endpoint_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both floor dates onto citations between dated articles, without validating chronological order."""
    corpus = Corpus.read(spark, data_dir)
    dated_citations = prepare.join_citation_endpoints(
        prepare.select_citation_columns(corpus.citations), corpus.index
    )
    return dated_citations.select("citing_id", "cited_id", "source_date", "target_date")


def prune_impossible_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose target strictly predates their source, with both floor dates."""
    return Corpus.read(spark, data_dir).edges.select(
        "source", "target", "source_date", "target_date"
    )


def save_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both prepared tables and read back the publications."""
    return _save_prepared_tables(spark, data_dir).load(spark).publications


def resume_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both prepared tables and read back the edges, as a resumed run would."""
    return _save_prepared_tables(spark, data_dir).load(spark).edges


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with at least one edge."""
    return get_vertices(Corpus.read(spark, data_dir).edges)


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming citations per vertex."""
    return degrees(Corpus.read(spark, data_dir).edges).select("id", "in_degree")


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing references per vertex."""
    return degrees(Corpus.read(spark, data_dir).edges).select("id", "out_degree")


def is_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the pruned citation graph and whether it is acyclic."""
    corpus = Corpus.read(spark, data_dir)
    edges = materialize_edges(
        corpus.edges.withColumn("graph_name", lit("articles")), ["graph_name"]
    )
    return acyclicity_report(
        edges,
        ["graph_name"],
        find_cycle_candidate_edges(edges, corpus.earliest_dates.frame),
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank influence score and degrees of each vertex."""
    return Corpus.read(spark, data_dir).scores


def attach_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ranked vertices to the imputed and floor dates of each matching publication record."""
    return Corpus.read(spark, data_dir).ranked


def filter_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the attention scores to works with outgoing citations."""
    return normalise.filter_citing_works(
        _read_attention_scores(spark, data_dir, "out_degree")
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each dated work with its publication month."""
    return normalise.with_period(
        _read_attention_scores(spark, data_dir), Peers("month")
    )


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each dated work with its publication quarter."""
    return normalise.with_period(
        _read_attention_scores(spark, data_dir), Peers("quarter")
    )


def year_or_custom_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each dated work with its publication year alongside a caller-supplied period column."""
    custom_period_df = normalise.with_period(
        _read_attention_scores(spark, data_dir, "minimum_valid"), Peers("minimum_valid")
    )
    return normalise.with_period(custom_period_df, Peers("year"))


def window_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window size as the maximum row count of any quarter."""
    return normalise.compute_window_sizes(quarter_label(spark, data_dir))


def date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated work's position when sorted by date and id."""
    return normalise.with_date_position(
        _read_attention_scores(spark, data_dir)
    ).rows.select("id", "publication_date", "position")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean attention over each work's rolling window."""
    return _compute_attention_baselines(spark, data_dir).selectExpr(
        "id", "peer_mean AS rescaled_mean_pr"
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of attention over each work's rolling window."""
    return _compute_attention_baselines(spark, data_dir).selectExpr(
        "id", "peer_std AS rescaled_std_pr"
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attention z-scores for works whose window is complete and has non-zero variance."""
    return normalise.compute_z_scores(
        _read_attention_scores(spark, data_dir, "attention"), "attention"
    ).rows.select("id", "rescaled_pr")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the attention z-scores to the unit interval, with a small offset to keep them positive."""
    return normalise.scaled_to_unit(
        rolling_zscore(spark, data_dir), "rescaled_pr", "nn_rescaled_pr"
    )


def clean_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven reporting columns from the scored articles."""
    return select_clean_output(Corpus.read(spark, data_dir).normalised)


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with normalisation and read the full table back from its output directory."""
    job = ImpactJob(
        new_scratch_folder(spark, "results"), get_flat_extract(data_dir), normalise=True
    )
    return run_impact(spark, job).tables[FULL_TABLE]


def _read_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "publications")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.select_articles(_read_publications(spark, data_dir))


def _save_prepared_tables(spark: SparkSession, data_dir: str) -> PreparedPaths:
    paths = PreparedPaths.under(new_scratch_folder(spark, "prepared"))
    paths.save(
        prepare.prepare(
            _read_publications(spark, data_dir),
            read_table(spark, data_dir, "citations"),
        )
    )
    return paths


def _read_attention_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "attention_scores").select(
        "id", "publication_date", *columns
    )


def _compute_attention_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.with_peer_baselines(
        _read_attention_scores(spark, data_dir, "attention"), {"peer": "attention"}
    ).rows
