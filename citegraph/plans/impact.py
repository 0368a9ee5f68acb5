"""The impact pipeline: clean an extract, rank its articles, remove the age bias and write the results."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citegraph.functions.columns import quote_identifier, require_columns
from citegraph.functions.dates import DEFAULT_SEED, PERIOD_FORMATS, parse_day
from citegraph.functions.text import cast_columns_to_string
from citegraph.graph.chronology import require_acyclic
from citegraph.graph.layout import to_edge_list, materialize_edges
from citegraph.graph.ranking import DEFAULT_RANK_SETTINGS, RankSettings, pagerank
from citegraph.operators.joins import lookup_join
from citegraph.operators.normalise import Peers, normalise
from citegraph.operators.prepare import (
    DEFAULT_TYPE,
    DEFAULT_COLUMNS,
    ExtractColumns,
    Prepared,
    prepare,
)
from citegraph.runtime.checkpoints import measure_stored_table, materialise
from citegraph.runtime.session import run_concurrently
from citegraph.sources import files
from citegraph.sources.extract import Extract
from citegraph.sources.results import new_run_folder
from citegraph.sources.shards import load_shards
from citegraph.sources.tables import PreparedPaths, write_table

logger = logging.getLogger(__name__)

# Output names within a run directory.
RAW_TABLE = "pr_non_norm"
FULL_TABLE = "pr_norm_full"
CLEAN_TABLE = "pr_norm_clean"
REPORT_FILE = "_run.json"

MEASURES = ("influence_score", "in_degree", "out_degree")


@dataclass(frozen=True)
class ImpactJob:
    """Configuration for a single run.

    Attributes:
        output: the base output directory. Each run writes to its own subdirectory.
        extract: the location of the raw publications and citations. Not required when resuming.
        columns: the extract's column names. The output keeps the source name of the date column.
        publication_type: the publication type to include.
        cutoff: exclude works dated on or after this day, given as ``YYYY-MM-DD``.
        seed: the seed for imputing partial dates.
        tolerate_drift: tolerate schema drift by reading each input file with its own column types.
        prepared: where to save the cleaned tables or, with ``resume``, where to load them from.
        resume: start from the saved tables, using the type, cutoff and seed they were built with.
        ranking: the damping factor and stopping criteria.
        normalise: also normalise each work's score against works of similar age.
        field: the measure to normalise.
        period: the calendar period that determines the peer window size.
        citing_only: normalise only works with outgoing citations. All works are still ranked.
        degree_column: the measure that ``citing_only`` requires to be above 0.
        trial: store the results separately from those of full runs.
    """

    output: str
    extract: Extract | None = None
    columns: ExtractColumns = DEFAULT_COLUMNS
    publication_type: str = DEFAULT_TYPE
    cutoff: str | None = None
    seed: int = DEFAULT_SEED
    tolerate_drift: bool = False
    prepared: PreparedPaths | None = None
    resume: bool = False
    ranking: RankSettings = DEFAULT_RANK_SETTINGS
    normalise: bool = False
    field: str = "influence_score"
    period: str = "quarter"
    citing_only: bool = False
    degree_column: str = "out_degree"
    trial: bool = False

    def __post_init__(self) -> None:
        if self.resume and self.prepared is None:
            raise ValueError("resuming needs the paths of the prepared tables")
        if not self.resume and self.extract is None:
            raise ValueError("a run that does not resume needs an extract")
        if self.cutoff is not None:
            parse_day(self.cutoff)
        for measure in (self.field, self.degree_column):
            if measure not in MEASURES:
                raise ValueError(
                    f"a measure must be one of {MEASURES}, got {measure!r}"
                )
        if self.period not in PERIOD_FORMATS:
            raise ValueError(
                f"period must be one of {tuple(PERIOD_FORMATS)}, got {self.period!r}"
            )


@dataclass(frozen=True)
class ImpactRun:
    """A completed run: its output directory, the tables read back from it and the run metrics."""

    folder: str
    tables: dict[str, DataFrame]
    iterations: int
    converged: bool
    window_size: int | None


def run_impact(spark: SparkSession, job: ImpactJob) -> ImpactRun:
    """Run the job. A cycle in the graph raises `CyclicGraphError` before any ranking is done."""
    prepared = job.prepared.load(spark) if job.resume else prepare_extract(spark, job)
    edges = (
        materialize_edges(prepared.edges)
        if job.prepared is None
        else measure_stored_table(to_edge_list(prepared.edges))
    )
    require_acyclic(edges, prepared.floor_dates)
    ranking = pagerank(edges, job.ranking)
    ranked_df = with_publication_dates(ranking.scores, prepared.publications)

    window_size, outputs = None, {RAW_TABLE: ranked_df}
    if job.normalise:
        peers = Peers(
            job.period,
            tie_breakers=("id", "_min_date"),
            citing_only=job.citing_only,
            out_degree=job.degree_column,
        )
        normalised = normalise(materialise(ranked_df).frame, job.field, peers)
        window_size = normalised.window_size
        outputs = {
            FULL_TABLE: normalised.rows,
            CLEAN_TABLE: select_clean_output(normalised.rows),
        }

    run_dir = new_run_folder(spark, job.output, trial=job.trial)
    write_tasks = [
        partial(
            write_table,
            df.withColumnRenamed("publication_date", job.columns.date),
            f"{run_dir}/{name}.parquet",
        )
        for name, df in outputs.items()
    ]
    tables = dict(zip(outputs, run_concurrently(spark, write_tasks)))
    run_metrics = {
        "iterations": ranking.iterations,
        "converged": ranking.converged,
        "window_size": window_size,
    }
    files.write_json(
        spark, f"{run_dir}/{REPORT_FILE}", {"job": asdict(job), **run_metrics}
    )
    logger.info("wrote %s to %s: %s", list(tables), run_dir, run_metrics)
    return ImpactRun(run_dir, tables, **run_metrics)


def prepare_extract(spark: SparkSession, job: ImpactJob) -> Prepared:
    """Run only the preparation stage: read and clean the extract, and save the tables if ``job.prepared`` is set."""
    columns = job.columns
    read_tasks = [
        partial(
            _read_input,
            spark,
            job.extract.publications,
            [columns.id, columns.date, columns.type],
            job.tolerate_drift,
        ),
        partial(
            _read_input,
            spark,
            job.extract.citations,
            [columns.citing, columns.cited],
            job.tolerate_drift,
        ),
    ]
    prepared = prepare(
        *run_concurrently(spark, read_tasks),
        columns=columns,
        publication_type=job.publication_type,
        cutoff=job.cutoff,
        seed=job.seed,
    )
    return prepared if job.prepared is None else job.prepared.save(prepared)


def with_publication_dates(
    scores: DataFrame, publications: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Join each ranked vertex to all of its prepared records. Vertices without an imputed date are dropped."""
    output_cols = dict.fromkeys([*by, "id", *scores.columns, *publications.columns])
    return lookup_join(publications, scores, [*by, "id"]).select(
        *map(quote_identifier, output_cols)
    )


def select_clean_output(normalised_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null score and select the columns that reports need."""
    scored_df = normalised_df.where("rescaled_pr IS NOT NULL")
    return scored_df.selectExpr(
        "id", *MEASURES, "publication_date", "rescaled_pr", "nn_rescaled_pr"
    )


def _read_input(
    spark: SparkSession, pattern: str, needed: list[str], tolerate_drift: bool
) -> DataFrame:
    def select_required_as_strings(df: DataFrame) -> DataFrame:
        require_columns(df, needed, pattern)
        return cast_columns_to_string(df.select(*map(quote_identifier, needed)))

    if tolerate_drift:
        return load_shards(
            spark, pattern, select_required_as_strings, skip_missing=False
        )
    return spark.read.options(
        ignoreMissingFiles=False, ignoreCorruptFiles=False
    ).parquet(pattern)
