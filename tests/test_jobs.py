"""Tests for the output written by the batch jobs."""

import json
import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from citegraph import (
    Corpus,
    CyclicGraphError,
    Extract,
    ImpactJob,
    PreparedPaths,
    prepare,
    run_impact,
)
from citegraph.cli import build_job_from_args, main
from citegraph.errors import MissingColumnError, MissingTableError
from citegraph.plans.validation import validate_extract
from citegraph.sources import files
from tests import brute_force
from tests import worked_example as example
from tests.comparison import assert_rows
from tests.sessions import table

EARLY = datetime(2025, 4, 1)
LATE = datetime(2025, 5, 1)

# Synthetic changes: a date update, a type update, a delete, a non-canonical id for pub.2 and two invalid operations.
CHANGE_FEED_ROWS = [
    (1, "pub.6", "upsert", "2019-02", "article", LATE, EARLY),
    (2, "pub.6", "delete", None, None, EARLY, LATE),
    (3, "pub.8", "upsert", "2019-09-01", "article", EARLY, EARLY),
    (4, "pub.3", "delete", None, None, EARLY, EARLY),
    (5, "2", "upsert", "2017", "article", EARLY, EARLY),
    (6, "pub.1", "DELETE", None, None, LATE, LATE),
    (7, "pub.1", None, None, None, LATE, LATE),
]


def write_extract(folder: Path, publications, citations) -> Extract:
    extract = Extract(str(folder / "publications"), str(folder / "citations"))
    publications.write.parquet(extract.publications)
    citations.write.parquet(extract.citations)
    return extract


@pytest.fixture
def job(spark, tmp_path) -> ImpactJob:
    return ImpactJob(
        str(tmp_path / "results"),
        write_extract(tmp_path, example.publications(spark), example.citations(spark)),
    )


def test_default_run_writes_one_table_and_run_report(spark, job):
    folder = Path(run_impact(spark, job).folder)
    assert re.fullmatch(r"\d{8}_\d{6}", folder.name) and folder.parent == Path(
        job.output
    )
    assert [path.name for path in folder.glob("*.parquet")] == ["pr_non_norm.parquet"]
    assert_rows(
        spark.read.parquet(str(folder / "pr_non_norm.parquet")).drop(
            "publication_date", "_min_date"
        ),
        example.SCORES,
    )
    assert json.loads((folder / "_run.json").read_text())["converged"] is True


def test_resumed_run_requires_only_prepared_tables(spark, job, tmp_path):
    initial_job = replace(
        job,
        prepared=PreparedPaths.under(str(tmp_path / "saved")),
        normalise=True,
        trial=True,
    )
    resumed_job = replace(
        initial_job,
        extract=None,
        resume=True,
        cutoff="1990-01-01",
        publication_type="chapter",
        seed=1,
    )
    with pytest.raises(MissingTableError):
        run_impact(spark, resumed_job)

    first = run_impact(spark, initial_job)
    second = run_impact(spark, resumed_job)
    assert (
        first.folder != second.folder
        and second.folder.endswith("/test")
        and second.window_size == 3
    )
    for run in (first, second):
        for name in ("pr_norm_full", "pr_norm_clean"):
            output_df = spark.read.parquet(f"{run.folder}/{name}.parquet")
            assert_rows(
                output_df.select("id", "rescaled_pr", "nn_rescaled_pr"),
                example.QUARTER_SCORES,
            )


def test_run_fails_when_conflicting_dates_create_cycle(spark, tmp_path):
    publications = example.publications(spark, ("pub.1", "2021", "article"))
    job = ImpactJob(
        str(tmp_path / "results"),
        write_extract(tmp_path, publications, example.citations(spark)),
    )
    with pytest.raises(CyclicGraphError):
        run_impact(spark, job)
    assert not Path(job.output).exists()


def test_run_counts_every_duplicate_of_hot_key(strained, tmp_path):
    publications = example.publications(
        strained, *[("pub.6", "2019-01-10", "article")] * 499
    )
    extract = write_extract(tmp_path, publications, example.citations(strained))
    result = run_impact(strained, ImpactJob(str(tmp_path / "results"), extract)).tables[
        "pr_non_norm"
    ]
    scores = brute_force.pagerank(example.EDGES + [(6, 4), (7, 6)] * 499, 0.5)
    assert_rows(
        result.select("id", "influence_score"),
        [*scores.items()] + [(6, scores[6])] * 499,
    )


def test_missing_shard_fails_run_even_when_schema_drift_is_tolerated(
    spark, job, monkeypatch
):
    original_data_files = files.data_files
    monkeypatch.setattr(
        files,
        "data_files",
        lambda session, path: [
            *original_data_files(session, path),
            f"{path}/vanished.parquet",
        ],
    )
    with pytest.raises(MissingTableError, match="vanished"):
        run_impact(spark, replace(job, tolerate_drift=True))
    assert not Path(job.output).exists()


def test_cli_runs_job(spark, tmp_path, capsys):
    citations = example.citations(spark).toDF("pub_id", "references")
    extract = write_extract(
        tmp_path,
        example.publications(spark).toDF("id", "issued", "publication_type"),
        citations,
    )
    arguments = [
        "--inputs",
        extract.publications,
        extract.citations,
        "--output",
        str(tmp_path / "results"),
    ]
    arguments += [
        "--cited-column",
        "references",
        "--date-column",
        "issued",
        "--normalise",
        "--period",
        "year",
    ]
    assert main(arguments) == 0
    clean_df = spark.read.parquet(
        f"{capsys.readouterr().out.strip()}/pr_norm_clean.parquet"
    )
    assert_rows(
        clean_df.where("id = 4").select("issued", "rescaled_pr"),
        [(date(2018, 5, 5), 0.800889828)],
    )


def test_trial_reads_first_shard():
    job = build_job_from_args(
        ["--extract", "in", "--output", "out", "--trial", "--damping", "0.85"]
    )
    assert job.extract == Extract(
        "in/0/publications/*.parquet", "in/0/pubs_references/*.parquet"
    )
    assert job.ranking.damping == 0.85


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["--resume"],
        ["--extract", "in", "--damping", "1"],
        ["--extract", "in", "--cutoff", "2020"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        build_job_from_args(["--output", "out", *arguments])


def test_every_row_is_either_passed_or_quarantined(spark, odd_tables, tmp_path):
    corpus = Corpus.read(spark, odd_tables)
    validate_extract(corpus.publications, corpus.citations, str(tmp_path))
    for name in ("publications", "citations"):
        passed_df, quarantined_df = (
            spark.read.parquet(str(tmp_path / name / f"verdict={verdict}"))
            for verdict in ("passed", "quarantine")
        )
        assert (
            passed_df.where("size(failed_checks) > 0").isEmpty()
            and quarantined_df.where("size(failed_checks) = 0").isEmpty()
        )
        assert_rows(
            passed_df.union(quarantined_df).drop("failed_checks"),
            getattr(corpus, name).collect(),
        )
    with pytest.raises(MissingColumnError, match="publication_type"):
        validate_extract(
            corpus.publications.drop("publication_type"),
            corpus.citations,
            str(tmp_path / "other"),
        )
