"""Command-line interface for the impact job. See ``python -m citegraph --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from citegraph.errors import CitegraphError
from citegraph.functions.dates import DEFAULT_SEED, PERIOD_FORMATS
from citegraph.graph.ranking import DEFAULT_RANK_SETTINGS, RankSettings
from citegraph.operators.prepare import DEFAULT_TYPE, ExtractColumns
from citegraph.plans.impact import MEASURES, ImpactJob, run_impact
from citegraph.runtime.session import build_session
from citegraph.sources.extract import Extract
from citegraph.sources.tables import PreparedPaths

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the impact job, print its output directory and return the exit code."""
    job = build_job_from_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citegraph").setLevel(logging.INFO)
    try:
        print(run_impact(build_session(), job).folder)
    except CitegraphError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def build_job_from_args(argv: Sequence[str] | None = None) -> ImpactJob:
    """Parse and validate the arguments into an `ImpactJob` without starting a Spark session."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    extract = None
    if args.extract:
        extract = Extract.sharded(args.extract, 0 if args.trial else "*")
    elif args.inputs:
        extract = Extract(*args.inputs)
    try:
        return ImpactJob(
            output=args.output,
            extract=extract,
            columns=ExtractColumns(
                *(
                    getattr(args, f"{column.name}_column")
                    for column in fields(ExtractColumns)
                )
            ),
            publication_type=args.publication_type,
            cutoff=args.cutoff,
            seed=args.seed,
            tolerate_drift=args.tolerate_drift,
            prepared=PreparedPaths(*args.prepared) if args.prepared else None,
            resume=args.resume,
            ranking=RankSettings(args.damping, args.epsilon, args.max_iterations),
            normalise=args.normalise,
            field=args.field,
            period=args.period,
            citing_only=args.citing_only,
            degree_column=args.degree_column,
            trial=args.trial,
        )
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citegraph",
        description="Score the articles of a bibliographic extract by their influence.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder under which the run gets a folder of its own",
    )
    parser.add_argument(
        "--trial",
        action="store_true",
        help="keep the results apart; read only shard 0 of --extract",
    )

    input_group = parser.add_argument_group("reading")
    source_group = input_group.add_mutually_exclusive_group()
    source_group.add_argument(
        "--extract", metavar="ROOT", help="an extract in the standard shard layout"
    )
    source_group.add_argument(
        "--inputs",
        nargs=2,
        metavar=("PUBLICATIONS", "CITATIONS"),
        help="two paths or patterns",
    )
    input_group.add_argument(
        "--tolerate-drift",
        action="store_true",
        help="read each file in its own column types",
    )
    for column in fields(ExtractColumns):
        input_group.add_argument(
            f"--{column.name}-column",
            metavar="NAME",
            default=column.default,
            help="its name",
        )

    cleaning_group = parser.add_argument_group("cleaning")
    cleaning_group.add_argument(
        "--publication-type",
        metavar="TYPE",
        default=DEFAULT_TYPE,
        help="the type that takes part",
    )
    cleaning_group.add_argument(
        "--cutoff", metavar="YYYY-MM-DD", help="ignore works from this day on"
    )
    cleaning_group.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="decides how partial dates are filled",
    )
    cleaning_group.add_argument(
        "--prepared",
        nargs=2,
        metavar=("EDGES", "PUBLICATIONS"),
        help="save the cleaned tables here",
    )
    cleaning_group.add_argument(
        "--resume", action="store_true", help="start from the tables at --prepared"
    )

    ranking_group = parser.add_argument_group("ranking")
    ranking_group.add_argument(
        "--damping",
        type=float,
        default=DEFAULT_RANK_SETTINGS.damping,
        help="chance to follow a citation",
    )
    ranking_group.add_argument(
        "--epsilon",
        type=float,
        default=DEFAULT_RANK_SETTINGS.epsilon,
        help="change that counts as none",
    )
    ranking_group.add_argument(
        "--max-iterations",
        type=int,
        default=DEFAULT_RANK_SETTINGS.max_iterations,
        help="stop here anyway",
    )

    normalisation_group = parser.add_argument_group("normalising")
    normalisation_group.add_argument(
        "--normalise",
        action="store_true",
        help="compare each work with its peers in age",
    )
    normalisation_group.add_argument(
        "--field", choices=MEASURES, default=MEASURES[0], help="the measure to compare"
    )
    normalisation_group.add_argument(
        "--period",
        choices=PERIOD_FORMATS,
        default="quarter",
        help="sizes the frame of peers",
    )
    normalisation_group.add_argument(
        "--citing-only",
        action="store_true",
        help="compare only works that cite something",
    )
    normalisation_group.add_argument(
        "--degree-column",
        choices=MEASURES,
        default="out_degree",
        help="what --citing-only tests",
    )
    return parser
