"""Age-normalised influence scoring for citation networks on Apache Spark."""

from citegraph.errors import CitegraphError, CyclicGraphError
from citegraph.graph.cycles import cycle_members, is_acyclic
from citegraph.graph.layout import as_edges, degrees
from citegraph.graph.ranking import Ranking, RankSettings, pagerank
from citegraph.operators.normalise import Peers, normalise
from citegraph.operators.prepare import ExtractColumns, Prepared, before_cutoff, prepare
from citegraph.plans.corpus import Corpus
from citegraph.plans.impact import ImpactJob, ImpactRun, run_impact
from citegraph.runtime.session import build_session
from citegraph.sources.extract import Extract
from citegraph.sources.shards import load_shards
from citegraph.sources.tables import PreparedPaths

__all__ = [
    "CitegraphError",
    "Corpus",
    "CyclicGraphError",
    "Extract",
    "ExtractColumns",
    "ImpactJob",
    "ImpactRun",
    "Peers",
    "Prepared",
    "PreparedPaths",
    "RankSettings",
    "Ranking",
    "as_edges",
    "before_cutoff",
    "build_session",
    "degrees",
    "is_acyclic",
    "load_shards",
    "normalise",
    "pagerank",
    "prepare",
    "run_impact",
]
