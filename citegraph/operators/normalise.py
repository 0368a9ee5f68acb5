"""Normalise a metric for publication age.

Older works have had longer to accumulate citations, so each work is compared only with the works
closest to it by date, using a z-score over a centred row window. The window size is the row count of
the largest period. The method follows Mariani, Medo and Zhang, "Identification of milestone papers
through time-balanced network centrality", Journal of Informetrics 10(4), 2016.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from citegraph.functions.columns import aliased_exprs, quote_identifier, require_columns
from citegraph.functions.dates import PERIOD_FORMATS, period_label
from citegraph.operators.joins import lookup_join, with_group_aggregates
from citegraph.operators.ordering import with_global_position
from citegraph.operators.rolling import (
    FRAME_END_OUT_OF_BOUNDS,
    FRAME_START,
    FRAME_START_OUT_OF_BOUNDS,
    with_rolling_moments,
)
from citegraph.runtime.checkpoints import materialise

logger = logging.getLogger(__name__)

# The calendar periods, plus the column name for caller-defined periods.
PERIODS = ("year", "quarter", "month", "minimum_valid")

# Keeps the minimum scaled score above 0 so that its logarithm is defined.
LOG_OFFSET = 1e-13


@dataclass(frozen=True)
class Peers:
    """Settings that define the peer group each work is compared with.

    Attributes:
        period: the period whose maximum row count sets the window size. An existing column of that
            name is used as is; otherwise a calendar period is derived from the date.
        date: the date column. Rows with a null date are dropped.
        tie_breakers: secondary sort columns for works with the same date.
        by: grouping columns, such as research field. Each group is normalised independently.
        citing_only: exclude works that cite nothing, as their reference lists are probably missing.
        out_degree: the column holding a work's reference count.
    """

    period: str = "quarter"
    date: str = "publication_date"
    tie_breakers: tuple[str, ...] = ("id",)
    by: tuple[str, ...] = ()
    citing_only: bool = False
    out_degree: str = "out_degree"

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}, got {self.period!r}")


QUARTER_PEERS = Peers()


@dataclass(frozen=True)
class WindowedResult:
    """A result and the window size used: the maximum across groups, or 0 for empty input."""

    rows: DataFrame
    window_size: int


def filter_citing_works(df: DataFrame, out_degree_col: str = "out_degree") -> DataFrame:
    """Keep works with at least one outgoing citation."""
    require_columns(df, [out_degree_col], "the table to normalise")
    return df.where(f"{quote_identifier(out_degree_col)} > 0")


def with_period(df: DataFrame, peers: Peers = QUARTER_PEERS) -> DataFrame:
    """Filter to rows eligible for normalisation and add the period column if it is missing."""
    if peers.citing_only:
        df = filter_citing_works(df, peers.out_degree)
    require_columns(
        df, [peers.date, *peers.tie_breakers, *peers.by], "the table to normalise"
    )
    if peers.period in PERIOD_FORMATS and peers.period not in df.columns:
        df = df.withColumn(peers.period, period_label(peers.date, peers.period))
    require_columns(df, [peers.period], "the table to normalise")
    return df.where(
        " AND ".join(
            f"{quote_identifier(name)} IS NOT NULL" for name in (peers.date, *peers.by)
        )
    )


def compute_window_sizes(
    labelled_df: DataFrame, peers: Peers = QUARTER_PEERS
) -> DataFrame:
    """Return each group's ``window_size``: the row count of its largest period."""
    period_counts = labelled_df.groupBy(*peers.by, peers.period).count()
    return period_counts.groupBy(*peers.by).agg(
        *aliased_exprs(window_size="coalesce(max(count), 0)")
    )


def with_date_position(df: DataFrame, peers: Peers = QUARTER_PEERS) -> WindowedResult:
    """Add the period and, per group, each row's ``position`` by date, ``group_rows`` and ``window_size``."""
    sort_cols = [
        quote_identifier(name) for name in (*peers.by, peers.date, *peers.tie_breakers)
    ]
    ordered = with_global_position(with_period(df, peers), sort_cols)
    if not peers.by:
        (window_size,) = compute_window_sizes(ordered.frame, peers).first()
        return WindowedResult(
            ordered.frame.selectExpr(
                "*", f"{ordered.rows}L AS group_rows", f"{window_size}L AS window_size"
            ),
            window_size,
        )

    period_stats = ordered.frame.groupBy(*peers.by, peers.period).agg(
        *aliased_exprs(size="count(1)", first="min(position)")
    )
    group_stats = materialise(
        period_stats.groupBy(*peers.by).agg(
            *aliased_exprs(
                _first="min(first)", group_rows="sum(size)", window_size="max(size)"
            )
        ),
        widest="coalesce(max(window_size), 0)",
    )
    positioned_df = lookup_join(ordered.frame, group_stats, peers.by).withColumn(
        "position", expr("position - _first")
    )
    return WindowedResult(positioned_df.drop("_first"), group_stats.totals["widest"])


def with_peer_baselines(
    df: DataFrame, measures: Mapping[str, str], peers: Peers = QUARTER_PEERS
) -> WindowedResult:
    """Apply `with_date_position` and add the rolling ``<name>_mean``, ``<name>_std`` and z-score ``<name>_z``.

    ``measures`` maps each name to a numeric column. Rows whose window is incomplete or has zero
    variance are kept, with a null z-score.
    """
    require_columns(df, measures.values(), "the table to normalise")
    series = with_date_position(df, peers)
    logger.info("comparing each work with a frame of up to %d rows", series.window_size)
    moments_df = with_rolling_moments(
        series.rows, measures, widest=series.window_size, by=peers.by
    )
    z_score_exprs = (
        f"try_divide({quote_identifier(column)} - {name}_mean, {name}_std) AS {name}_z"
        for name, column in measures.items()
    )
    return WindowedResult(
        moments_df.selectExpr("*", *z_score_exprs), series.window_size
    )


def compute_z_scores(
    df: DataFrame, value_col: str, peers: Peers = QUARTER_PEERS
) -> WindowedResult:
    """Add the z-score ``rescaled_pr``, dropping rows whose window is incomplete or has zero variance.

    Also adds the period, ``window_size`` and the window's ``rescaled_mean_pr`` and ``rescaled_std_pr``.
    """
    # Temporarily rename input columns that would collide with intermediate columns.
    temp_names = {
        name: f"_own_{name}"
        for name in ("position", "group_rows", "peer_mean", "peer_std", "peer_z")
    }
    peers = replace(
        peers,
        tie_breakers=tuple(temp_names.get(name, name) for name in peers.tie_breakers),
    )
    baselines = with_peer_baselines(
        df.withColumnsRenamed(temp_names),
        {"peer": temp_names.get(value_col, value_col)},
        peers,
    )

    source_cols = {
        name: temp_names.get(name, name)
        for name in (*df.columns, peers.period, "window_size")
    }
    source_cols |= {
        "rescaled_pr": "peer_z",
        "rescaled_mean_pr": "peer_mean",
        "rescaled_std_pr": "peer_std",
    }
    select_exprs = (
        f"{quote_identifier(source)} AS {quote_identifier(name)}"
        for name, source in source_cols.items()
    )
    return WindowedResult(
        baselines.rows.where("peer_z IS NOT NULL").selectExpr(*select_exprs),
        baselines.window_size,
    )


def scaled_to_unit(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: ``value_col`` min-max scaled to [0, 1] within each group, plus `LOG_OFFSET`."""
    value_sql = quote_identifier(value_col)
    bound_exprs = {"_low": f"min({value_sql})", "_high": f"max({value_sql})"}
    materialised = materialise(df, **bound_exprs)
    if by:
        bounds_df = with_group_aggregates(materialised.frame, by, **bound_exprs)
    else:
        bounds_df = materialised.frame.withColumns(
            {
                bound: lit(materialised.totals[bound]).cast("double")
                for bound in bound_exprs
            }
        )
    scaled_sql = (
        f"({value_sql} - _low) / IF(_high > _low, _high - _low, 1) + {LOG_OFFSET}"
    )
    return bounds_df.withColumn(output_col, expr(scaled_sql)).drop(*bound_exprs)


def normalise(
    df: DataFrame, value_col: str, peers: Peers = QUARTER_PEERS
) -> WindowedResult:
    """Apply `compute_z_scores` and add ``nn_rescaled_pr``, the z-score min-max scaled to [0, 1]."""
    z_scores = compute_z_scores(df, value_col, peers)
    scored_df = z_scores.rows if peers.by else z_scores.rows.drop("window_size")
    return WindowedResult(
        scaled_to_unit(scored_df, "rescaled_pr", "nn_rescaled_pr", peers.by),
        z_scores.window_size,
    )


def compute_z_scores_all_ages(
    df: DataFrame, value_col: str, peers: Peers = QUARTER_PEERS
) -> DataFrame:
    """Add ``rescaled_pr`` without dropping the oldest and newest rows.

    Those rows are scored against the first or last complete window and flagged as ``provisional``.
    The score is null where the window has zero variance.
    """
    baselines_df = materialise(
        with_peer_baselines(df, {"peer": value_col}, peers).rows
    ).frame
    boundary_conditions = {
        "first": f"{FRAME_START} = 0",
        "last": f"{FRAME_START} + window_size = group_rows",
    }
    boundary_exprs = {
        f"_{boundary}_{statistic}": f"max(IF({condition}, peer_{statistic}, NULL))"
        for boundary, condition in boundary_conditions.items()
        for statistic in ("mean", "std")
    }
    return with_group_aggregates(baselines_df, peers.by, **boundary_exprs).selectExpr(
        *map(quote_identifier, df.columns),
        f"""CASE WHEN {FRAME_START_OUT_OF_BOUNDS} THEN try_divide({quote_identifier(value_col)} - _first_mean, _first_std)
                 WHEN {FRAME_END_OUT_OF_BOUNDS} THEN try_divide({quote_identifier(value_col)} - _last_mean, _last_std)
                 ELSE peer_z END AS rescaled_pr""",
        f"{FRAME_START_OUT_OF_BOUNDS} OR {FRAME_END_OUT_OF_BOUNDS} AS provisional",
    )
