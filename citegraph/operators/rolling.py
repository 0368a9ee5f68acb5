"""Rolling mean and standard deviation over a centred row frame, at a cost independent of frame size.

A naive sliding window runs in a single task and re-aggregates the whole frame for every row. Prefix
sums avoid that, but subtracting them loses precision for all small values after an outlier. Instead,
the series is split into *blocks* one frame wide, and each block into *tiles* of bounded size. A frame
that starts in tile t is then the sum of three partial aggregates, none of which needs a subtraction:

    head: the rest of tile t                    (a running aggregate from the end of that tile)
    core: the complete tiles that follow        (shared by all frames starting in tile t)
    tail: the start of tile t in the next block (a running aggregate from the start of that tile)

The parts are merged as in Chan, Golub and LeVeque, "Algorithms for computing the sample variance"
(1983). No window partition covers more than one tile of rows, even if a frame spans a third of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citegraph.functions.columns import aliased_exprs, quote_identifier
from citegraph.operators.joins import get_rows_per_salt_bucket

# If a frame's range is within this fraction of its largest magnitude, its variance is treated as rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-12

FRAME_START = "position - window_size DIV 2"
FRAME_START_OUT_OF_BOUNDS = f"{FRAME_START} < 0"
FRAME_END_OUT_OF_BOUNDS = f"{FRAME_START} + window_size > group_rows"

_MOMENTS = {
    "n": "count",
    "mean": "avg",
    "variance": "var_pop",
    "low": "min",
    "high": "max",
}


def with_rolling_moments(
    df: DataFrame, measures: Mapping[str, str], *, widest: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<name>_mean`` and ``<name>_std`` for every ``name: column`` in ``measures``.

    ``df`` must have a zero-based ``position`` and a ``window_size`` (W) for each ``by`` group, and
    ``widest`` is the maximum W. The frame of row i spans rows i - W div 2 to i + (W - 1) div 2. Both
    results are null if the frame is out of bounds or contains a null, NaN or infinite value. The sample
    standard deviation is null for W = 1, and exactly 0 for a constant frame. Deviations are squared, so
    a measure whose spread lies outside 1e-150 to 1e150 must be rescaled first.
    """
    tiling = _Tiling(
        [quote_identifier(name) for name in by],
        get_rows_per_salt_bucket(df.sparkSession),
    )
    finite_exprs = {
        name: _finite_or_null_sql(column) for name, column in measures.items()
    }
    values_df = df.select(
        *tiling.groups, "position", "window_size", *aliased_exprs(**finite_exprs)
    )

    parts, moments_df = ["head", "tail"], _compute_head_tail_moments(
        values_df, list(measures), tiling
    )
    if widest > tiling.most_rows:
        parts += ["core_head", "core_tail"]
        moments_df = moments_df.join(
            _compute_core_moments(values_df, list(measures), tiling).hint("merge"),
            [*by, "tile"],
        )
    for name in measures:
        moments_df = _merge_partial_moments(
            moments_df, name, [f"{name}_{part}" for part in parts]
        )

    output_cols = [
        f"{name}_{statistic}" for name in measures for statistic in ("mean", "std")
    ]
    centred_df = moments_df.selectExpr(
        *tiling.groups, "position + window_size DIV 2 AS position", *output_cols
    )
    return df.join(centred_df.hint("merge"), [*by, "position"], "left").select(
        *map(quote_identifier, df.columns), *output_cols
    )


@dataclass(frozen=True)
class _Tiling:
    """Builds the SQL that splits each group into tiles. Tile sizes within a block differ by at most one row."""

    groups: Sequence[str]
    most_rows: int

    @property
    def tiles_per_block(self) -> str:
        return f"((window_size + {self.most_rows - 1}) DIV {self.most_rows})"

    @property
    def tile(self) -> str:
        tile_count_sql = self.tiles_per_block
        return f"position DIV window_size * {tile_count_sql} + position % window_size * {tile_count_sql} DIV window_size"

    def running(
        self, partition_key: str, order_by: str, last: str = "1 PRECEDING"
    ) -> str:
        partition_by = ", ".join([*self.groups, partition_key])
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {last})"


def _finite_or_null_sql(column: str) -> str:
    value_sql = f"CAST({quote_identifier(column)} AS DOUBLE)"
    return f"CASE WHEN abs({value_sql}) < double('inf') THEN {value_sql} END"


def _duplicate_to_previous_block(
    df: DataFrame, index_col: str, block: str
) -> DataFrame:
    """Emit each row at its own index with ``is_head`` true, and one ``block`` earlier with ``is_head`` false."""
    stack_sql = f"stack(2, true, {index_col}, false, {index_col} - {block}) AS (is_head, {index_col})"
    return df.selectExpr(f"* EXCEPT ({index_col})", stack_sql).where(
        f"{index_col} >= 0"
    )


def _compute_head_tail_moments(
    values_df: DataFrame, measure_names: Sequence[str], tiling: _Tiling
) -> DataFrame:
    """Compute the head and tail moments for every ``position`` at which a frame could start."""
    tiled_df = _duplicate_to_previous_block(
        values_df, "position", "window_size"
    ).withColumn("tile", expr(tiling.tile))
    head_exprs = {
        f"{name}_head": f"max(IF(is_head, {name}, NULL))" for name in measure_names
    }
    tail_exprs = {
        f"{name}_tail": f"max(IF(is_head, NULL, {name}))" for name in measure_names
    }
    frame_starts_df = (
        tiled_df.repartition(*tiling.groups, "tile")
        .groupBy(*tiling.groups, "tile", "position", "window_size")
        .agg(*aliased_exprs(**head_exprs, **tail_exprs))
    )
    windows = dict.fromkeys(
        head_exprs, tiling.running("tile", "position DESC", last="CURRENT ROW")
    )
    windows |= dict.fromkeys(tail_exprs, tiling.running("tile", "position"))
    moment_exprs = (
        f"{aggregate}({part}) {window} AS {part}_{moment}"
        for part, window in windows.items()
        for moment, aggregate in _MOMENTS.items()
    )
    return frame_starts_df.selectExpr("*", *moment_exprs)


def _compute_core_moments(
    values_df: DataFrame, measure_names: Sequence[str], tiling: _Tiling
) -> DataFrame:
    """For each tile, compute the moments of the later tiles in its block and the earlier tiles in the next block."""
    moment_exprs = {
        f"{name}_{moment}": f"{aggregate}({name})"
        for name in measure_names
        for moment, aggregate in _MOMENTS.items()
    }
    grouped_by_tile = values_df.groupBy(
        *tiling.groups, *aliased_exprs(tiles=tiling.tiles_per_block, tile=tiling.tile)
    )
    tiles_df = _duplicate_to_previous_block(
        grouped_by_tile.agg(*aliased_exprs(**moment_exprs)), "tile", "tiles"
    )

    following_window, preceding_window = (
        tiling.running("tile DIV tiles", f"tile {direction}, is_head DESC")
        for direction in ("DESC", "ASC")
    )
    for name in measure_names:
        tiles_df = _pool_tile_moments(
            tiles_df, name, "is_head", following_window, f"{name}_core_head"
        )
        tiles_df = _pool_tile_moments(
            tiles_df, name, "NOT is_head", preceding_window, f"{name}_core_tail"
        )
    return tiles_df.where("is_head").drop("is_head", "tiles", *moment_exprs)


def _pool_tile_moments(
    tiles_df: DataFrame, name: str, condition: str, window: str, output_prefix: str
) -> DataFrame:
    """Pool the moments of the tiles in ``window`` that match ``condition`` into ``<output_prefix>_*`` columns.

    Means are shifted by the first pooled tile's mean, which keeps the sums of squares small.
    """
    n, mean, variance, minimum, maximum = (
        f"IF({condition}, {name}_{moment}, NULL)" for moment in _MOMENTS
    )
    anchored_df = tiles_df.withColumn(
        "anchor", expr(f"coalesce(first({mean}, true) {window}, {mean})")
    )
    count_sql = f"sum({n}) {window}"
    mean_shift_sql = f"try_divide(sum({n} * ({mean} - anchor)) {window}, {count_sql})"
    mean_square_sql = f"try_divide(sum({n} * ({variance} + pow({mean} - anchor, 2))) {window}, {count_sql})"
    pooled_exprs = {
        "n": count_sql,
        "mean": f"anchor + {mean_shift_sql}",
        "variance": f"greatest({mean_square_sql} - pow({mean_shift_sql}, 2), 0D)",
        "low": f"min({minimum}) {window}",
        "high": f"max({maximum}) {window}",
    }
    return anchored_df.selectExpr(
        "* EXCEPT (anchor)",
        *(f"{sql} AS {output_prefix}_{moment}" for moment, sql in pooled_exprs.items()),
    )


def _merge_partial_moments(
    moments_df: DataFrame, name: str, parts: Sequence[str]
) -> DataFrame:
    def sum_parts(template: str) -> str:
        return (
            "("
            + " + ".join(
                f"coalesce({template.format(part=part, whole=name)}, 0)"
                for part in parts
            )
            + ")"
        )

    mean_sql = f"CASE WHEN {sum_parts('{part}_n')} = window_size THEN {sum_parts('{part}_n / window_size * {part}_mean')} END"
    sum_squares_sql = sum_parts(
        "{part}_n * ({part}_variance + pow({part}_mean - {whole}_mean, 2))"
    )
    min_sql = f"least({', '.join(f'{part}_low' for part in parts)})"
    max_sql = f"greatest({', '.join(f'{part}_high' for part in parts)})"
    std_sql = f"""CASE
        WHEN {name}_mean IS NULL OR window_size = 1 THEN NULL
        WHEN {max_sql} - {min_sql} <= {ZERO_VARIANCE_TOLERANCE} * greatest(abs({min_sql}), abs({max_sql})) THEN 0D
        ELSE sqrt({sum_squares_sql} / (window_size - 1)) END"""
    return moments_df.withColumn(f"{name}_mean", expr(mean_sql)).withColumn(
        f"{name}_std", expr(std_sql)
    )
