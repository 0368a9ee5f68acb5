"""Bootstrap confidence intervals for group means, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile

from citegraph.functions.columns import aliased_exprs
from citegraph.operators.ordering import with_group_position
from citegraph.runtime.checkpoints import materialise
from citegraph.runtime.session import choose_partition_count

POOL_ROWS = 2048

# A draw costs one random number and one array access, far less than processing a row in a join.
DRAWS_PER_ROW_OF_WORK = 200


def bootstrap_mean_intervals(
    df: DataFrame,
    by: Sequence[str],
    *,
    level: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Return each group's ``size``, ``mean``, ``lower_bound`` and ``upper_bound`` from ``(by, value)`` rows.

    This is the standard bootstrap at any group size. Each group is chunked into pools, and each replicate's draws
    are allocated to them by recursive binomial splitting. Every pool recomputes the splits on its own path from
    the same seeds, so the draw counts sum to the group size without any coordination between pools.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each pool with its resampled sum per replicate. Nested so that executors need not import it."""
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            group_seed, pool_index, size = (
                row[name][0].as_py() for name in ("stream", "number", "group_rows")
            )
            group_seed, start, stop, draws = (
                group_seed % 2**64,
                0,
                -(-size // pool_rows),
                np.full(replicates, size),
            )
            while stop - start > 1:
                mid = (start + stop) // 2
                left_fraction = (
                    (mid - start)
                    * pool_rows
                    / (min(stop * pool_rows, size) - start * pool_rows)
                )
                left_draws = np.random.default_rng([group_seed, start, stop]).binomial(
                    draws, left_fraction
                )
                start, stop, draws = (
                    (start, mid, left_draws)
                    if pool_index < mid
                    else (mid, stop, draws - left_draws)
                )
            pool, rng = row["pool"][0].values.to_numpy(), np.random.default_rng(
                [group_seed, start, stop]
            )
            sums = [pool[rng.integers(len(pool), size=count)].sum() for count in draws]
            yield row.drop_columns("pool").append_column(
                "pool", pa.array([sums], row["pool"].type)
            )

    materialised = materialise(df.selectExpr(*by, "CAST(value AS DOUBLE)"))
    ranked = with_group_position(materialised.frame, by, ["value"])
    pool_keys = aliased_exprs(
        stream=f"xxhash64({', '.join([f'{seed:d}', *by])})",
        number=f"position DIV {pool_rows:d}",
    )
    pools = ranked.groupBy(*by, "group_rows", *pool_keys).agg(
        *aliased_exprs(pool="sort_array(collect_list(value))")
    )
    num_partitions = choose_partition_count(
        df.sparkSession, materialised.rows * replicates // DRAWS_PER_ROW_OF_WORK
    )
    resampled = pools.repartition(num_partitions, "stream", "number").mapInArrow(
        resample, pools.schema
    )

    partial_sums = resampled.selectExpr(
        *by, "group_rows", "posexplode(pool) AS (replicate, total)"
    )
    means = partial_sums.groupBy(*by, "replicate").agg(
        *aliased_exprs(resampled="sum(total / group_rows)")
    )
    tail_prob = (1 - level) / 2
    bounds = means.groupBy(*by).agg(
        percentile("resampled", [tail_prob, 1 - tail_prob]).alias("bounds")
    )
    observed = materialised.frame.groupBy(*by).agg(
        *aliased_exprs(size="count(1)", mean="avg(value)")
    )
    return observed.join(bounds, list(by)).selectExpr(
        *by, "size", "mean", "bounds[0] AS lower_bound", "bounds[1] AS upper_bound"
    )
