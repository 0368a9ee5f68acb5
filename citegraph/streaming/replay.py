"""Backfill a streaming job by replaying stored tables in their original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citegraph.functions.columns import quote_identifier
from citegraph.runtime.session import run_concurrently, override_session_settings
from citegraph.sources import files
from citegraph.sources.extract import BULK_COPY_SETTINGS

DEFAULT_NUM_BATCHES = 3

# Low percentile accuracy is enough because batches only need to be roughly equal in size.
BOUNDARY_ACCURACY = 100


@dataclass(frozen=True)
class ReplaySource:
    """Stored ``rows`` to replay into the ``inbox`` directory, ordered by the timestamp column ``arrived_at``."""

    rows: DataFrame
    arrived_at: str
    inbox: str


def replay(
    sources: Sequence[ReplaySource],
    start_query: Callable[[], StreamingQuery],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay the sources in ``deliveries`` batches, running the job to completion after each batch.

    ``start_query`` must use the same checkpoint on every call and must not set a trigger interval.
    """
    spark = sources[0].rows.sparkSession
    with override_session_settings(spark, BULK_COPY_SETTINGS):
        staging_dirs = run_concurrently(
            spark, [partial(_stage_batches, source, deliveries) for source in sources]
        )
    for batch_index in range(deliveries):
        for source, staging_dir in zip(sources, staging_dirs):
            staging_path = f"{staging_dir}/delivery={batch_index}"
            target_path = f"{source.inbox}/delivery-{batch_index}"
            if files.exists(spark, staging_path):
                files.move(spark, staging_path, target_path)
            else:
                source.rows.limit(0).write.parquet(target_path)
        start_query().awaitTermination()


def _stage_batches(backlog: ReplaySource, deliveries: int) -> str:
    """Stage rows next to the input directory, partitioned by batch. Null timestamps go in the first batch."""
    arrival_col = quote_identifier(backlog.arrived_at)
    quantiles = ", ".join(f"{i / deliveries}D" for i in range(1, deliveries + 1))
    day_expr = f"unix_date(CAST({arrival_col} AS DATE))"
    (boundaries,) = backlog.rows.selectExpr(
        f"percentile_approx({day_expr}, array({quantiles}), {BOUNDARY_ACCURACY})"
    ).first()
    batch_expr = " + ".join(
        [
            "0",
            *(
                f"IF({day_expr} > {boundary}, 1, 0)"
                for boundary in (boundaries or [])[:-1]
            ),
        ]
    )
    staging_dir = f"{backlog.inbox}-waiting"
    backlog.rows.selectExpr("*", f"{batch_expr} AS delivery").write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    return staging_dir
