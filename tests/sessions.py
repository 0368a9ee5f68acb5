"""Test helpers for creating small DataFrames and custom-configured Spark sessions."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citegraph.operators.joins import BROADCAST_SETTING, SALT_BUCKET_SETTING


def make_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session with lookup table broadcasts disabled and a salting threshold of 40 rows per key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(SALT_BUCKET_SETTING, 40)
    return session


def make_low_broadcast_threshold_session(spark: SparkSession) -> SparkSession:
    """Create a session in which a table of 1,000 works exceeds the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set(BROADCAST_SETTING, 10_000)
    return session


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_edges_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return table(spark, "source bigint, target bigint", edges)


@contextmanager
def track_jobs(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the Spark ``jobs`` and ``stages`` run in the ``with`` block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ),
    )
    counts.jobs, counts.stages = len(job_ids), sum(
        stage.numCompletedTasks > 0 for stage in stages
    )


def get_shuffle_metrics(spark: SparkSession, job_group: str) -> SimpleNamespace:
    """Return the total shuffle write ``rows`` and ``bytes`` for a job group."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return SimpleNamespace(
        rows=sum(stage.shuffleWriteRecords() for stage in stages),
        bytes=sum(stage.shuffleWriteBytes() for stage in stages),
    )


@contextmanager
def track_shuffles(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Track shuffles in the ``with`` block. The yielded object is populated from `get_shuffle_metrics` on exit."""
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    vars(metrics).update(vars(get_shuffle_metrics(spark, job_group)))
