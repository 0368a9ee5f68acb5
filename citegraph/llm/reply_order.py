"""Depth-first ordering of reply trees of arbitrary depth and fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from citegraph.operators.joins import get_rows_per_salt_bucket, union_all
from citegraph.runtime.checkpoints import materialise_as_parquet


def with_previous_position(df: DataFrame, key: str, is_candidate: Column) -> DataFrame:
    """Add ``previous``: the nearest preceding ``position`` with the same key where ``is_candidate`` is true.

    To avoid shuffling all rows of a hot key to one partition, the window runs over buckets of consecutive
    positions. Only the last candidate in each bucket is carried forward to later buckets.
    """
    bucketed_df = df.withColumn(
        "stretch", expr(f"position DIV {get_rows_per_salt_bucket(df.sparkSession)}")
    )
    last_candidate = F.max(when(is_candidate, col("position")))
    bucket_window = (
        Window.partitionBy(key, "stretch")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carry_window = (
        Window.partitionBy(key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_max_df = bucketed_df.groupBy(key, "stretch").agg(
        last_candidate.alias("handed_on")
    )
    carry_df = bucket_max_df.withColumn(
        "handed_on", F.max("handed_on").over(carry_window)
    ).where("handed_on IS NOT NULL")
    joined_df = bucketed_df.withColumn(
        "previous", last_candidate.over(bucket_window)
    ).join(carry_df, [key, "stretch"], "left")
    return joined_df.withColumn("previous", coalesce("previous", "handed_on")).drop(
        "stretch", "handed_on"
    )


def compute_thread_order(replies_df: DataFrame) -> DataFrame:
    """Compute the depth-first order of every ``position`` and ``parent`` in a materialised table of replies.

    Parents must precede their replies in position. Returns ``position``, ``thread`` (the root's position),
    ``depth`` and ``turn``. Turns follow a pre-order traversal that visits siblings earliest first.

    An Euler tour of a tree enters and exits each message once. Its steps form a linked list, which is ranked
    by pointer jumping (Tarjan and Vishkin, 1985) in O(log n) joins, where n is the size of the largest thread.
    Each step has at most one successor, so the joins have no hot keys.
    """
    siblings_df = with_previous_position(replies_df, "parent", lit(True))
    last_replies_df = replies_df.groupBy(col("parent").alias("message")).agg(
        F.max("position").alias("last_reply")
    )
    nodes_df = siblings_df.withColumnRenamed("position", "message").join(
        last_replies_df, "message", "full"
    )
    # Step 2m enters message m and step 2m + 1 exits it. Partial sums cover the tour interval (`back`, `step`].
    steps_df = nodes_df.selectExpr("""inline(array(
        struct(2 * message AS step, coalesce(2 * previous + 1, 2 * parent) AS back,
               message AS thread, 1L AS entered, 1L AS depth, false AS retired),
        struct(2 * message + 1 AS step, coalesce(2 * last_reply + 1, 2 * message) AS back,
               message AS thread, 0L AS entered, -1L AS depth, false AS retired)))""")

    tour = materialise_as_parquet(steps_df, open="count(back)")
    retired_dfs = []
    while tour.totals["open"]:
        retired_dfs.append(tour.frame.where("retired"))
        tour = materialise_as_parquet(
            _jump_pointers(tour.frame.where("NOT retired")), open="count(back)"
        )
    entry_steps_df = union_all([*retired_dfs, tour.frame]).where("step % 2 = 0")
    return entry_steps_df.selectExpr(
        "step DIV 2 AS position", "thread", "entered - 1 AS turn", "depth - 1 AS depth"
    )


def _jump_pointers(steps_df: DataFrame) -> DataFrame:
    """Run one round of pointer jumping. A resolved step is marked ``retired`` once no step points to it."""
    successors_df = steps_df.where("back IS NOT NULL").selectExpr(
        "back AS step", "struct(step, entered, depth) AS follower"
    )
    updated_df = steps_df.join(successors_df, "step", "left").selectExpr(
        """inline(array(
        struct(follower.step AS step, back, thread,
               entered + follower.entered AS entered, depth + follower.depth AS depth, false AS retired),
        struct(IF(back IS NULL, step, NULL) AS step, back, thread, entered, depth, follower IS NULL AS retired)))"""
    )
    return updated_df.where("step IS NOT NULL")
