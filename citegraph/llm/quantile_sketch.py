"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmically spaced buckets (Masson, Rim and Lee, "DDSketch: a fast
and fully-mergeable quantile sketch with relative-error guarantees", 2019). Merging sums the counts, so it is
exact: quantiles do not depend on partitioning, retries or merge order. A sketch uses about 115 buckets per
order of magnitude between its smallest and largest value, regardless of the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sentinel bucket for exactly 0; sorts below the bucket of every positive double.
ZERO_BUCKET = -100_000


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Build one sketch per group as rows of ``bucket`` and ``count``, ignoring null values."""
    bucket = when(
        value > 0, ceil(log(value) / math.log(BUCKET_GROWTH_FACTOR))
    ).otherwise(ZERO_BUCKET)
    return (
        df.where(value.isNotNull()).groupBy(*group_cols, bucket.alias("bucket")).count()
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``group_cols`` values, for example across sources or runs."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each merged sketch's ``count`` and one quantile estimate per named probability.

    Each estimate is the smallest bucket value whose cumulative fraction reaches that probability.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)
    bucket_value = (
        2 * F.pow(BUCKET_GROWTH_FACTOR, col("bucket")) / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = [
        F.min(when(col("covered") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        sketches_df.withColumn("covered", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
