"""Clustering well-cited articles by citation trajectory, from early to delayed impact."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from citegraph.functions.columns import aliased_exprs, sql_array
from citegraph.runtime.checkpoints import materialise

YEARS_PER_SHARE = 2
SHARE_COLUMNS = [
    f"years_{start}_{start + 1}" for start in range(0, 10, YEARS_PER_SHARE)
]


def citation_profiles(
    dated_edges: DataFrame, published_before: int, min_citations: int = 10
) -> DataFrame:
    """Return each well-cited article's first-decade ``citation_count`` and its two-year shares (`SHARE_COLUMNS`)."""
    periods = dated_edges.where(f"year(target_date) < {published_before:d}").selectExpr(
        "target AS id",
        f"(year(source_date) - year(target_date)) DIV {YEARS_PER_SHARE} AS period",
    )
    shares = {
        name: f"count_if(period = {period}) / count(1)"
        for period, name in enumerate(SHARE_COLUMNS)
    }
    profiles = (
        periods.where(f"period < {len(SHARE_COLUMNS)}")
        .groupBy("id")
        .agg(*aliased_exprs(citation_count="count(1)", **shares))
    )
    return profiles.where(f"citation_count >= {min_citations:d}")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id``, numbered in order of increasing mean citation lag."""
    materialised = materialise(profiles)
    if not materialised.rows:
        return materialised.frame.withColumn("cluster_id", lit(0))
    features = array_to_vector(array(*SHARE_COLUMNS))
    # Fit on deduplicated, weighted profiles so that a very common one is not sampled as several initial centres.
    distinct_df = materialise(
        materialised.frame.groupBy(*SHARE_COLUMNS).count().orderBy(*SHARE_COLUMNS)
    ).frame.withColumn("features", features)
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="count", maxIter=100, initSteps=3, tol=5e-4
    ).fit(distinct_df)

    mean_lags = [
        centre @ np.arange(len(SHARE_COLUMNS)) for centre in model.clusterCenters()
    ]
    cluster_ids = sql_array(np.argsort(np.argsort(mean_lags)), "INT")
    assignments = model.transform(materialised.frame.withColumn("features", features))
    return assignments.selectExpr(
        *profiles.columns, f"{cluster_ids}[prediction] AS cluster_id"
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the number of ``articles`` and the mean profile of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        *aliased_exprs(
            articles="count(1)", **{name: f"avg({name})" for name in SHARE_COLUMNS}
        )
    )
