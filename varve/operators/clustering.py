"""K-means clustering with multiple restarts to reduce sensitivity to initialisation."""

import functools
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.concurrency import run_concurrently
from varve.operators.ranking import top
from varve.scratch import checkpoint

RESTARTS = 8


def cluster(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Cluster on the unscaled `columns`, adding a zero-based `cluster_no` and the `distance` to its centroid.

    Produces fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    df = checkpoint(df)
    distinct_points = df.select(*columns).distinct()
    if distinct_points.count() <= k:
        labels = top(distinct_points, columns, k, "cluster_no").withColumn(
            "cluster_no", F.col("cluster_no") - 1
        )
        labelled = df.join(F.broadcast(labels), list(columns))
    else:
        features_df = VectorAssembler(
            inputCols=list(columns), outputCol="features"
        ).transform(df)
        labelled = _fit_best_kmeans(features_df, k).transform(features_df)

    # Safe to broadcast: like `labels` above, this has at most k rows.
    centroids = labelled.groupBy("cluster_no").agg(
        F.array(*map(F.avg, columns)).alias("_mean")
    )
    deltas = (F.col(name) - F.col("_mean")[index] for index, name in enumerate(columns))
    distance = functools.reduce(F.hypot, deltas, F.lit(0.0))
    return labelled.join(F.broadcast(centroids), "cluster_no").select(
        *df.columns, "cluster_no", distance.alias("distance")
    )


def _fit_best_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit several seeds concurrently and return the lowest-cost model, as one run can hit a poor local optimum."""
    runs = (
        KMeans(k=k, seed=seed, predictionCol="cluster_no") for seed in range(RESTARTS)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(functools.partial(run.fit, features_df) for run in runs)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
