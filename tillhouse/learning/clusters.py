"""Behavioural user segmentation by clustering, as an alternative to segments assigned by key."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.clock import event_date
from tillhouse.functions.events import filter_events_with_valid_time
from tillhouse.functions.measures import activity_aggregates, sum_columns
from tillhouse.session import materialize, run_concurrently

BEHAVIOUR_FEATURES = ("views", "carts", "purchases", "active_days")


@dataclass(frozen=True)
class Segmentation:
    """Clustering result with each user's behavioural features and `cluster_no`."""

    users: DataFrame

    def clusters(self) -> DataFrame:
        """Return each cluster's `users` count and its centroid, converted from log scale back to counts."""
        centroid = (expm1(avg(log1p(name))).alias(name) for name in BEHAVIOUR_FEATURES)
        return self.users.groupBy("cluster_no").agg(
            count("*").alias("users"), *centroid
        )


def segment_by_behaviour(
    raw_events: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> Segmentation:
    """Cluster users with k-means on standardised log counts, numbering clusters from least to most active.

    Many users have identical counts, so the model is fitted on distinct points weighted by frequency.
    It is fitted with `num_runs` different seeds, and the model with the lowest training cost is kept.
    """
    user_days = (
        filter_events_with_valid_time(raw_events, "user_key")
        .groupBy("user_key", event_date())
        .agg(*activity_aggregates())
    )
    users = materialize(
        user_days.groupBy("user_key").agg(
            *sum_columns("views", "carts", "purchases"), count("*").alias("active_days")
        ),
        "behaviour",
    )
    if users.isEmpty():
        return Segmentation(users.withColumn("cluster_no", lit(0)))

    feature_vector = _standardise_features(
        users, [log1p(name) for name in BEHAVIOUR_FEATURES]
    )
    points = materialize(
        users.groupBy(*BEHAVIOUR_FEATURES).count(), "points"
    ).withColumn("features", feature_vector)
    # Unlike the block solver, the row solver handles inputs with fewer distinct points than clusters.
    k_means = partial(KMeans, k=num_clusters, weightCol="count", tol=1e-3, solver="row")
    fit_tasks = (partial(k_means(seed=seed).fit, points) for seed in range(num_runs))
    model = min(
        run_concurrently(raw_events.sparkSession, fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )

    clusters_by_activity = np.argsort(np.sum(model.clusterCenters(), axis=1)).tolist()
    cluster_no = (
        array_position(lit(clusters_by_activity), col("prediction")) - 1
    ).cast("int")
    predictions = model.transform(users.withColumn("features", feature_vector))
    return Segmentation(
        predictions.select(*users.columns, cluster_no.alias("cluster_no"))
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of `features` scaled to zero mean and unit variance over `df`. Constant features become 0."""
    means, stddevs = df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    )
    return array_to_vector(array(*scaled))
