"""Cluster calls by their network conditions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.functions.numbers import is_finite
from callgauge.session import run_concurrently
from callgauge.sources.scratch import cached


@dataclass(frozen=True)
class ConditionClusters:
    """Cluster ``centres`` in the feature space of log-transformed, standardized ``measures``."""

    measures: Sequence[str]
    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def point(self) -> list[Column]:
        """Return the standardized feature columns; a zero-variance measure maps to 0."""
        return [
            (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.measures, self.means, self.spreads)
        ]

    def nearest(self) -> Column:
        """Return the index of each row's nearest centroid."""
        if not self.centres:
            return F.lit(0)
        point = self.point()
        distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(point, centroid))
                for centroid in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def filter_valid_measures(calls: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the rows whose ``measures`` are all finite and non-negative."""
    return calls.filter(
        reduce(and_, (is_finite(name) & (F.col(name) >= 0) for name in measures))
    )


def fit_condition_clusters(
    calls: DataFrame, measures: Sequence[str], num_clusters: int = 4, num_runs: int = 3
) -> ConditionClusters:
    """Run k-means on rows from ``filter_valid_measures``, keeping the lowest-cost seeded run.

    The input is scanned for scaling statistics and again to deduplicate points, which are then
    weighted by their counts. Clusters are ordered from the best network conditions to the worst.
    """
    log_features = [F.log1p(name) for name in measures]
    row_count, means, stddevs = calls.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(
            *(
                F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)
                for x in log_features
            )
        ),
    ).first()
    scaler = ConditionClusters(measures, means, stddevs)
    if not row_count:
        return scaler

    point_counts = calls.groupBy(*measures).agg(F.count("*").alias("rows"))
    features = array_to_vector(F.array(*scaler.point())).alias("features")
    with cached(point_counts.select(features, "rows")) as points:
        estimators = [
            KMeans(k=num_clusters, weightCol="rows", seed=seed)
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            calls.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )
    return ConditionClusters(measures, means, stddevs, centroids)
