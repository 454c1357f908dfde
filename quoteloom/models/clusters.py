"""Cluster symbols by their hourly quote activity using k-means."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_position, expr
from pyspark.sql.types import ArrayType

from quoteloom.models.profiles import hourly_counts, hourly_array
from quoteloom.schemas import DOUBLE, INT, build_schema
from quoteloom.sources.datasets import Snapshot

_CENTROIDS_SCHEMA = build_schema(cluster_no=INT, centre=ArrayType(DOUBLE))
_SEEDS = range(10)
_MAX_ITERATIONS = 1000


def build_activity_profiles(quotes: DataFrame) -> DataFrame:
    """Return each symbol's ``profile`` of 24 hourly fractions and its earliest peak hour."""
    return hourly_counts(quotes, "symbol").select(
        "symbol",
        "quote_count",
        expr("int(array_position(counts, array_max(counts)) - 1)").alias("peak_hour"),
        hourly_array("counts[{hour}] / quote_count").alias("profile"),
    )


@dataclass(frozen=True)
class ActivityClusters:
    """Cluster centroids, numbered in order of peak hour."""

    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, num_clusters: int = 3) -> "ActivityClusters":
        """Fit ``num_clusters`` non-empty clusters, capped at the number of distinct profiles."""
        distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
        if len(distinct_profiles) <= num_clusters:
            centroids = [row.profile for row in distinct_profiles]
        elif num_clusters == 1:
            centroids = list(profiles.agg(hourly_array("avg(profile[{hour}])")).first())
        else:
            centroids = _fit_k_means(profiles, num_clusters)
        return cls(
            sorted(
                centroids,
                key=lambda centroid: (centroid.index(max(centroid)), centroid),
            )
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``cluster_no`` of the nearest centroid, including for unseen symbols."""
        distances = ", ".join(
            " + ".join(
                f"pow(profile[{hour}] - {fraction!r}D, 2)"
                for hour, fraction in enumerate(centroid)
            )
            for centroid in self.centres
        )
        nearest = array_position("_distances", array_min("_distances")) - 1
        return profiles.withColumn(
            "_distances", expr(f"array({distances})").cast("array<double>")
        ).select(*profiles.columns, nearest.cast("int").alias("cluster_no"))

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table(
            {"cluster_no": range(len(self.centres)), "centre": self.centres}
        )
        Snapshot(spark, path, _CENTROIDS_SCHEMA).replace(
            spark.createDataFrame(table, _CENTROIDS_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ActivityClusters":
        return cls(
            [
                row.centre
                for row in sorted(
                    Snapshot(spark, path, _CENTROIDS_SCHEMA).read().collect()
                )
            ]
        )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS
        ).fit(vectors)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not settle in {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means found fewer than {num_clusters} clusters from every start"
    )
