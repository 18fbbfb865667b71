"""K-means clustering of abandoned carts by size, view count and value."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from cartflow.models.saved import SavedModel
from cartflow.schemas import CART_KEY
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded

CLUSTER_FEATURES = ("cart_count", "view_count", "total_cart_value")


def _scale_factor(trait: Column) -> Column:
    """Return the factor that scales a feature to unit variance, or 0 if it is constant."""
    return when(F.max(trait) > F.min(trait), 1 / stddev_pop(trait)).otherwise(0.0)


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(feature) - mean) * scale
        for feature, mean, scale in zip(CLUSTER_FEATURES, means, scales)
    ]


@dataclass(frozen=True)
class CartClusterModel(SavedModel):
    """Standardization parameters for the log1p features, and the cluster centres in that space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, carts: DataFrame, num_clusters: int = 4, seed: int = 0) -> Self:
        """Fit k-means to the carts.

        Identical carts are pre-aggregated into weighted points, so iterations scan far fewer rows.
        """
        log_features = [log1p(feature) for feature in CLUSTER_FEATURES]
        stats = carts.agg(
            count("*"),
            array(*map(avg, log_features)),
            array(*map(_scale_factor, log_features)),
        )
        num_rows, means, scales = stats.first()
        if not num_rows:
            origin = [0.0] * len(CLUSTER_FEATURES)
            return cls(origin, origin, [origin])
        points = (
            carts.groupBy(*CLUSTER_FEATURES)
            .agg(count("*").alias("carts"))
            .select(
                array_to_vector(array(*_standardize_features(means, scales))).alias(
                    "features"
                ),
                "carts",
            )
        )
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="carts",
            maxIter=100,
            tol=1e-3,
            solver="row",
        )
        model = k_means.fit(points)
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    def cluster(self) -> Column:
        """Return the index of the cluster centre nearest to a cart."""
        point = _standardize_features(self.means, self.scales)
        distances = [
            struct(
                sum((x - c) * (x - c) for x, c in zip(point, centre)).alias("distance"),
                lit(cluster_id).alias("number"),
            )
            for cluster_id, centre in enumerate(self.centres)
        ]
        return array_min(array(*distances))["number"]


def filter_clusterable_carts(scored: DataFrame) -> DataFrame:
    """Keep carts whose clustering features are all present and non-negative."""
    non_null = scored.dropna(subset=list(CLUSTER_FEATURES))
    return non_null.where(least(*CLUSTER_FEATURES) >= 0).select(
        *CART_KEY, *CLUSTER_FEATURES
    )


def cart_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign archived carts to four k-means clusters, as an alternative to score segments.

    Returns one row per cart with non-null, non-negative counts and value, with its ``cluster``.
    The scaling parameters and centres are saved, and the reloaded model assigns the clusters.
    """
    carts = filter_clusterable_carts(recorded.scored_archive(spark, data_dir))
    path = f"{new_workspace_path(spark, 'model')}/clusters.json"
    CartClusterModel.fit(carts).save(spark, path)
    return carts.withColumn("cluster", CartClusterModel.load(spark, path).cluster())
