"""Cluster country-years by export composition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.values import total_or_zero
from tradeloom.schemas import EXPORTS, FILING_KEYS
from tradeloom.sources.scratch import materialize

MAX_COMMUNITIES = 1000
MAX_ITERATIONS = 300

_MAX_ATTEMPTS = 20


def cluster_export_profiles(
    yr_communities: DataFrame,
    num_clusters: int = 8,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster country-years with k-means on each community's share of their exports.

    No cluster is empty, and there are fewer than `num_clusters` only if there are fewer distinct
    profiles. `distance` is the squared distance from a profile to its cluster centroid. The job
    fails if k-means doesn't converge within `max_iterations`.
    """
    exports = yr_communities.where(
        (F.col(EXPORTS) > 0) & F.col("community_code").isNotNull()
    )
    community_codes = (
        exports.select("community_code").distinct().take(MAX_COMMUNITIES + 1)
    )
    if len(community_codes) > MAX_COMMUNITIES:
        raise ValueError(f"a profile can have at most {MAX_COMMUNITIES} communities")
    shares = [
        total_or_zero(EXPORTS, F.col("community_code") == code) / F.sum(EXPORTS)
        for (code,) in sorted(community_codes)
    ]
    profile = F.array(*shares).cast("array<double>").alias("profile")
    profiles = materialize(exports.groupBy(*FILING_KEYS).agg(profile))
    assigned = _assign_clusters(profiles, num_clusters, seed, max_iterations)

    centroid = F.array(*[F.avg(F.col("profile")[i]) for i in range(len(shares))])
    centroids = assigned.groupBy("cluster").agg(
        centroid.cast("array<double>").alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assigned.join(centroids, "cluster").select(
        *FILING_KEYS, "cluster", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, seed: int, max_iterations: int
) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Spark doesn't report why it stopped, so allow one extra iteration to detect non-convergence.
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=max_iterations + 1, tol=1e-9)
    for attempt in range(_MAX_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        if model.summary.numIter > max_iterations:
            raise RuntimeError(f"k-means did not settle in {max_iterations} rounds")
        if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} starts"
    )
