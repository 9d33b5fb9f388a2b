"""Cluster symbols by hourly trading activity using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import utc_hour
from tallymill.functions.trades import id_group, count_distinct_ids_in_group
from tallymill.scratch import materialize

HOURS = range(24)
MAX_ATTEMPTS = 20


def compute_hourly_profiles(trades: DataFrame) -> DataFrame:
    """Return each symbol's ``num_trades``, ``peak_hour`` (UTC) and ``profile``, the fraction of its trades per hour."""
    return (
        trades.groupBy("symbol", utc_hour("timestamp").alias("hour"), id_group())
        .agg(count_distinct_ids_in_group().alias("count"))
        .groupBy("symbol", "hour")
        .agg(F.sum("count").alias("count"))
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("num_trades"),
            F.expr("min(struct(-count, hour)).hour").alias("peak_hour"),
            F.expr("map_from_entries(collect_list(struct(hour, count)))").alias(
                "counts"
            ),
        )
        .withColumn(
            "profile",
            F.expr(
                f"transform(sequence(0, {HOURS[-1]}), h -> zeroifnull(counts[h]) / num_trades)"
            ),
        )
        .drop("counts")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            initSteps=2 + attempt,
            tol=0.0,
            maxIter=1000,
            seed=seed + attempt,
        )
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"Found no {num_clusters} non-empty clusters in {MAX_ATTEMPTS} attempts"
    )


def cluster_by_activity(
    trades: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each symbol's ``cluster`` and the Euclidean ``distance`` from its profile to the cluster centroid.

    There are fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(compute_hourly_profiles(trades))
    assigned = _assign_clusters(
        profiles, min(num_clusters, profiles.select("profile").distinct().count()), seed
    )
    centroid = F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})")
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, mean, (x, y) -> pow(x - y, 2)), 0D, (sum, x) -> sum + x))"
    )
    return assigned.join(
        assigned.groupBy("cluster").agg(centroid.alias("mean")), "cluster"
    ).select("symbol", "num_trades", "peak_hour", "cluster", distance.alias("distance"))
