"""K-means clustering of towers by time-of-day load profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, try_divide, when

from towerlake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
SHARE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")


def compute_load_shares(silver: DataFrame) -> DataFrame:
    """Compute the share of each tower's traffic in each quarter of the day, excluding volume anomalies."""
    volume = col("data_volume_mb")
    quarter = floor(col("event_hour") / 6)
    shares = [
        try_divide(
            F.sum(when(quarter == index, volume).otherwise(0.0)), F.sum(volume)
        ).alias(name)
        for index, name in enumerate(SHARE_COLUMNS)
    ]
    return (
        silver.filter(~col("is_volume_anomaly"))
        .groupBy("tower_id")
        .agg(*shares)
        .dropna()
    )


def cluster_towers(
    silver: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` to the load shares of every tower that has traffic."""
    load_shares = checkpoint(compute_load_shares(silver))
    # Spark's k-means fails unless there are at least two distinct points.
    if load_shares.select(*SHARE_COLUMNS).distinct().count() < 2:
        return load_shares.withColumn("cluster_id", lit(0))
    features_df = load_shares.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-7,
        predictionCol="cluster_id",
    ).fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "The tower clusters had not settled after %d iterations", MAX_ITERATIONS
        )
    return model.transform(features_df).drop("features")
