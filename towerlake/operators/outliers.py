"""Z-score outlier detection for data volumes within each upload and region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from towerlake.functions.numbers import mean_and_stddev, z_score
from towerlake.operators.skew import join_summary

PEER_GROUP_KEYS = ("_run_date", "region")


def compute_volume_baselines(
    df: DataFrame, keys: Sequence[str] = PEER_GROUP_KEYS
) -> DataFrame:
    """Compute each group's ``row_count``, mean volume ``mu`` and sample standard deviation ``sigma``."""
    mean, stddev = mean_and_stddev(col("data_volume_mb"))
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), mean.alias("mu"), stddev.alias("sigma")
    )


def score_volumes(
    df: DataFrame, baselines: DataFrame, keys: Sequence[str] = PEER_GROUP_KEYS
) -> DataFrame:
    """Add the group's baseline and the row's ``z_score``, which is null for groups with no variance."""
    score = z_score(col("data_volume_mb"), col("mu"), col("sigma"))
    return join_summary(df, baselines, keys).withColumn("z_score", score)


def is_outlier(threshold: float) -> Column:
    """Return whether the absolute ``z_score`` is strictly above the threshold; never null."""
    return coalesce(F.abs("z_score") > threshold, lit(False))


def flag_volume_outliers(
    df: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Add ``is_volume_anomaly``. Outliers are flagged, never dropped."""
    return score_volumes(df, baselines).select(
        *df.columns, is_outlier(threshold).alias("is_volume_anomaly")
    )
