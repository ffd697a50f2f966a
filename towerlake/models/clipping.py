"""Sigma clipping: repeat outlier removal until convergence to detect outliers masked by larger ones."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    xxhash64,
)

from towerlake.functions.numbers import finite_or_null
from towerlake.operators.skew import choose_join_strategy
from towerlake.schemas import DAILY_GRAIN
from towerlake.sources.scratch import checkpoint

# Relative tolerance for floating-point error, so that volumes on the clipping boundary are retained.
_BOUNDARY_TOLERANCE = 1e-9


def clip_volumes(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Remove volumes beyond ``threshold`` standard deviations per region and day, repeating until convergence.

    Rows are pre-aggregated into counts per volume. Each iteration aggregates those counts for the unconverged
    groups, so no group has to fit in a single task. There is no iteration limit.
    """
    volume = col("data_volume_mb")
    volume_counts = checkpoint(silver.groupBy(*DAILY_GRAIN, volume).count())
    pending = checkpoint(
        volume_counts.groupBy(*DAILY_GRAIN).agg(
            F.sum("count").alias("measurement_count"),
            lit(0).alias("rounds"),
            max_by(volume, struct("count", xxhash64(volume))).alias("commonest"),
            F.min(volume).alias("lower"),
            F.max(volume).alias("upper"),
        )
    )
    join = choose_join_strategy(pending, DAILY_GRAIN, "measurement_count")
    converged = []
    while not converged or not pending.isEmpty():
        stats = checkpoint(
            _compute_clipping_stats(join(volume_counts, pending), threshold)
        )
        converged.append(
            stats.filter(~col("narrows")).drop("narrows", "lower", "upper")
        )
        pending = (
            stats.filter("narrows")
            .withColumn("rounds", col("rounds") + 1)
            .select(pending.columns)
        )
    metric_columns = (
        "measurement_count",
        "removed_rows",
        "rounds",
        "clean_mean_mb",
        "clean_sigma_mb",
    )
    return reduce(DataFrame.union, converged).select(*DAILY_GRAIN, *metric_columns)


def _compute_clipping_stats(volume_counts: DataFrame, threshold: float) -> DataFrame:
    """Compute each group's in-bounds statistics and next bounds, setting ``narrows`` if these clip more values.

    Values are centred on the mode, which lies near the mean, to avoid catastrophic cancellation.
    """
    volume = col("data_volume_mb")
    count = col("count")
    origin = least(greatest("commonest", "lower"), col("upper"))
    deviation = volume - origin
    inliers = volume_counts.filter(volume.between(col("lower"), col("upper")))
    stats = inliers.groupBy(
        *DAILY_GRAIN, "measurement_count", "rounds", origin.alias("commonest")
    ).agg(
        F.sum(count).alias("rows"),
        (F.sum(count * deviation) / F.sum(count)).alias("offset"),
        F.sum(count * deviation * deviation).alias("squares"),
        F.min(volume).alias("lowest"),
        F.max(volume).alias("highest"),
    )
    num_rows, offset, min_volume, max_volume = (
        col(name) for name in ("rows", "offset", "lowest", "highest")
    )
    mean = when(min_volume < max_volume, col("commonest") + offset).otherwise(
        min_volume
    )
    variance = greatest(col("squares") - num_rows * offset * offset, lit(0.0)) / (
        num_rows - 1
    )
    sigma = when(min_volume < max_volume, sqrt(variance)).when(num_rows > 1, 0.0)
    cutoff = when(
        finite_or_null(sigma) > 0, threshold * sigma * (1 + _BOUNDARY_TOLERANCE)
    )
    lower = greatest(min_volume, finite_or_null(mean - cutoff))
    upper = least(max_volume, finite_or_null(mean + cutoff))
    return stats.select(
        *DAILY_GRAIN,
        "measurement_count",
        "rounds",
        "commonest",
        (col("measurement_count") - num_rows).alias("removed_rows"),
        mean.alias("clean_mean_mb"),
        sigma.alias("clean_sigma_mb"),
        lower.alias("lower"),
        upper.alias("upper"),
        ((lower > min_volume) | (upper < max_volume)).alias("narrows"),
    )
