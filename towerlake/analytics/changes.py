"""Detect deviations from each tower's historical behaviour. Windows run over daily aggregates per tower."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
)

from towerlake.functions.numbers import z_score
from towerlake.operators.outliers import is_outlier, score_volumes
from towerlake.operators.projection import evaluate_once
from towerlake.operators.skew import top_per_group
from towerlake.schemas import MEASUREMENT_KEY

TIE_TOLERANCE = 1e-9


def detect_baseline_anomalies(
    silver: DataFrame, lookback_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Return measurements whose volume is an outlier against the tower's rows from the previous ``lookback_days``."""
    volume = col("data_volume_mb")
    daily = silver.groupBy("tower_id", "event_date").agg(
        count("*").alias("row_count"),
        avg(volume).alias("mean"),
        var_pop(volume).alias("variance"),
        F.min(volume).alias("lowest"),
        F.max(volume).alias("highest"),
    )
    lookback = (
        Window.partitionBy("tower_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    rolling_stats = daily.withColumns(
        {
            "past": collect_list(struct("row_count", "mean", "variance")).over(
                lookback
            ),
            "baseline_rows": F.sum("row_count").over(lookback),
            "mu": F.sum(col("row_count") * col("mean")).over(lookback)
            / F.sum("row_count").over(lookback),
            "varies": F.min("lowest").over(lookback) < F.max("highest").over(lookback),
        }
    )
    # Pool the daily variances to avoid the catastrophic cancellation of raw sums of squares.
    sum_sq_dev = aggregate(
        "past",
        lit(0.0),
        lambda acc, day: acc
        + day.row_count * (day.variance + (day.mean - col("mu")) ** 2),
    )
    baselines = evaluate_once(
        rolling_stats.filter("varies"),
        sigma=sqrt(sum_sq_dev / (col("baseline_rows") - 1)),
    )

    # Only days whose minimum or maximum is an outlier need row-level scoring.
    min_max_scores = (
        F.abs(z_score(col(name), col("mu"), col("sigma")))
        for name in ("lowest", "highest")
    )
    candidate_days = baselines.filter(greatest(*min_max_scores) > threshold).select(
        "tower_id", "event_date", "row_count", "baseline_rows", "mu", "sigma"
    )
    outliers = score_volumes(silver, candidate_days, ["tower_id", "event_date"]).filter(
        is_outlier(threshold)
    )
    return outliers.select(
        *MEASUREMENT_KEY,
        volume,
        "is_volume_anomaly",
        "baseline_rows",
        col("mu").alias("baseline_mean_mb"),
        "z_score"
    )


def detect_signal_shifts(silver: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the best change point in each tower's daily mean signal, breaking ties by earliest date.

    Minimising the squared error is equivalent to maximising the variance between the two segments, which
    running sums give for all candidate splits at once.
    """
    daily = silver.groupBy("tower_id", "event_date").agg(
        avg("signal_strength").alias("level")
    )
    by_tower = Window.partitionBy("tower_id")
    preceding_window = by_tower.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = by_tower.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_before = count("*").over(preceding_window)
    sum_before = F.sum("level").over(preceding_window)
    days_after = count("*").over(full_window) - days_before
    splits = daily.select(
        "tower_id",
        col("event_date").alias("shift_date"),
        days_before.cast("int").alias("days_before"),
        days_after.cast("int").alias("days_after"),
        try_divide(sum_before, days_before).alias("mean_before"),
        ((F.sum("level").over(full_window) - sum_before) / days_after).alias(
            "mean_after"
        ),
    ).filter(least("days_before", "days_after") >= min_days)

    gain = (col("mean_after") - col("mean_before")) ** 2 / (
        1 / col("days_before") + 1 / col("days_after")
    )
    best_splits = splits.withColumn("loss", F.max(gain).over(by_tower) - gain).filter(
        col("loss") <= TIE_TOLERANCE
    )
    return top_per_group(best_splits, ["tower_id"], ["shift_date"], 1, "place").select(
        splits.columns
    )
