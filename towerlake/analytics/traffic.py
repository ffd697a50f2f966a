"""Traffic volume analyses by region, tower and time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    isnotnull,
    lag,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from towerlake.functions.dates import period_start
from towerlake.operators.series import fill_calendar
from towerlake.operators.skew import join_summary, top_per_group
from towerlake.schemas import DAILY_GRAIN, HOURLY_GRAIN


def rank_busiest_regions(
    daily: DataFrame, today: date, lookback_days: int = 7
) -> DataFrame:
    """Rank regions by total published volume from ``lookback_days`` before ``today`` onwards, largest first."""
    recent = daily.filter(col("event_date") >= date_sub(lit(today), lookback_days))
    region_totals = recent.groupBy("region").agg(
        F.round(F.sum("total_data_volume_mb"), 2).alias("volume_7d")
    )
    # The unpartitioned window is safe: it has one row per region, no more than a single daily report.
    volume_desc = desc("volume_7d")
    return region_totals.withColumn(
        "volume_rank", rank().over(Window.orderBy(volume_desc))
    ).orderBy(volume_desc)


def rank_busiest_towers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top towers by volume per region and week, with their share of the region's total."""
    group_keys = ["week_start", "region"]
    weekly = silver.withColumn("week_start", period_start(col("event_date"), "week"))
    tower_totals = weekly.groupBy(*group_keys, "tower_id").agg(
        F.sum("data_volume_mb").alias("volume"),
        F.round(F.sum("data_volume_mb"), 2).alias("volume_mb"),
        count("*").alias("measurement_count"),
    )
    region_totals = weekly.groupBy(*group_keys).agg(
        F.sum("data_volume_mb").alias("region_volume")
    )
    top_towers = top_per_group(
        tower_totals, group_keys, [desc("volume_mb"), "tower_id"], top_n, "tower_rank"
    )
    share = try_divide("volume", "region_volume").alias("region_share")
    return top_towers.join(region_totals, group_keys).select(
        *group_keys, "tower_rank", "tower_id", "volume_mb", "measurement_count", share
    )


def compute_volume_trend(silver: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per region with network share, trailing 7-day total and week-over-week ratio."""
    totals = silver.groupBy(*DAILY_GRAIN).agg(F.sum("data_volume_mb").alias("volume"))
    series = fill_calendar(totals, "event_date", per=["region"]).select(
        *DAILY_GRAIN,
        coalesce("volume", lit(0.0)).alias("volume_mb"),
        isnotnull("volume").alias("has_data"),
    )
    network_volume = F.sum("volume_mb").over(Window.partitionBy("event_date"))
    region_window = Window.partitionBy("region").orderBy("event_date")
    return series.withColumns(
        {
            "network_share": try_divide("volume_mb", network_volume),
            "trailing_7d_mb": F.sum("volume_mb").over(region_window.rowsBetween(-6, 0)),
            "week_ratio": try_divide(
                "volume_mb", lag("volume_mb", 7).over(region_window)
            ),
        }
    )


def find_peak_hours(silver: DataFrame) -> DataFrame:
    """Find the peak hour and its mean signal per region and day, breaking ties by earliest hour.

    Distinct towers are counted only for peak hours, to avoid shuffling rows from the other 23.
    """
    hourly = silver.groupBy(*HOURLY_GRAIN).agg(
        F.round(F.sum("data_volume_mb"), 2).alias("peak_volume_mb"),
        count("*").alias("row_count"),
    )
    day_volume = F.sum("peak_volume_mb").over(Window.partitionBy(*DAILY_GRAIN))
    shares = hourly.withColumn("peak_share", try_divide("peak_volume_mb", day_volume))
    peaks = top_per_group(
        shares, DAILY_GRAIN, [desc("peak_volume_mb"), "event_hour"], 1, "place"
    )
    return (
        join_summary(silver, peaks, HOURLY_GRAIN)
        .groupBy(
            *DAILY_GRAIN,
            col("event_hour").alias("peak_hour"),
            "peak_volume_mb",
            "peak_share",
        )
        .agg(
            count_distinct("tower_id").alias("peak_towers"),
            avg("signal_strength").alias("peak_signal_strength"),
        )
    )


def compute_anomaly_impact(silver: DataFrame) -> DataFrame:
    """For each region and day with outliers, return their share of traffic and the tower with the largest outlier."""
    volume = col("data_volume_mb")
    is_anomaly = col("is_volume_anomaly")
    anomaly_groups = silver.filter(is_anomaly).groupBy(*DAILY_GRAIN)
    anomalous = anomaly_groups.agg(
        count("*").alias("anomalous_measurements"),
        F.sum(volume).alias("anomalous_volume_mb"),
        F.min(struct(-volume, "tower_id"))["tower_id"].alias("top_tower_id"),
        F.max(volume).alias("top_volume_mb"),
    )
    regular = silver.groupBy(*DAILY_GRAIN).agg(
        F.sum(when(is_anomaly, 0.0).otherwise(volume)).alias("regular_volume_mb")
    )
    share = try_divide(
        "anomalous_volume_mb", col("anomalous_volume_mb") + col("regular_volume_mb")
    )
    return anomalous.join(regular, list(DAILY_GRAIN)).select(
        *DAILY_GRAIN,
        "anomalous_measurements",
        "anomalous_volume_mb",
        "regular_volume_mb",
        share.alias("anomalous_share"),
        "top_tower_id",
        "top_volume_mb",
    )
