"""Daily operations briefing, built only from the hourly and daily gold tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    rank,
    struct,
    unix_date,
    when,
)

from towerlake.operators.metrics import WEAK_SIGNAL_DBM
from towerlake.schemas import DAILY_GRAIN

TRAILING_DAYS = 7


def build_briefing(
    hourly_df: DataFrame,
    daily_df: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return trailing-week volume, volume rank, degraded hour count and weakest degraded hour per date and region.

    ``start_date`` and ``end_date`` are inclusive bounds on the output dates and enable partition pruning.
    """

    def filter_date_range(df: DataFrame, lookback_days: int = 0) -> DataFrame:
        df = (
            df.filter(col("event_date") >= date_sub(lit(start_date), lookback_days))
            if start_date
            else df
        )
        return df.filter(col("event_date") <= end_date) if end_date else df

    trailing_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-TRAILING_DAYS, 0)
    )
    trailing_volume = F.round(
        F.sum("total_data_volume_mb").over(trailing_window), 2
    ).alias("volume_7d")
    traffic_df = filter_date_range(
        filter_date_range(daily_df, TRAILING_DAYS).select(*DAILY_GRAIN, trailing_volume)
    )
    rank_window = Window.partitionBy("event_date").orderBy(desc("volume_7d"))
    ranked_df = traffic_df.withColumn("volume_rank", rank().over(rank_window))

    is_degraded = col("avg_signal_strength") < WEAK_SIGNAL_DBM
    weakest_degraded_hour = F.min(
        when(is_degraded, struct("avg_signal_strength", "event_hour"))
    )
    filtered_hourly_df = filter_date_range(hourly_df)
    signal_df = filtered_hourly_df.groupBy(*DAILY_GRAIN).agg(
        count("*").cast("int").alias("reported_hours"),
        count_if(is_degraded).cast("int").alias("degraded_hours"),
        weakest_degraded_hour["event_hour"].alias("weakest_hour"),
        weakest_degraded_hour["avg_signal_strength"].alias("weakest_signal_strength"),
    )
    return ranked_df.join(signal_df, list(DAILY_GRAIN))
