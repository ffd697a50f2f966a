"""Hourly traffic forecasting, as each region's daily profile multiplied by a day-of-week factor.

Both components are medians, which are robust to spikes and throttled days and minimise the absolute error.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    get,
    lit,
    percentile,
    sequence,
    weekday,
)

from towerlake.schemas import DAILY_GRAIN, HOURLY_GRAIN
from towerlake.sources.scratch import checkpoint


@dataclass(frozen=True)
class TrafficPattern:
    """A seasonal model: ``typical_mb`` per region and hour, and network-wide factors for Monday to Sunday."""

    typical_day: DataFrame
    weekday_factors: list[float]

    def forecast(self, first_date: date, days: int) -> DataFrame:
        """Return ``forecast_volume_mb`` for every known region and every hour of the forecast horizon."""
        day_offsets = explode(sequence(lit(0), lit(days - 1))).alias("ahead")
        grid = self.typical_day.select("*", day_offsets).withColumn(
            "event_date", date_add(lit(first_date), "ahead")
        )
        volume = col("typical_mb") * _lookup_weekday_factor(self.weekday_factors)
        return grid.select(*HOURLY_GRAIN, volume.alias("forecast_volume_mb"))


def aggregate_hourly_volumes(silver: DataFrame) -> DataFrame:
    """Return the total ``volume`` and row count (``rows``) for each region and hour that has data."""
    return silver.groupBy(*HOURLY_GRAIN).agg(
        F.sum("data_volume_mb").alias("volume"), count("*").alias("rows")
    )


def fit_traffic_pattern(hourly: DataFrame) -> TrafficPattern:
    """Fit a traffic pattern to the output of ``aggregate_hourly_volumes``.

    Days are weighted by row count, so sparse days are included but have little influence. Missing hours are treated
    as zero traffic on days when the region has data.
    """
    factors = _compute_weekday_factors(hourly)
    daily_weights = hourly.groupBy(*DAILY_GRAIN).agg(F.sum("rows").alias("weight"))
    grid = daily_weights.withColumn("event_hour", explode(sequence(lit(0), lit(23))))
    median_volume = percentile(
        coalesce("volume", lit(0.0)) / _lookup_weekday_factor(factors),
        0.5,
        col("weight"),
    )
    by_region_hour = grid.join(hourly, list(HOURLY_GRAIN), "left").groupBy(
        "region", "event_hour"
    )
    return TrafficPattern(
        by_region_hour.agg(median_volume.alias("typical_mb")), factors
    )


def backtest(silver: DataFrame, first_date: date, days: int = 7) -> DataFrame:
    """Train on rows before ``first_date`` and return the forecast with actuals and a flat-average baseline."""
    hourly = checkpoint(aggregate_hourly_volumes(silver))
    train_df = hourly.filter(col("event_date") < lit(first_date))
    training_hours = 24 * train_df.select("event_date").distinct().count()
    baseline = train_df.groupBy("region").agg(
        (F.sum("volume") / training_hours).alias("baseline_volume_mb")
    )
    forecast = fit_traffic_pattern(train_df).forecast(first_date, days)
    return (
        forecast.join(hourly, list(HOURLY_GRAIN), "left")
        .join(baseline, "region")
        .withColumn("actual_volume_mb", coalesce("volume", lit(0.0)))
        .select(
            "region",
            "event_date",
            "event_hour",
            "forecast_volume_mb",
            "actual_volume_mb",
            "baseline_volume_mb",
        )
    )


def _compute_weekday_factors(hourly: DataFrame) -> list[float]:
    """Return each weekday's median volume relative to the overall daily median.

    Each weekday gets a prior weighted as half a median day, so that sparse days cannot determine its factor.
    """
    daily = hourly.groupBy("event_date").agg(
        F.sum("volume").alias("volume"), F.sum("rows").alias("rows")
    )
    median = percentile("volume", 0.5, col("rows"))
    median_volume, median_rows = daily.agg(
        median, percentile("rows", 0.5, col("rows"))
    ).first()
    if not median_volume:
        return [1.0] * 7
    prior = hourly.sparkSession.range(7).select(
        "id", lit(median_volume), lit(int(median_rows) // 2)
    )
    weekdays = daily.select(
        weekday("event_date").alias("weekday"), "volume", "rows"
    ).union(prior)
    return [
        volume / median_volume or 1.0
        for _, volume in sorted(weekdays.groupBy("weekday").agg(median).collect())
    ]


def _lookup_weekday_factor(factors: list[float]) -> Column:
    return get(lit(factors), weekday("event_date"))
